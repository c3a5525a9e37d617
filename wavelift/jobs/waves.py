"""Entry points for running the stages of a migration wave."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wavelift import codes
from wavelift.functions.logic import all_of, any_of, total
from wavelift.jobs.migration import Migration
from wavelift.operators.reshape import union_by_name, sum_by_key
from wavelift.plans import selection, staging, validation
from wavelift.schemas import PROGRESS_FLAGS, SUBSCRIBER_TARGETS, TARGETS, WAVE_COL
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources
from wavelift.sources.store import replace


def select_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the subscribers eligible to migrate in a wave and return the full whitelist.

    The wave's existing rows are set to 'N', and every live internet subscription without an open
    order item is added as 'Y'. Rows are then reset to 'N' for subscribers with multiple DSL lines,
    an open order or any record already accepted by the target. New subscribers get a progress row.
    """
    migration = Migration(spark, source_dir, settings)
    migration.select()
    return migration.store.read("whitelist")


def stage_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the selected subscribers to the four target tables and return row counts per record.

    A 'Y' row in any wave makes a subscriber eligible. All staged rows are tagged with this wave.
    """
    return _stage_and_count(Migration(spark, source_dir, settings))


def stage_wave_strict(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage only internet products in service, their customers and completed customer orders."""
    migration = Migration(spark, source_dir, settings)
    return _stage_and_count(migration.with_options(strict_filters=True))


def stage_own_wave_only(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage only this wave's selection and compare row counts per record with standard staging.

    Records with fewer ``own_wave_rows`` than ``any_wave_rows`` are carried over from earlier waves.
    """
    migration = Migration(spark, source_dir, settings)
    standard_plan = migration.with_options(own_wave_only=False).staging_plan()
    scoped_migration = migration.with_options(own_wave_only=True)
    subscribers_df = staging.get_subscribers_to_stage(
        scoped_migration.store.read("whitelist"),
        scoped_migration.wave,
        scoped_migration.settings.options,
    )
    scoped_migration.stage(plan=standard_plan.limited_to(subscribers_df))
    return sum_by_key(
        staging.RECORD_KEY,
        staging.get_record_keys(
            {name: standard_plan.counted(name) for name in TARGETS}, "any_wave_rows"
        ),
        staging.get_record_keys(_read_staged_tables(scoped_migration), "own_wave_rows"),
    )


def validate_wave(
    spark: SparkSession, source_dir: str | Sources, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate a wave, staging it first if needed, and return ``whitelist_check``.

    The result is the wave's whitelist with each subscriber's customer, flagged 'X' where the staged
    row counts are wrong. Missing fields are reported in ``errors``. Neither check modifies the
    whitelist. Every call revalidates, picking up any newly arrived customer names.

    Staging reads the attributes repeatedly, so they are split first. Later jobs given the same
    ``Sources`` instance reuse the split attributes and the crosswalk's installed-base inputs.
    """
    migration = Migration(spark, source_dir, settings)
    if not all(map(migration.is_staged, TARGETS)):
        migration.sources.split_attributes()
    if isinstance(source_dir, Sources):
        source_dir.keep(*validation.get_crosswalk_inputs(settings.options))
    migration.ensure_staged()
    migration.validate()
    return migration.store.read("whitelist_check")


def confirm_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Record which services, attributes, service points and customers the target accepted.

    Returns the progress ledger. Flags only change to 'Y', so it is safe to rerun as responses arrive.
    """
    migration = Migration(spark, source_dir, settings)
    migration.confirm()
    return migration.store.read("progress")


def migrate_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select, stage, validate and confirm a wave, and return each whitelisted subscriber's outcome.

    If interrupted, rerun with the same settings to resume from the unfinished stage.
    """
    migration = Migration(spark, source_dir, settings)
    migration.run()
    return wave_outcome(migration.store.read, migration.wave)


def follow_up_wave(
    spark: SparkSession, source_dir: str | Sources, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalidate and reconfirm a submitted wave with the latest customer names and target responses.

    Returns one row of counts: local names, errors, 'X' check rows and 'Y' values per progress flag.
    Calls that share a ``Sources`` instance read the installed base for the crosswalk only once.
    Names and responses are always reloaded.
    """
    migration = Migration(spark, source_dir, settings)
    if isinstance(source_dir, Sources):
        source_dir.keep(*validation.get_crosswalk_inputs(settings.options))
    migration.ensure_staged()
    migration.validate()
    migration.confirm()
    read_table = migration.store.read
    has_count_mismatch = col("mig_status_flg_check") == codes.COUNT_MISMATCH
    flag_exprs = [
        f"{flag} = '{codes.YES}' AS {flag.replace('flg', 'flags')}"
        for flag in PROGRESS_FLAGS
    ]
    return _count_true(
        read_table("customer_names").selectExpr("true AS name_rows"),
        read_table("errors").selectExpr("true AS error_rows"),
        read_table("whitelist_check").select(has_count_mismatch.alias("mismatch_rows")),
        read_table("progress").selectExpr(*flag_exprs),
    )


def wave_outcome(read_table: Callable[[str], DataFrame], wave: int) -> DataFrame:
    """Return a wave's outcome per whitelisted subscriber, loading tables with ``read_table``."""
    in_wave = col(WAVE_COL) == wave
    wave_tables = {
        name: read_table(name).filter(in_wave)
        for name in ("whitelist", *SUBSCRIBER_TARGETS)
    }
    mismatches_df = read_table("whitelist_check").filter(
        f"mig_status_flg_check = '{codes.COUNT_MISMATCH}'"
    )
    counts_df = sum_by_key(
        "subscriber_id",
        wave_tables["whitelist"].select(
            "subscriber_id",
            lit(1).alias("listed"),
            selection.is_eligible().cast("int").alias("yes"),
        ),
        *validation.get_staged_row_counts(wave_tables),
        read_table("errors").selectExpr("subscriber_id", "1 AS error_rows"),
        mismatches_df.selectExpr(
            "subscriber_id_check AS subscriber_id", "1 AS miscounts"
        ),
        read_table("progress").selectExpr(
            "subscriber_id",
            *[f"int({flag} = '{codes.YES}') AS {flag}" for flag in PROGRESS_FLAGS],
        ),
    )
    flags_set_expr = " + ".join(f"least({flag}, 1)" for flag in PROGRESS_FLAGS)
    return counts_df.filter("listed > 0 AND subscriber_id IS NOT NULL").selectExpr(
        "subscriber_id",
        "yes > 0 AS selected",
        *validation.COUNT_COLUMNS.values(),
        "error_rows",
        "miscounts > 0 AS count_mismatch",
        f"{flags_set_expr} AS flags_set",
    )


def select_next_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Complete the current wave and select the next one, excluding already migrated subscribers.

    Returns the number of whitelist rows per subscriber, wave and flag.
    """
    migration = Migration(spark, source_dir, settings)
    migration.run()
    migration.for_wave(settings.wave + 1).select()
    grouped_whitelist = migration.store.read("whitelist").groupBy(
        "subscriber_id", WAVE_COL, "mig_status_flg"
    )
    return grouped_whitelist.agg(count("*").alias("row_count"))


def replay_waves(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    first_wave: int = 1,
) -> DataFrame:
    """Rebuild a lost whitelist and progress ledger from the current sources and target responses.

    Both tables start empty. Every wave from ``first_wave`` through the current one is selected and
    confirmed. Returns the row counts of both tables after each wave. An interrupted replay resumes
    from the unfinished step.
    """
    replay = Migration(spark, source_dir, settings).renamed("replay")
    if not replay.finished("reset"):
        replay.reset(["whitelist", "progress", "replay_summary"])
    crosswalk_df = None
    for migration in map(replay.for_wave, range(first_wave, settings.wave + 1)):
        if migration.finished("summarize"):
            continue
        migration.select()
        # Reuse the crosswalk: the sources don't change, so every wave lists the same subscribers.
        crosswalk_df = migration.crosswalk() if crosswalk_df is None else crosswalk_df
        if not migration.finished("confirm"):
            migration.confirm(crosswalk_df)
        wave = migration.wave
        with migration.store.transaction(migration.step("summarize")) as txn:
            summary_df = _summarise_ledger(
                txn.read("whitelist", wave), txn.read("progress")
            )
            txn.write(
                replace(
                    "replay_summary", summary_df.withColumn(WAVE_COL, lit(wave)), wave
                )
            )
    return replay.store.read("replay_summary")


def _summarise_ledger(whitelist_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    flag_conditions = [col(flag) == codes.YES for flag in PROGRESS_FLAGS]
    return _count_true(
        whitelist_df.select(
            lit(True).alias("listed_rows"),
            selection.is_eligible().alias("selected_rows"),
        ),
        progress_df.select(
            lit(True).alias("progress_rows"),
            any_of(flag_conditions).alias("started_rows"),
            all_of(flag_conditions).alias("finished_rows"),
        ),
    )


def _count_true(*dfs: DataFrame) -> DataFrame:
    """Return a single row with the number of true values in each column of ``dfs``."""
    combined_df = union_by_name(*dfs)
    return combined_df.agg(
        *[total(col(name).cast("int")).alias(name) for name in combined_df.columns]
    )


def _read_staged_tables(migration: Migration) -> dict[str, DataFrame]:
    return {name: migration.store.read(name, migration.wave) for name in TARGETS}


def _stage_and_count(migration: Migration) -> DataFrame:
    migration.stage()
    return staging.count_rows_per_record(_read_staged_tables(migration))

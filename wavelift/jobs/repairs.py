"""Data repair jobs for the whitelist, progress, customer name and staging tables.

Each job publishes its tables in a single commit, so a failure leaves them unchanged. Target
acknowledgements are read once and materialized, because more may arrive between reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wavelift import codes
from wavelift.functions.logic import case_when, single_distinct_value
from wavelift.jobs.migration import Migration
from wavelift.jobs.preview import WavePreview
from wavelift.operators.changes import update
from wavelift.operators.joins import (
    MATCH_COUNT_COL,
    lookup_unique,
    add_match_flag,
    semi_join,
    skew_join,
)
from wavelift.operators.reshape import max_row_per_key, union_by_name
from wavelift.plans import confirmation, names, selection, staging, validation
from wavelift.schemas import PROGRESS_FLAGS, TARGETS, WAVE_COL
from wavelift.session import materialize
from wavelift.settings import CURRENT_WAVE, DEFAULTS, Settings
from wavelift.sources.store import append, replace

_LAST_FINISHED_WAVE = Settings(wave=CURRENT_WAVE - 1)


def _exclude_wave(df: DataFrame, wave: int) -> DataFrame:
    return df.filter(~col(WAVE_COL).eqNullSafe(wave))


def quarantine_errors(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Exclude subscribers with field errors from the wave and record the reasons in ``errors``.

    Returns the full whitelist; ``quarantined`` flags the rows that changed from 'Y' to 'N'.
    """
    preview = WavePreview.open(spark, source_dir, settings)
    with preview.store.transaction() as txn:
        (errors_df,) = txn.write(replace("errors", preview.errors()))
        whitelist_df = add_match_flag(
            txn.read("whitelist", preview.wave), errors_df, "subscriber_id", "faulty"
        )
        whitelist_df = whitelist_df.withColumn(
            "quarantined", col("faulty") & selection.is_eligible()
        )
        whitelist_df = update(whitelist_df, col("faulty"), {"mig_status_flg": codes.NO})
        (whitelist_df,) = txn.write(
            replace("whitelist", whitelist_df, preview.wave, audit=["quarantined"])
        )
    other_waves_df = _exclude_wave(preview.store.read("whitelist"), preview.wave)
    return union_by_name(whitelist_df, other_waves_df).fillna({"quarantined": False})


def upsert_customer_names(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the wave's local names, applying corrections without creating duplicates on reruns.

    Within the wave, a customer's latest remote row replaces all of its local rows. Returns the
    local table, with ``action`` indicating whether each row was kept, updated or inserted.
    """
    migration = Migration(spark, source_dir, settings)
    with migration.store.transaction() as txn:
        upserted_df = names.upsert_names(
            txn.read("customer_names", settings.wave),
            migration.sources.remote_names(settings.wave),
        )
        (upserted_df,) = txn.write(
            replace("customer_names", upserted_df, settings.wave, audit=["action"])
        )
    other_waves_df = _exclude_wave(
        migration.store.read("customer_names"), settings.wave
    )
    return union_by_name(upserted_df, other_waves_df).fillna({"action": "kept"})


def dedupe_progress(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the progress table by subscriber, preserving every confirmation flag.

    The customer ID is kept only if it is unambiguous. Rows with a null subscriber ID are dropped.
    """
    with Migration(spark, source_dir, settings).store.transaction() as txn:
        flag_aggs = [
            expr(
                f"if(bool_or({flag} = '{codes.YES}'), '{codes.YES}', '{codes.NO}') AS {flag}"
            )
            for flag in PROGRESS_FLAGS
        ]
        deduped_df = (
            txn.read("progress")
            .dropna(subset="subscriber_id")
            .groupBy("subscriber_id")
            .agg(
                *flag_aggs,
                single_distinct_value("customer_id").alias("customer_id"),
                count("*").alias("merged_rows"),
            )
        )
        (deduped_df,) = txn.write(
            replace("progress", deduped_df, audit=["merged_rows"])
        )
    return deduped_df


def compact_whitelist(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate whitelist rows accumulated by reruns, keeping one per subscriber and wave.

    'Y' rows take priority so that the selection is unchanged; ties go to the latest row. Rows with
    a null subscriber ID are dropped.
    """
    with Migration(spark, source_dir, settings).store.transaction() as txn:
        whitelist_df = txn.read("whitelist").dropna(subset="subscriber_id")
        deduped_df = max_row_per_key(
            whitelist_df.withColumn(
                "selected", col("mig_status_flg").eqNullSafe(codes.YES)
            ),
            ["subscriber_id", WAVE_COL],
            ["selected", "created", "order_id", "sub_type", "mig_status_flg"],
            count("*").alias("merged_rows"),
        )
        (deduped_df,) = txn.write(
            replace("whitelist", deduped_df, audit=["merged_rows"])
        )
    return deduped_df


def refresh_progress_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each progress row's customer ID from the current sources and report the changes.

    The ID is set to null if no customer matches and left unchanged if multiple customers match.
    """
    migration = Migration(spark, source_dir, settings)
    with migration.store.transaction() as txn:
        crosswalk_df = validation.crosswalk(
            migration.sources, txn.read("whitelist"), settings.options
        )
        progress_df = txn.read("progress").withColumnRenamed(
            "customer_id", "old_customer_id"
        )
        refreshed_df = lookup_unique(
            progress_df,
            validation.select_crosswalk_customers(crosswalk_df),
            "subscriber_id",
        )
        old_id = col("old_customer_id")
        new_id = col("customer_id")
        is_ambiguous = col(MATCH_COUNT_COL) > 1
        outcome_conditions = {
            "ambiguous": is_ambiguous,
            "same": old_id.eqNullSafe(new_id),
            "filled": old_id.isNull(),
            "cleared": new_id.isNull(),
        }
        refreshed_df = refreshed_df.withColumn(
            "outcome", case_when(outcome_conditions, otherwise="replaced")
        )
        refreshed_df = update(refreshed_df, is_ambiguous, {"customer_id": old_id})
        (refreshed_df,) = txn.write(
            replace("progress", refreshed_df, audit=["old_customer_id", "outcome"])
        )
    return refreshed_df.select(
        "subscriber_id", "old_customer_id", "customer_id", "outcome"
    )


def catch_up_acks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply late-arriving accepted acknowledgements missed by earlier waves' confirmation.

    Returns each newly set flag per subscriber, with the first wave in which it was accepted.
    """
    migration = Migration(spark, source_dir, settings)
    accepted_df = materialize(
        confirmation.get_accepted_acks(migration.sources)
        .filter(col(WAVE_COL) < settings.wave)
        .groupBy("target_table", "record_id")
        .agg(F.min(WAVE_COL).alias("first_wave"))
    )
    with migration.store.transaction() as txn:
        old_progress_df = txn.read("progress")
        txn.write(
            replace("progress", confirmation.set_flags(old_progress_df, accepted_df))
        )
    unset_flags_df = confirmation.unpivot_flags(old_progress_df).filter("NOT is_set")
    late_acks_df = skew_join(unset_flags_df, accepted_df, ["target_table", "record_id"])
    return late_acks_df.groupBy("subscriber_id", "flag_name").agg(
        F.min("first_wave").alias("first_wave")
    )


def withdraw_wave(
    spark: SparkSession, source_dir: str, settings: Settings = _LAST_FINISHED_WAVE
) -> DataFrame:
    """Revert a wave that the target rolled back, so that its subscribers can be selected again.

    Sets the wave's whitelist rows to 'N', along with the progress flags of records accepted only
    in this wave. Returns the progress table.
    """
    migration = Migration(spark, source_dir, settings)
    wave = settings.wave
    wave_only_acks_df = materialize(
        confirmation.get_accepted_acks(migration.sources)
        .groupBy("target_table", "record_id")
        .agg(single_distinct_value(WAVE_COL).alias(WAVE_COL))
        .filter(col(WAVE_COL) == wave)
    )
    with migration.store.transaction() as txn:
        cleared_df = confirmation.clear_flags(txn.read("progress"), wave_only_acks_df)
        whitelist_df = selection.deactivate_wave(txn.read("whitelist", wave), wave)
        progress_df, _ = txn.write(
            replace("progress", cleared_df), replace("whitelist", whitelist_df, wave)
        )
    return progress_df


def restage_rejected(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restage into the next wave the records that the target rejected and never accepted.

    The current wave's rows are retained. Returns the restaged records with their row and
    rejection counts.
    """
    migration = Migration(spark, source_dir, settings)
    migration.ensure_staged()
    staged_dfs = {name: migration.store.read(name, settings.wave) for name in TARGETS}
    ack_counts_df = confirmation.count_acks(migration.sources, settings.wave)
    rejected_df = materialize(
        ack_counts_df.filter("rejected_rows > 0 AND accepted_rows = 0")
    )
    next_wave = settings.wave + 1
    next_wave_col = lit(next_wave).cast("long")

    def get_rows_to_restage(table: str) -> DataFrame:
        join_key = TARGETS[table].record_column
        rejected_keys_df = rejected_df.filter(
            col("table_name") == table
        ).withColumnRenamed("record_id", join_key)
        return semi_join(staged_dfs[table], rejected_keys_df, join_key).withColumn(
            WAVE_COL, next_wave_col
        )

    if not migration.finished("restage rejected"):
        with migration.store.transaction(migration.step("restage rejected")) as txn:
            txn.write(
                *[
                    append(name, get_rows_to_restage(name), next_wave)
                    for name in TARGETS
                ]
            )
    record_counts_df = staging.count_rows_per_record(staged_dfs).join(
        rejected_df, staging.RECORD_KEY
    )
    return record_counts_df.select(
        "table_name",
        "record_id",
        "row_count",
        col("rejected_rows").alias("rejections"),
        next_wave_col.alias(WAVE_COL),
    )

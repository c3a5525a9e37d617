"""Rerun and reset jobs for recovering from a failed wave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from wavelift import codes
from wavelift.jobs.migration import Migration
from wavelift.operators.reshape import union_by_name, sum_by_key
from wavelift.schemas import SUBSCRIBER_TARGETS, TARGETS, WAVE_COL, WAVE_TABLE_SCHEMAS
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources
from wavelift.sources.store import TableStore

# Predicates for counting flagged rows in the tables that have a status flag.
_FLAG_PREDICATES = {
    "whitelist": f"mig_status_flg = '{codes.YES}'",
    "whitelist_check": f"mig_status_flg_check = '{codes.COUNT_MISMATCH}'",
}


def rerun_wave(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intentionally run selection, staging and validation twice, and return table row counts.

    Unlike a restart, a rerun has its own ``run_id``. Append-mode tables grow (staged rows are
    duplicated, and validation flags them), while rebuilt tables are overwritten.

    Both runs write all their tables. They stage and validate the same subscribers from the same
    sources, so the products to stage and the crosswalk are computed only once.
    """
    first_run = Migration(spark, source_dir, settings)
    rerun = first_run.renamed("rerun")
    first_run.select()
    rerun.select()
    already_staged = all(first_run.finished(f"stage {table}") for table in TARGETS)
    plan = None if already_staged else first_run.staging_plan()
    first_run.stage(plan=plan)
    rerun.stage(plan=plan)
    first_run.validate()
    rerun.validate(first_run.crosswalk())

    def count_rows(table: str) -> DataFrame:
        flagged_count = (
            count_if(expr(_FLAG_PREDICATES[table]))
            if table in _FLAG_PREDICATES
            else lit(None)
        )
        return first_run.store.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            flagged_count.cast("long").alias("flagged_rows"),
        )

    return union_by_name(*map(count_rows, WAVE_TABLE_SCHEMAS))


def reset_tables(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Truncate the given ``tables`` in all waves, so that a failed wave can restart from scratch.

    Nothing is selected or staged, but the stages that wrote those tables are marked incomplete.
    Returns ``rows_before`` and ``rows_after`` for each wave table.
    """
    migration = Migration(spark, source_dir, settings)
    counts_before_df = count_table_rows(migration.store, "rows_before")
    migration.reset(tables)
    return sum_by_key(
        "table_name", counts_before_df, count_table_rows(migration.store, "rows_after")
    )


def count_table_rows(store: TableStore, count_col: str) -> DataFrame:
    """Return ``table_name`` and the current row count, as ``count_col``, for each wave table."""
    count_dfs = [
        store.read(table).agg(
            lit(table).alias("table_name"), count("*").alias(count_col)
        )
        for table in WAVE_TABLE_SCHEMAS
    ]
    return union_by_name(*count_dfs)


def reset_and_restage(
    spark: SparkSession,
    source_dir: str | Sources,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = SUBSCRIBER_TARGETS,
) -> DataFrame:
    """Atomically truncate the given ``tables`` and restage the wave, avoiding duplicate rows.

    Other staging tables keep their existing rows and have the new ones appended. Returns the row
    count per staging table and wave.
    """
    migration = Migration(spark, source_dir, settings)
    with migration.store.all_or_nothing():
        migration.reset(tables)
        with migration.store.transaction() as txn:
            for table in TARGETS:
                txn.reopen(f"stage {table}/wave={migration.wave}/")
        migration.stage()
    staged_dfs = [
        migration.store.read(name).select(lit(name).alias("table_name"), WAVE_COL)
        for name in TARGETS
    ]
    return (
        union_by_name(*staged_dfs)
        .groupBy("table_name", WAVE_COL)
        .agg(count("*").alias("row_count"))
    )

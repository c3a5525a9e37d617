"""Ingest input tables, target system acknowledgements and text extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from wavelift import schemas
from wavelift.functions.logic import case_when
from wavelift.functions.text import empty_as_null, string_columns
from wavelift.jobs.migration import Migration
from wavelift.operators.reshape import union_by_name
from wavelift.plans import confirmation
from wavelift.schemas import WAVE_COL
from wavelift.session import COMPRESSION, run_in_parallel, materialize, new_scratch_path
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.extract import RAW_LINE_COL, read_extract
from wavelift.sources.files import Folder
from wavelift.sources.handover import FolderPublisher
from wavelift.sources.inputs import Sources
from wavelift.sources.store import TableStore, replace

_LOADED = "loaded"


def ingest_sources(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    cleaned_dir: str | None = None,
) -> DataFrame:
    """Copy all input tables, converting empty strings to null, and return per-column counts.

    Nothing is written if any table has a missing column or a type mismatch. The copy serves as an
    input directory for other jobs and is partitioned by ``repo`` to enable partition pruning. It is
    written to ``cleaned_dir`` (default: ``sources`` in the store), overwriting any previous copy.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    sources.verify(*schemas.INPUT_SCHEMAS)
    cleaned_dfs = {
        f"{table}.parquet": sources.table(table) for table in schemas.INPUT_SCHEMAS
    }
    write_input_folder(
        sources, cleaned_dfs, cleaned_dir or migration.store.files.path("sources")
    )
    return union_by_name(
        *[_column_counts(table, sources.raw(table)) for table in schemas.INPUT_SCHEMAS]
    )


def write_input_folder(
    sources: Sources, table_dfs: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Overwrite entries in a directory with tables from ``sources``, partitioned by ``repo``."""
    spark = sources.spark
    input_uris = {
        Folder(spark, path).uri
        for table in schemas.INPUT_SCHEMAS
        for path in sources.paths(table)
    }
    if any(
        Folder(spark, f"{output_dir}/{name}").uri in input_uris for name in table_dfs
    ):
        raise ValueError(
            f"{output_dir} holds the input tables, which are never replaced"
        )

    with FolderPublisher(spark, output_dir).replacing(list(table_dfs)) as temp_dir:

        def write_table(name: str) -> None:
            df, path = table_dfs[name], temp_dir.path(name)
            partition_col = "repo" if "repo" in df.columns else None
            df.write.parquet(path, partitionBy=partition_col, compression=COMPRESSION)
            # An empty partitioned table has no data files, so write one to preserve the schema.
            if not temp_dir.names(name):
                df.limit(0).write.parquet(path, mode="append")

        run_in_parallel(spark, write_table, table_dfs)


def _column_counts(table: str, df: DataFrame) -> DataFrame:
    string_cols = string_columns(df)
    empty_count_exprs = {
        name: f"count_if({name} = '')" if name in string_cols else "0L"
        for name in df.columns
    }
    struct_exprs = [
        f"""struct('{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            {count_expr} AS emptied_count, count(*) - count({name}) + {count_expr} AS null_count)"""
        for name, count_expr in empty_count_exprs.items()
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS lines").select(
        inline("lines")
    )


def read_target_acks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the wave's accepted records from the target system into ``accepted_records``.

    ``settings.ack_tables`` specifies the location of the target's load tables. Only the wave's
    accepted rows are fetched, overwriting any previous copy of that wave.
    """
    migration = Migration(spark, source_dir, settings)
    accepted_df = (
        confirmation.get_accepted_acks(migration.sources, settings.wave)
        .groupBy("target_table", "record_id", WAVE_COL)
        .agg(
            count("*").alias("accepted_rows"),
            F.min("created").alias("first_accepted"),
            F.max("created").alias("last_accepted"),
        )
    )
    (accepted_df,) = migration.store.publish(
        replace("accepted_records", accepted_df, settings.wave)
    )
    return accepted_df.drop(WAVE_COL)


def load_names_extract(
    spark: SparkSession, extract_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load customer names from a CSV extract, quarantining invalid rows.

    Valid rows overwrite ``extracted_names``. Malformed lines and rows missing a customer or wave
    overwrite ``quarantined_names``, along with the reason. Returns every row with its ``verdict``.
    """
    quarantine_rules = {
        "unreadable": col(RAW_LINE_COL).isNotNull(),
        "no_customer": col("customer_id").isNull(),
        "no_wave": col(WAVE_COL).isNull(),
    }
    # Parse all columns once: column pruning affects which lines are detected as malformed.
    extract_df = materialize(
        empty_as_null(read_extract(spark, extract_dir, schemas.NAMES_SCHEMA))
    )
    extract_df = extract_df.withColumn(
        "verdict", case_when(quarantine_rules, otherwise=_LOADED)
    )
    is_valid = col("verdict") == _LOADED
    store = TableStore(spark, settings.store_dir or new_scratch_path(spark, "store"))
    loaded_df, quarantined_df = store.publish(
        replace("extracted_names", extract_df.filter(is_valid)),
        replace("quarantined_names", extract_df.filter(~is_valid)),
    )
    return union_by_name(
        loaded_df.withColumn("verdict", lit(_LOADED)), quarantined_df.drop(RAW_LINE_COL)
    )

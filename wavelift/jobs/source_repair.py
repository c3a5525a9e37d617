"""Write a repaired copy of the source tables and report its impact on a wave."""

from __future__ import annotations

import dataclasses
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    row_number,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from wavelift import codes
from wavelift.functions.logic import all_of
from wavelift.jobs.ingest import write_input_folder
from wavelift.jobs.migration import Migration
from wavelift.jobs.waves import wave_outcome
from wavelift.operators.reshape import (
    COPIES_COL,
    repeat,
    union_by_name,
    collapse_duplicates,
)
from wavelift.operators.sieve import fingerprint, build_bloom_filter, apply_bloom_filter
from wavelift.plans.selection import is_eligible
from wavelift.plans.validation import COUNT_COLUMNS, EXPECTED_COUNTS
from wavelift.schemas import INPUT_SCHEMAS, WAVE_TABLE_SCHEMAS
from wavelift.session import COMPRESSION, run_in_parallel, materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import STATE_TABLES, Sources

REPAIRED_TABLES = (
    "products",
    "product_attrs",
    "product_roles",
    "product_specs",
    "order_headers",
    "order_items",
    "accounts",
)

# Canonical code values, keyed by column name.
_CODES = {
    "status": (codes.ACTIVE, codes.SUSPENDED, codes.INACTIVE),
    "prod_num": (codes.INTERNET_CODE,),
    "prod_spec_char_ident": codes.WAVE_ATTRS,
    "involve_role": (codes.CUSTOMER_ROLE,),
    "inter_status": codes.CLOSED_STATUSES,
    "actn": (codes.ADD,),
}
_EXCLUDED = "excluded"


def repair_sources(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    repaired_dir: str | None = None,
) -> DataFrame:
    """Write a normalised, deduplicated copy of the sources and report the affected subscribers.

    Values that differ from a known code only in ASCII case or surrounding spaces are replaced with
    that code, then exact duplicates are removed. The copy is a complete input folder at
    ``repaired_dir``, which defaults to ``repaired`` in the store. Every changed or removed row is
    saved in its ``undo`` subfolder.

    The wave is dry-run against both folders without publishing anything. Returns the subscribers
    whose state (``excluded``, ``defective`` or ``ready``) differs between the two runs.
    """
    migration = Migration(spark, source_dir, settings)
    sources = migration.sources
    output_dir = repaired_dir or migration.store.files.path("repaired")
    sources.verify(*INPUT_SCHEMAS)
    outputs = {f"{table}.parquet": sources.table(table) for table in INPUT_SCHEMAS}
    splits = run_in_parallel(
        spark,
        lambda table: _split_repair_candidates(sources.table(table)),
        REPAIRED_TABLES,
    )
    for table, (clean_df, versions_df) in zip(REPAIRED_TABLES, splits):
        outputs[f"{table}.parquet"] = union_by_name(
            clean_df, versions_df.filter("stands").select("repaired.*")
        )
        outputs[f"undo/{table}.parquet"] = versions_df.filter("touched").drop(
            "stands", "touched"
        )
    write_input_folder(sources, outputs, output_dir)

    dry_run_settings = dataclasses.replace(settings, store_dir=None)
    dry_runs = {
        "state_before": Migration(spark, source_dir, dry_run_settings),
        "state_after": Migration(
            spark, output_dir, dataclasses.replace(dry_run_settings, inputs={})
        ),
    }
    initial_tables = {table: migration.store.read(table) for table in STATE_TABLES}
    # Run sequentially to avoid holding both runs' Bloom filters in memory at once.
    before_df, after_df = (
        _simulate_subscriber_states(dry_run, initial_tables, state_col)
        for state_col, dry_run in dry_runs.items()
    )
    comparison_df = before_df.join(after_df, "subscriber_id", "full").fillna(
        _EXCLUDED, list(dry_runs)
    )
    return comparison_df.filter("state_before <> state_after")


def read_original_table(
    spark: SparkSession, repaired_dir: str, table: str
) -> DataFrame:
    """Reconstruct a table as it was before the repair, with empty strings read as null."""
    undo_df = spark.read.parquet(f"{repaired_dir}/undo/{table}.parquet")
    unchanged_df = (
        Sources(spark, repaired_dir).table(table).subtract(undo_df.select("repaired.*"))
    )
    return union_by_name(unchanged_df, repeat(undo_df.drop("repaired")))


def _normalise_code(column: str) -> Column:
    if column not in _CODES:
        return col(column)
    lookup_key = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    code_map = create_map(
        *[lit(text) for code in _CODES[column] for text in (code.lower(), code)]
    )
    return coalesce(try_element_at(code_map, lookup_key), column).alias(column)


def _split_repair_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows known to be clean and the :func:`_build_row_versions` result for the rest.

    For most rows, only a fingerprint is shuffled. It ignores case and surrounding spaces in code
    columns, so rows that become duplicates after normalisation share it. A row is clean if its
    codes are already normalised and its fingerprint is unique.
    """
    row_hash = fingerprint(*[lower(trim(c)) if c in _CODES else c for c in df.columns])
    is_normalised = all_of(
        _normalise_code(column).eqNullSafe(col(column)) for column in df.columns
    )
    weight = F.sum(when(is_normalised, 1).otherwise(2)).alias("weight")
    candidate_hashes_df = (
        df.groupBy(row_hash.alias("hashed")).agg(weight).filter("weight > 1")
    )
    bloom_filter = materialize(
        build_bloom_filter(candidate_hashes_df, col("hashed")), compression=COMPRESSION
    )
    return apply_bloom_filter(
        df, bloom_filter, row_hash, passing=False
    ), _build_row_versions(apply_bloom_filter(df, bloom_filter, row_hash))


def _build_row_versions(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``copies`` count and its normalised ``repaired`` struct.

    ``stands`` marks the one version retained per repaired row. ``touched`` marks all versions of a
    repaired row, unless it comes from a single, unchanged source row. Exact duplicates are
    collapsed first, so each window partition holds only distinct versions.
    """
    original_row = struct(*df.columns)
    versions_df = collapse_duplicates(df).withColumn(
        "repaired", struct(*map(_normalise_code, df.columns))
    )
    repaired_window = Window.partitionBy("repaired")
    is_representative = row_number().over(repaired_window.orderBy(original_row)) == 1
    is_affected = (F.sum(COPIES_COL).over(repaired_window) > 1) | (
        original_row != col("repaired")
    )
    flagged_df = versions_df.withColumns(
        {"stands": is_representative, "touched": is_affected}
    )
    return materialize(flagged_df, compression=COMPRESSION)


def _simulate_subscriber_states(
    dry_run: Migration, initial_tables: dict[str, DataFrame], state_col: str
) -> DataFrame:
    """Dry-run a wave from ``initial_tables`` and return the state of each selected subscriber."""
    dry_run.store.initial = initial_tables.get
    dry_run.select()
    dry_run.stage()
    dry_run.validate()
    count_checks = [
        col(count_col) == EXPECTED_COUNTS[count_col]
        for count_col in COUNT_COLUMNS.values()
    ]
    is_ready = all_of(count_checks) & expr("error_rows = 0 AND NOT count_mismatch")
    # Ineligible whitelist rows and progress flags don't affect the state.
    tables = {table: dry_run.store.read(table) for table in WAVE_TABLE_SCHEMAS}
    tables["whitelist"] = tables["whitelist"].filter(is_eligible())
    tables["progress"] = tables["progress"].limit(0)
    selected_df = wave_outcome(tables.get, dry_run.wave).filter("selected")
    return selected_df.select(
        "subscriber_id", when(is_ready, "ready").otherwise("defective").alias(state_col)
    )

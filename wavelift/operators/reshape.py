"""Helpers for unioning, unpivoting and counting rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when
from pyspark.sql.types import StructType

from wavelift.functions.logic import in_any_row, total
from wavelift.operators.joins import Keys, normalize_keys
from wavelift.session import get_parallelism

COPIES_COL = "copies"
# Maximum number of copies to generate from one row without repartitioning.
_COPIES_CHUNK_SIZE = 1000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation by key replaces a chain of outer joins: it needs a single
    shuffle, and hot keys are partially aggregated before it.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(on: Keys, *dfs: DataFrame) -> DataFrame:
    """Sum each non-key column by key across all DataFrames, defaulting to 0 if absent."""
    keys = normalize_keys(on)
    combined = union_by_name(*dfs)
    sums = [total(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*sums)


def merge_flags(on: Keys, *dfs: DataFrame) -> DataFrame:
    """Return one row per key across all DataFrames, with each flag true if it is true in any row."""
    keys = normalize_keys(on)
    combined = union_by_name(*dfs)
    flags = [
        in_any_row(name).alias(name) for name in combined.columns if name not in keys
    ]
    return combined.groupBy(*keys).agg(*flags)


def get_row_weight(df: DataFrame) -> Column:
    """Return how many rows each row represents: ``copies`` if that column exists, otherwise 1."""
    return col(COPIES_COL) if COPIES_COL in df.columns else lit(1)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and store their count in ``copies``, summing any existing counts."""
    return df.groupBy(*df.drop(COPIES_COL).columns).agg(
        F.sum(get_row_weight(df)).alias(COPIES_COL)
    )


def multiply_copies(df: DataFrame, factor_col: str) -> DataFrame:
    """Multiply ``copies`` by ``factor_col``, then drop ``factor_col``."""
    return df.withColumn(COPIES_COL, expr(f"{COPIES_COL} * {factor_col}")).drop(
        factor_col
    )


def repeat(df: DataFrame) -> DataFrame:
    """Undo :func:`collapse_duplicates`: repeat each row ``copies`` times, if that column exists.

    Small counts are expanded within their partition. Large ones are first split into chunks and
    repartitioned across the cluster, so only those few rows are shuffled. ``df`` is read twice.
    """
    if COPIES_COL not in df.columns:
        return df
    columns = [f"`{name}`" for name in df.columns if name != COPIES_COL]
    chunks = (
        df.filter(f"{COPIES_COL} > {_COPIES_CHUNK_SIZE}")
        .selectExpr(
            "*",
            f"explode(sequence(0, {COPIES_COL} - 1, {_COPIES_CHUNK_SIZE})) AS _start",
        )
        .repartition(get_parallelism(df.sparkSession), "_start", *columns)
        .selectExpr(
            *columns,
            f"least({COPIES_COL} - _start, {_COPIES_CHUNK_SIZE}) AS {COPIES_COL}",
        )
    )
    combined = df.filter(
        f"{COPIES_COL} BETWEEN 1 AND {_COPIES_CHUNK_SIZE}"
    ).unionByName(chunks)
    return combined.selectExpr(
        *columns, f"explode(sequence(1, {COPIES_COL})) AS _copy"
    ).drop("_copy")


def unpivot_attributes(
    df: DataFrame, id_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot each row into one ``name``, ``value`` row per entry of ``values``, including nulls."""
    pairs = [
        struct(lit(name).alias("name"), value.alias("value"))
        for name, value in values.items()
    ]
    return df.select(*id_cols, inline(array(*pairs)))


def explode_matching_labels(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Explode each row into one row per matching condition, with its label in ``label_col``."""
    labels = array(*[when(condition, label) for label, condition in conditions.items()])
    return df.select(*id_cols, explode(labels).alias(label_col)).filter(
        col(label_col).isNotNull()
    )


def max_row_per_key(
    df: DataFrame, on: Keys, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row, plus any extra aggregates.

    Nulls sort lowest. This uses an aggregation rather than a window, so a hot key is reduced to
    one row per task before the shuffle, and streaming DataFrames are supported.
    """
    keys = normalize_keys(on)
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_best"), *extra_aggs
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 1 :])

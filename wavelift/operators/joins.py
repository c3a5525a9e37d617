"""Skew-tolerant equi-joins that stay parallel when one key holds a large share of the rows.

No broadcast is forced here. Spark broadcasts a side only after comparing its size with
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wavelift.functions.logic import all_of, is_true

Keys = str | Sequence[str]

MATCH_COUNT_COL = "match_count"


def normalize_keys(on: Keys) -> list[str]:
    """Return one or more column names as a list."""
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` with a plan that lets Spark split skewed partitions.

    Adaptive query execution splits an oversized join partition across tasks only if both sides
    come directly from a shuffle and nothing downstream relies on the join's partitioning. A side
    that was just aggregated by the join key, or a second join or aggregation on it, prevents this,
    leaving the hot key in one task. Also joining on a hash of the key doesn't change the result,
    but gives the join a partitioning that no other operator shares. The hash appears only in the
    join condition: as a column it would be shuffled with every row, and it doesn't compress.
    """
    keys = normalize_keys(on)
    left_keys = [f"_left_{key}" for key in keys]
    right_keys = [f"_right_{key}" for key in keys]
    left = left.withColumnsRenamed(dict(zip(keys, left_keys)))
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    keys_match = all_of(
        col(left_key) == col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    )
    hashes_match = F.hash(lit(how), *left_keys) == F.hash(lit(how), *right_keys)
    preserves_right = how.startswith(("right", "full", "outer"))
    key_exprs = (
        map(coalesce, left_keys, right_keys) if preserves_right else map(col, left_keys)
    )
    key_cols = [column.alias(key) for column, key in zip(key_exprs, keys)]
    return (
        left.join(right, keys_match & hashes_match, how)
        .select(*key_cols, "*")
        .drop(*left_keys, *right_keys)
    )


def _select_distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    # Spark can't split the right side of a semi, anti or left join, so deduplicate it.
    return rows.select(*normalize_keys(on)).distinct()


def semi_join(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``others``, preserving duplicates."""
    return skew_join(rows, _select_distinct_keys(others, on), on, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key doesn't exist in ``others``. Null keys never match."""
    return skew_join(rows, _select_distinct_keys(others, on), on, "left_anti")


def null_aware_anti_join(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Apply SQL's ``NOT IN`` without the broadcast of ``others`` that Spark's version requires.

    Returns all rows if ``others`` is empty, and none if it contains a null key. Otherwise, drops
    the rows with a matching or null key.
    """
    counts = others.agg(
        struct(count("*").alias("all"), count(key).alias("known"))
    ).scalar()
    is_comparable = col(key).isNotNull() & (counts["known"] == counts["all"])
    return anti_join(rows, others, key).filter((counts["all"] == 0) | is_comparable)


def add_match_flag(
    rows: DataFrame, others: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``others``."""
    flagged_keys = _select_distinct_keys(others, on).withColumn(flag_col, lit(True))
    return skew_join(rows, flagged_keys, on, "left").withColumn(
        flag_col, is_true(flag_col)
    )


def lookup_unique(rows: DataFrame, source: DataFrame, on: Keys) -> DataFrame:
    """Add ``match_count`` and the non-key columns of the unique matching ``source`` row.

    The looked-up columns are null if there is no match or there are several, even identical ones.
    The join never fans out, and no match is picked arbitrarily.
    """
    keys = normalize_keys(on)
    value_cols = [name for name in source.columns if name not in keys]
    match_count = count("*")
    lookup = source.groupBy(*keys).agg(
        *[when(match_count == 1, F.max(name)).alias(name) for name in value_cols],
        match_count.alias(MATCH_COUNT_COL),
    )
    return skew_join(rows, lookup, keys, "left").fillna({MATCH_COUNT_COL: 0})


def find_duplicate_keys(source: DataFrame, on: Keys) -> DataFrame:
    """Return the keys with multiple matches in :func:`lookup_unique`, and their ``match_count``."""
    counts = source.groupBy(*normalize_keys(on)).agg(count("*").alias(MATCH_COUNT_COL))
    return counts.filter(col(MATCH_COUNT_COL) > 1)

"""INSERT, UPDATE and MERGE implemented as DataFrame transformations.

Updates never change the row count, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wavelift.operators.joins import (
    MATCH_COUNT_COL,
    Keys,
    anti_join,
    normalize_keys,
    lookup_unique,
    add_match_flag,
)

_MATCHED_COL = "_matched"


def conform_to_schema(
    df: DataFrame, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra columns.

    With ``by_position``, columns are matched by position instead of by name.
    """
    if by_position:
        df = df.toDF(*schema.names)
    input_cols = df.columns
    source_exprs = {
        name: f"`{name}`" if name in input_cols else "NULL" for name in schema.names
    }
    return df.selectExpr(
        *[
            f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def insert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``target`` with ``source`` appended, filling missing columns with null."""
    return target.unionByName(conform_to_schema(source, target.schema))


def update(
    target: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns where ``condition`` is true. Rows where it is false or null are unchanged."""
    return target.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_in(
    target: DataFrame,
    keys: DataFrame,
    on: Keys,
    assignments: Mapping[str, object],
    condition: Column | None = None,
) -> DataFrame:
    """Set columns on rows whose join key is in ``keys`` and that satisfy ``condition``, if given."""
    should_update = (
        col(_MATCHED_COL) if condition is None else col(_MATCHED_COL) & condition
    )
    return update(
        add_match_flag(target, keys, on, _MATCHED_COL), should_update, assignments
    ).select(target.columns)


def update_from(target: DataFrame, source: DataFrame, on: Keys) -> DataFrame:
    """Copy the non-key columns of ``source``, setting them to null unless exactly one row matches."""
    value_cols = [name for name in source.columns if name not in normalize_keys(on)]
    return lookup_unique(target.drop(*value_cols), source, on).select(target.columns)


def merge_update(target: DataFrame, source: DataFrame, on: Keys) -> DataFrame:
    """Copy the non-key columns of ``source``, keeping existing values unless exactly one row matches."""
    source_aliases = {
        name: f"_new_{name}"
        for name in source.columns
        if name not in normalize_keys(on)
    }
    joined_df = lookup_unique(target, source.withColumnsRenamed(source_aliases), on)
    assignments = {name: col(alias) for name, alias in source_aliases.items()}
    return update(joined_df, col(MATCH_COUNT_COL) == 1, assignments).select(
        target.columns
    )


def get_merge_inserts(
    target: DataFrame, source: DataFrame, on: Keys, scope: Column | None = None
) -> DataFrame:
    """Return the rows an insert-only merge would add: ``source`` rows with no match in ``target``.

    Source rows are not deduplicated. Only target rows that satisfy ``scope`` count as a match. Only
    the new rows are returned, so callers can append to a stored table instead of rewriting it.
    """
    scoped_target = target if scope is None else target.filter(scope)
    return conform_to_schema(anti_join(source, scoped_target, on), target.schema)

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.support import row_multiset, create_df
from wavelift.llm.frames import to_internal_columns, number_duplicates, restore_columns


def test_column_resolution_is_case_insensitive_and_prefers_exact_match(spark):
    docs = create_df(
        spark, "DOC_ID int, Text string, text string", (1, "extra", "real")
    )
    internal_df = to_internal_columns(docs)
    assert row_multiset(internal_df.select("doc_id", "text")) == row_multiset(
        [(1, "real")]
    )
    assert restore_columns(internal_df, docs).columns == docs.columns and row_multiset(
        restore_columns(internal_df, docs)
    ) == row_multiset(docs)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="need a column text"):
        to_internal_columns(create_df(spark, "doc_id long, body string"))


def test_duplicates_are_numbered_consecutively_across_partitions_including_null_keys(
    spark,
):
    rows = [*[("a", True)] * 50, *[(None, True)] * 7, ("b", False), ("b", None)]
    df = create_df(spark, "key string, chosen boolean", *rows).repartition(5)
    numbered_df = number_duplicates(df, col("chosen"), "key").select("key", "turn")
    expected = [
        *(("a", n) for n in range(50)),
        *((None, n) for n in range(7)),
        ("b", 0),
        ("b", 0),
    ]
    assert row_multiset(numbered_df) == row_multiset(expected)

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, length, lit

from tests.support import row_multiset, create_df
from wavelift.operators.changes import (
    conform_to_schema,
    insert,
    get_merge_inserts,
    merge_update,
    update,
    update_from,
    update_in,
)
from wavelift.operators.quality import (
    FieldRule,
    find_count_mismatches,
    find_rule_violations,
)
from wavelift.operators.reshape import (
    max_row_per_key,
    sum_by_key,
    collapse_duplicates,
    unpivot_attributes,
)

SCHEMA = "key string, value long"


@pytest.fixture
def target(spark):
    return create_df(
        spark, SCHEMA, ("a", 1), ("b", 2), ("c", 3), ("d", None), (None, 5)
    )


@pytest.fixture
def source(spark):
    return create_df(
        spark,
        SCHEMA,
        ("a", 10),
        ("b", 20),
        ("b", 20),
        ("d", None),
        ("e", 50),
        (None, 60),
    )


def test_insert_matches_columns_by_name_and_fills_missing_with_null(spark, target):
    result_df = insert(target, create_df(spark, "extra long, key string", (0, "z")))
    assert row_multiset(result_df) - row_multiset(target) == row_multiset([("z", None)])


def test_conform_by_position_ignores_column_names(spark, target):
    result_df = conform_to_schema(
        create_df(spark, "value string, key int", ("z", 9)),
        target.schema,
        by_position=True,
    )
    assert result_df.dtypes == target.dtypes
    assert row_multiset(result_df) == row_multiset([("z", 9)])


def test_update_skips_rows_with_null_condition(target):
    updated_df = update(
        target, col("value") > 2, {"key": "big", "value": length("key")}
    )
    assert row_multiset(updated_df) == row_multiset(
        [("a", 1), ("b", 2), ("big", 1), ("d", None), ("big", None)]
    )


def test_update_in_requires_matching_key_and_condition(target, source):
    updated_df = update_in(target, source, "key", {"value": 0}, col("value") > 1)
    assert row_multiset(updated_df) == row_multiset(
        [("a", 1), ("b", 0), ("c", 3), ("d", None), (None, 5)]
    )


def test_update_from_sets_null_without_exactly_one_match(target, source):
    assert row_multiset(update_from(target, source, "key")) == row_multiset(
        [("a", 10), ("b", None), ("c", None), ("d", None), (None, None)]
    )


def test_merge_update_preserves_rows_without_exactly_one_match(target, source):
    assert row_multiset(merge_update(target, source, "key")) == row_multiset(
        [("a", 10), ("b", 2), ("c", 3), ("d", None), (None, 5)]
    )


def test_merge_inserts_include_duplicates_and_null_keys(target, source):
    assert row_multiset(get_merge_inserts(target, source, "key")) == row_multiset(
        [("e", 50), (None, 60)]
    )
    assert row_multiset(
        get_merge_inserts(target, source, "key", scope=col("value") == 1)
    ) == row_multiset([("b", 20), ("b", 20), ("d", None), ("e", 50), (None, 60)])


def test_repeated_merge_inserts_only_null_keys(target, source):
    merged_df = insert(target, get_merge_inserts(target, source, "key"))
    assert row_multiset(get_merge_inserts(merged_df, source, "key")) == row_multiset(
        [(None, 60)]
    )


def test_unpivot_preserves_nulls(spark):
    df = create_df(spark, "key string, size string", ("a", None))
    unpivoted_df = unpivot_attributes(
        df, ["key"], {"kind": lit("line"), "size": col("size")}
    )
    assert row_multiset(unpivoted_df) == row_multiset(
        [("a", "kind", "line"), ("a", "size", None)]
    )


def test_collapse_duplicates_sums_existing_counts(source):
    assert row_multiset(
        collapse_duplicates(collapse_duplicates(source).drop("value")).filter(
            "key = 'b'"
        )
    ) == row_multiset([("b", 2)])


def test_max_row_per_key_takes_values_from_single_row(spark):
    df = create_df(
        spark, "key string, x long, y long", ("a", None, 9), ("a", 1, None), ("a", 1, 2)
    )
    assert row_multiset(
        max_row_per_key(df, "key", ["x", "y"], count("*"))
    ) == row_multiset([("a", 1, 2, 3)])


def test_rule_violations_list_failed_fields_in_order(spark):
    df = create_df(
        spark,
        "id long, a long, b long, c long",
        (1, None, None, 1),
        (2, 1, None, 1),
        (3, 1, 1, None),
        (4, 1, 1, 1),
        (9, None, None, None),
    )
    rule = FieldRule(
        {"A": "a IS NULL", "B": "b IS NULL"}, unlabelled=["c IS NULL"], scope="id < 9"
    )
    assert row_multiset(find_rule_violations(df, [rule], ["id"])) == row_multiset(
        [(1, "A, B, "), (2, "B, "), (3, None)]
    )


def test_count_mismatches_can_skip_incomplete_keys(spark):
    counts_df = sum_by_key(
        "key",
        create_df(
            spark,
            "key string, x int",
            ("fine", 1),
            ("double", 1),
            ("double", 1),
            ("half", 1),
        ),
        create_df(spark, "key string, y int", ("fine", 2), ("double", 2)),
    )
    expected = {"x": 1, "y": 2}
    assert row_multiset(find_count_mismatches(counts_df, expected)) == row_multiset(
        [("double", 2, 2), ("half", 1, 0)]
    )
    assert row_multiset(
        find_count_mismatches(counts_df, expected, skip_incomplete=True)
    ) == row_multiset([("double", 2, 2)])

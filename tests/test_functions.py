from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support import row_multiset, create_df
from wavelift.functions.logic import case_when, in_any_row, single_distinct_value, total
from wavelift.functions.text import (
    concat_non_null,
    decode_prefix,
    empty_as_null,
    normalise_name,
)
from wavelift.functions.times import (
    seconds_between,
    start_of_hour,
    timestamp_ntz_literal,
)

# The test session's time zone skips from 02:00 to 03:00 on this day.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15)


def test_only_empty_strings_become_null(spark):
    df = create_df(spark, "text string, number long", ("", 0), (" ", 1), ("a", None))
    assert row_multiset(empty_as_null(df)) == row_multiset(
        [(None, 0), (" ", 1), ("a", None)]
    )


def test_concatenation_skips_nulls(spark):
    df = create_df(spark, "a string, b string", ("x", "y"), ("x", None), (None, None))
    assert row_multiset(df.select(concat_non_null("a", "b"))) == row_multiset(
        [("xy",), ("x",), (None,)]
    )


def test_decode_prefix_requires_exact_prefix_match(spark):
    df = create_df(
        spark, "code string", ("B2B_SME",), ("B2C",), ("b2b",), (" B2B",), (None,)
    )
    decoded = df.select(
        decode_prefix("code", {"B2B": "firm", "B2C": "home"}, default="other")
    )
    assert row_multiset(decoded) == row_multiset(
        [("firm",), ("home",), ("other",), ("other",), ("other",)]
    )


def test_normalise_name_ignores_case_accents_and_punctuation(spark):
    # Synthetic variants of one name: composed (NFC), decomposed (NFD) and uppercase.
    variants = ["Řípa-Nováková", "Řípa Nováková", "  RIPA,  NOVAKOVA\n"]
    df = create_df(spark, "name string", *zip(variants), (" .",), ("商会",))
    normalised = df.select(normalise_name(col("name")))
    assert row_multiset(normalised) == row_multiset(
        [("ripa novakova",)] * 3 + [(None,), ("商会",)]
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    df = create_df(spark, "moment timestamp_ntz", (DST_GAP_TIME,))
    start_time = timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30, 14, 500_000))
    result = df.select(
        start_of_hour("moment"),
        seconds_between(start_time, col("moment")),
        timestamp_ntz_literal(DST_GAP_TIME),
    )
    assert row_multiset(result) == row_multiset(
        [(datetime(2024, 3, 10, 2), Decimal("3600.5"), DST_GAP_TIME)]
    )


def test_case_when_returns_first_matching_label(spark):
    df = create_df(
        spark, "a boolean, b boolean", (True, True), (None, True), (False, None)
    )
    labels = df.select(case_when({"a": col("a"), "b": col("b")}, "none"))
    assert row_multiset(labels) == row_multiset([("a",), ("b",), ("none",)])


def test_aggregates_handle_nulls(spark):
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), ("b", 2), ("c", None)]
    df = create_df(spark, "key string, n long", *rows)
    result = df.groupBy("key").agg(
        in_any_row(col("n") > 1), total("n"), single_distinct_value("n")
    )
    assert row_multiset(result) == row_multiset(
        [("a", False, 2, 1), ("b", True, 3, None), ("c", False, 0, None)]
    )

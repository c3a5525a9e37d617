from __future__ import annotations

from collections import Counter
from itertools import islice, product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_parse_url

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import row_multiset, get_final_plan
from wavelift.llm.line_frequency import LineFilterRules, filter_frequent_lines

SOURCE_COLUMN_DDL = ", source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(9)
    texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randint(0, 200))) for _ in range(150)
    ]
    texts += ["x " * count for count in (4, 5, 6, 30_000)]
    texts += [f"a b c d e {random_text(rng, count)} a b c d e" for count in (39, 40)]
    rows = [(*row, None) for row in (*enumerate(texts), *edge_case_rows(rng))]
    actual = filter_frequent_lines(
        create_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    ).select("doc_id", *METRIC_COLUMNS)
    assert row_multiset(actual) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text, _ in rows
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    rng = Random(2)
    menu = random_text(rng, 50)
    bodies = [random_text(rng, 30) for _ in range(12)]
    rows = [(n, f"Page  {n} OF 12\n{bodies[n]}\n\n{menu}", None) for n in range(7)]
    rows += [
        (7, f"{menu}\n{random_text(rng, 12)}", None),
        (8, f"{menu}\n{bodies[8]}", "other"),
    ]
    rows += [(9, None, None), *[(n, bodies[10], None) for n in range(10, 30)]]
    result = filter_frequent_lines(create_documents_df(spark, rows, SOURCE_COLUMN_DDL))
    actual = {
        row.doc_id: (row.text, row.n_removed_lines, row.kept)
        for row in result.collect()
    }
    assert all(actual[n] == (f"{bodies[n]}\n", 2, True) for n in range(7))
    assert actual[7][1:] == (1, False)
    assert actual[8] == (rows[8][1], 0, True)
    assert actual[9] == (None, 0, False)
    assert actual[10] == (bodies[10], 0, True)


@pytest.mark.parametrize("count", [1, 2, 8, 9, 60_000])
def test_removes_any_number_of_frequent_lines_and_keeps_unique_lines(spark, count):
    frequent_lines = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), count)
    ]
    rows = [
        (0, "\n".join(f"{line}\n{line}{suffix}" for line in frequent_lines), "s")
        for suffix in "!?"
    ]
    result = filter_frequent_lines(
        create_documents_df(spark, rows, SOURCE_COLUMN_DDL),
        rules=LineFilterRules(max_documents=1),
    )
    expected = ["\n".join(line + suffix for line in frequent_lines) for suffix in "!?"]
    assert sorted(row.text for row in result.collect()) == expected


def test_line_must_exceed_both_thresholds_and_host_can_be_an_expression(spark):
    rows = [
        (n, f"own {'x' * n}\n{'shared' * (n < 3)}", f"http://a.example/{n}")
        for n in range(10)
    ]
    docs = create_documents_df(spark, rows, ", url string")
    host = try_parse_url("url", lit("HOST"))
    for max_documents, max_share, expected_removed in (
        (2, 0.29, 3),
        (3, 0.29, 0),
        (2, 0.3, 0),
    ):
        result = filter_frequent_lines(
            docs,
            host,
            LineFilterRules(max_documents=max_documents, max_share=max_share),
        )
        assert result.agg(F.sum("n_removed_lines")).first()[0] == expected_removed


def unique_line(doc_id: int) -> str:
    return "own " + "".join(ascii_lowercase[int(digit)] for digit in str(doc_id))


def test_default_threshold_does_not_scale_with_host_size(spark):
    footers = ["\nHome"] * 6 + ["\nin five texts"] * 5 + [""] * 989
    rows = [
        (n, unique_line(n) + footer * 2, "large") for n, footer in enumerate(footers)
    ]
    result = filter_frequent_lines(create_documents_df(spark, rows, SOURCE_COLUMN_DDL))
    expected = [
        (n, unique_line(n), 2, 2) if n < 6 else (n, text, 0, 0) for n, text, _ in rows
    ]
    actual = result.select("doc_id", "text", "n_removed_lines", "n_removed_words")
    assert row_multiset(actual) == row_multiset(expected)


def test_short_lines_are_kept_only_below_min_line_length(spark):
    rows = [(n, f" Yes  {n}00 \n{unique_line(n)}\n\tlog  in\r", "s") for n in range(6)]
    docs = create_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    for min_length, removed_lines, removed_words in (
        (1, 2, 4),
        (5, 2, 4),
        (6, 1, 2),
        (7, 0, 0),
    ):
        result = filter_frequent_lines(
            docs, rules=LineFilterRules(max_share=0, min_line_length=min_length)
        )
        assert row_multiset(result.select("n_removed_lines", "n_removed_words")) == {
            (removed_lines, removed_words): 6
        }


def test_handles_empty_input_and_conflicting_columns_without_python_udfs(spark):
    assert (
        filter_frequent_lines(create_documents_df(spark, [], SOURCE_COLUMN_DDL)).count()
        == 0
    )
    column_names = ("host", "frequent", "cleaned", "lines")
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a", "s")], SOURCE_COLUMN_DDL),
        *column_names,
        "kept",
        "n_words",
    )
    result = filter_frequent_lines(docs)
    assert_columns_preserved(result, *column_names)
    assert "Python" not in get_final_plan(result)

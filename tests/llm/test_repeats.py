"""Test byte- and word-level deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from wavelift.llm.recompression import (
    RecompressionMatcher,
    remove_repeated_words,
    strip_repeated_words,
)
from wavelift.llm.repeats import PartitionLayout
from wavelift.llm.suffix_dedup import (
    SuffixMatcher,
    compute_bounded_lcp,
    burrows_wheeler_transform,
    remove_repeated_bytes,
)

# Use low thresholds so that a small dataset exercises every routing strategy.
SMALL_BLOCK_LAYOUT = PartitionLayout(
    block_bytes=3000, wide_load=2, narrow_load=5, single_load=12
)
ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def repetitive_rows() -> list[tuple]:
    rng = Random(5)
    passage = random_text(rng, 60)
    base = random_text(rng, 400)
    texts = [
        f"{random_text(rng, 20)} {passage}\n{random_text(rng, 9)}" for _ in range(30)
    ]
    texts += [
        apply_random_edits(rng, base, num_edits) for num_edits in (0, 0, 1, 3, 9, 20)
    ]
    texts += [" ".join(passage.split()[:count]) for count in (5, 34, 35, 36)]
    texts += [
        passage.replace(" ", " \t"),
        random_text(rng, 37) + " " + random_text(rng, 3),
    ]
    texts += [
        "ha " * 3000,
        "ha " * 35,
        "ho " * 35,
        "hu " * 36,
        "a" * 5000,
        "a" * 50,
        "a" * 49,
    ]
    texts += [(random_text(rng, period) + " ") * 12 for period in (2, 3, 7, 20, 50)]
    texts += [" ".join(rng.choices("xy", k=300)) for _ in range(6)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(rng)]


def expected_removal_masks(
    rows: list[tuple], width: int, keep_first: bool
) -> list[list[bool]]:
    def iter_windows(symbols):
        return (
            tuple(symbols[start : start + width])
            for start in range(len(symbols) - width + 1)
        )

    rows = [
        (math.inf if doc_id is None else doc_id, symbols) for doc_id, symbols in rows
    ]
    counts, min_doc_ids = Counter(), {}
    for doc_id, symbols in rows:
        for window in iter_windows(symbols):
            counts[window] += 1
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    masks = []
    for doc_id, symbols in rows:
        masks.append([False] * len(symbols))
        for start, window in enumerate(iter_windows(symbols)):
            if min_doc_ids[window] < doc_id if keep_first else counts[window] > 1:
                masks[-1][start : start + width] = [True] * width
    return masks


def expected_rows(rows: list[tuple], width: int, keep_first: bool) -> Counter:
    expected = Counter()
    for (doc_id, symbols), mask in zip(
        rows, expected_removal_masks(rows, width, keep_first)
    ):
        runs = [
            [*run]
            for removed, run in groupby(range(len(mask)), mask.__getitem__)
            if removed
        ]
        retained = tuple(
            symbol for symbol, removed in zip(symbols, mask) if not removed
        )
        expected[
            doc_id,
            len(mask),
            sum(mask),
            tuple((run[0], len(run)) for run in runs),
            retained,
        ] += 1
    return expected


@pytest.fixture
def small_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_CONF, 50)
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_CONF)


@pytest.mark.parametrize(
    "width, layout", [(50, None), (50, SMALL_BLOCK_LAYOUT), (15, SMALL_BLOCK_LAYOUT)]
)
def test_byte_deduplication_matches_brute_force(spark, small_batches, width, layout):
    rows = repetitive_rows()
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), width, layout
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(r.kept_bytes),
        )
        for r in result
    )
    assert actual == expected_rows(
        [(i, (t or "").encode()) for i, t in rows], width, True
    )


@pytest.mark.parametrize(
    "width, spare_first, layout",
    [
        (35, False, None),
        (35, False, SMALL_BLOCK_LAYOUT),
        (9, False, SMALL_BLOCK_LAYOUT),
        (12, True, SMALL_BLOCK_LAYOUT),
    ],
)
def test_word_deduplication_matches_brute_force(
    spark, small_batches, width, spare_first, layout
):
    rows = repetitive_rows()
    result = remove_repeated_words(
        create_documents_df(spark, rows), width, spare_first, layout
    ).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
            tuple(split_words(r.text)),
        )
        for r in result
    )
    assert actual == expected_rows(
        [(i, split_words(t)) for i, t in rows], width, spare_first
    )


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, " a\tb\nx y z  c\n"),
        (2, "x y\nz"),
        (3, None),
        (4, "  p  q "),
        (5, "d x y z "),
    ]
    actual = dict(
        strip_repeated_words(create_documents_df(spark, rows), window=3).collect()
    )
    assert actual == {1: " a\tb\nc\n", 3: None, 4: "  p  q ", 5: "d "}


def test_splitting_multibyte_character_produces_valid_text(spark):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, "abcé"), (2, "abcè"), (3, None)]), 4
    )
    actual = {row.doc_id: (row.text, row.kept_bytes) for row in result_df.collect()}
    assert actual == {1: ("abcé", "abcé".encode()), 2: ("�", b"\xa8"), 3: (None, b"")}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_conflicting_columns(spark, remove):
    assert remove(create_documents_df(spark, [])).count() == 0
    columns = ("block", "row", "kept", "length", "route")
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, None), (2, "")]), *columns, "N_Removed"
    )
    assert_columns_preserved(remove(docs), *columns)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=60), st.integers(1, 9)
)
def test_bounded_lcp_matches_brute_force(data, bound):
    suffixes = sorted(bytes(data[start:]) for start in range(len(data) + 1))
    ranks, bwt = burrows_wheeler_transform(np.array(data, np.uint8))
    assert [suffixes[rank] for rank in ranks] == [
        bytes(data[start:]) for start in range(len(data) + 1)
    ]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_bounded_lcp(bwt, bound).tolist() == [
        min(n, bound) for n in lcp_lengths
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=False),
    st.sampled_from([1, 2, 8, 20, 35]),
    st.integers(1, 6),
)
def test_anchor_is_independent_of_surrounding_text(rng, width, alphabet_size):
    def sample_letters(count: int) -> list[str]:
        return rng.choices("abcdef"[:alphabet_size], k=count)

    window = sample_letters(width)
    for matcher, separator in (
        (SuffixMatcher(width), ""),
        (RecompressionMatcher(width), " "),
    ):
        anchor_keys = set()
        for prefix_len, suffix_len in ((0, 0), (1, 30), (30, 1), (17, 17)):
            text = separator.join(
                sample_letters(prefix_len) + window + sample_letters(suffix_len)
            )
            anchors = matcher.anchors(matcher.read(pa.array([text])))
            anchor_keys.add(
                anchors.name[np.searchsorted(anchors.start, prefix_len, "right") - 1]
            )
        assert len(anchor_keys) == 1


def test_adjacent_windows_share_anchors():
    matcher = RecompressionMatcher(35)
    assert (
        len(
            matcher.anchors(
                matcher.read(pa.array([random_text(Random(1), 20_000)]))
            ).start
        )
        < 3000
    )

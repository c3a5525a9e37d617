from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from wavelift.llm.arrays import WordSequence, prefix_ranks, iter_chunk_bounds

TEXTS = st.lists(st.none() | st.text(" \t\n\x0b\x1c abé漢", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_sequence_matches_regex_split_and_respects_text_boundaries(texts):
    words = WordSequence(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [word.decode() for word in words.vocabulary.to_pylist()]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        split_words(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2**31]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_prefix_ranks_orders_suffixes_by_fixed_length_prefix(codes, depth):
    prefixes = [tuple(codes[start : start + depth]) for start in range(len(codes))]
    sorted_prefixes = sorted(set(prefixes))
    assert prefix_ranks(np.array(codes), depth).tolist() == [
        sorted_prefixes.index(p) + 1 for p in prefixes
    ]


def test_oversized_item_gets_its_own_chunk():
    assert list(iter_chunk_bounds(np.array([0, 2, 4, 50, 51, 51]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from wavelift.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from wavelift.llm.tokens import get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 128


def run_packing(docs, **kwargs):
    return pack_documents(
        docs,
        get_tokenizer_path(TOKENIZER),
        0,
        sequence_length=SEQUENCE_LENGTH,
        **kwargs,
    )


def random_document_rows(num_docs: int) -> list[tuple]:
    rng = Random(4)
    return [
        (doc_id, random_text(rng, rng.randint(1, 120))) for doc_id in range(num_docs)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_idx = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = (bin_idx, bin_loads[bin_idx])
        bin_loads[bin_idx] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


@pytest.mark.parametrize("odd", [False, True])
def test_packs_every_token_once_into_contiguous_nearly_full_sequences(spark, odd):
    rows = random_document_rows(600) + (edge_case_rows(Random(1)) if odd else [])
    chunks = run_packing(
        create_documents_df(spark, rows), group_bytes=100_000
    ).collect()
    expected = Counter()
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(TOKENIZER, [text for _, text in rows], 0)
    ):
        for start in range(0, len(token_ids), SEQUENCE_LENGTH):
            chunk_tokens = np.array(token_ids[start : start + SEQUENCE_LENGTH], "<u4")
            expected[
                doc_id, start, len(chunk_tokens), chunk_tokens.tobytes(), len(token_ids)
            ] += 1
    assert (
        Counter((c.doc_id, c.start, c.length, c.ids, c.doc_tokens) for c in chunks)
        == expected
    )

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in sequence_chunks]
            and total_length <= SEQUENCE_LENGTH
        )
    assert sum(chunk.length for chunk in chunks) > 0.97 * SEQUENCE_LENGTH * len(
        sequences
    )


def test_duplicate_rows_are_numbered_and_spread_across_groups_regardless_of_row_order(
    spark,
):
    rows = random_document_rows(100) + [(5000, "again")] * 50
    packed_df = run_packing(create_documents_df(spark, rows), group_bytes=5000)
    duplicate_chunks = packed_df.filter("doc_id = 5000").collect()
    assert sorted(chunk["copy"] for chunk in duplicate_chunks) == list(range(50))
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in duplicate_chunks).values())
        <= 6
    )
    assert row_multiset(packed_df) == row_multiset(
        run_packing(create_documents_df(spark, rows[::-1]), group_bytes=5000)
    )


def test_sequences_are_assembled_in_order_and_padded(spark):
    texts = ["a short one", "a somewhat longer one than that"]
    (sequence,) = assemble_sequences(
        run_packing(create_documents_df(spark, [*enumerate(texts)])), 9, 16
    ).collect()
    short_ids, long_ids = reference_token_ids(TOKENIZER, texts, 0)
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == (long_ids + short_ids + [9] * 16)[:16]
    )
    assert sequence.lengths == [len(long_ids), len(short_ids)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_packing(create_documents_df(spark, [])).count() == 0
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, None)]),
        "group",
        "count",
        "draw",
        "ids",
        "offset",
    )
    assert row_multiset(run_packing(docs)) == row_multiset(
        [(1, 0, 0, 1, bytes(4), 1, 0, 0)]
    )

"""Removes long byte strings that also occur in an earlier document, using suffix arrays.

The longest common prefix (LCP) array is computed from the Burrows-Wheeler transform (BWT) with the
breadth-first interval expansion of Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013). It finds LCP values in
increasing order, so it can stop at the minimum match length: adjacent suffixes not separated by
then share a prefix at least that long.

The BWT of the whole corpus would not fit in one task. Equal strings always share a minimizer, so
:mod:`wavelift.llm.repeats` co-locates passages by minimizer and each task transforms only its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from wavelift.llm.arrays import (
    ByteSequence,
    mix64,
    odd_factors,
    prefix_ranks,
    expand_ranges,
    run_starts,
)
from wavelift.llm.frames import to_internal_columns, restore_columns
from wavelift.llm.repeats import Anchors, PartitionLayout, remove_repeats

_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, layout: PartitionLayout | None = None
) -> DataFrame:
    """Remove all ``min_length``-byte substrings that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, may overlap, and
    are found in the original input, before any removal. The output has one row per input row, so
    an empty input gives an empty result. Null texts are treated as empty; they and texts shorter
    than ``min_length`` are unchanged. Texts of any length are searched in full. Rows with the same
    id, such as duplicate rows, are not deduplicated against each other, and a null id is treated
    as the largest possible id.

    Returns:
        ``docs`` with ``n_bytes`` (before removal), ``n_removed``, the maximal removed ``spans``
        and the remaining ``kept_bytes``. ``text`` holds the decoded remaining bytes, with U+FFFD
        replacing any partially removed character. A null ``text`` stays null.
    """
    deduped_df = remove_repeats(
        to_internal_columns(docs),
        SuffixMatcher(min_length),
        layout or PartitionLayout(),
    )
    text = make_valid_utf8(col("kept").cast("string"))
    kept_bytes = coalesce("kept", lit(b""))
    deduped_df = deduped_df.withColumns(
        {"text": text, "kept_bytes": kept_bytes, "n_bytes": col("length")}
    )
    return restore_columns(
        deduped_df, docs, "n_bytes", "n_removed", "spans", "kept_bytes"
    )


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds equal byte windows as intervals of a suffix array."""

    width: int
    spare_first: bool = True

    def read(self, texts: pa.Array | pa.ChunkedArray) -> ByteSequence:
        """Return the texts as a byte sequence."""
        return ByteSequence(texts)

    def anchors(self, texts: ByteSequence) -> Anchors:
        """Anchor each window at its minimizer."""
        starts, hashes = [], []
        for offset in range(0, len(texts.data) - self.width + 1, _WINDOW_BATCH_SIZE):
            minimizers = self._minimizers(
                texts.data[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1]
            )
            run_offsets = run_starts(minimizers)
            starts.append(offset + run_offsets)
            hashes.append(mix64(minimizers[run_offsets]))
        start = np.concatenate(starts)
        return Anchors(start, np.concatenate(hashes), start)

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum k-gram hash, where k is about half the window width."""
        chunk_size = 8 if self.width >= 16 else 1
        n_chunks = max(1, self.width // 2 // chunk_size)
        chunk_hashes = mix64(
            np.ndarray(len(data) - chunk_size + 1, f"<u{chunk_size}", data, strides=1)
        )
        hashes = np.zeros(len(data) - n_chunks * chunk_size + 1, np.uint64)
        for chunk_idx, factor in enumerate(odd_factors(n_chunks)):
            hashes += chunk_hashes[chunk_idx * chunk_size :][: len(hashes)] * factor
        n_covered = 1
        n_kgrams = self.width - n_chunks * chunk_size + 1
        while n_covered < n_kgrams:
            shift = min(n_covered, n_kgrams - n_covered)
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            n_covered = n_covered + shift
        return hashes

    def classes(self, texts: ByteSequence) -> np.ndarray:
        """Assign the same class id to suffixes that share their first ``width`` bytes."""
        suffix_ranks, bwt = burrows_wheeler_transform(texts.data)
        return np.cumsum(compute_bounded_lcp(bwt, self.width) < self.width)[
            suffix_ranks
        ]


def burrows_wheeler_transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array and the BWT (the symbol preceding each sorted suffix).

    Byte values are densely ranked starting at 2, and the sentinel 1 is appended.
    """
    byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0) + 1
    symbols = np.append(byte_ranks[data], 1).astype(np.uint16)
    suffix_ranks = prefix_ranks(symbols, len(symbols)) - 1
    bwt = np.empty_like(symbols)
    bwt[suffix_ranks] = np.roll(symbols, 1)
    return suffix_ranks, bwt


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The queue holds the suffix array intervals for strings of the current length. Extending them
    backwards by each preceding symbol gives the intervals for the next length. If a new interval
    ends at an unvisited boundary, the LCP there is the current length. Only those intervals are
    enqueued.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    same_symbol = bwt[order[1:]] == bwt[order[:-1]]
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[order] = np.arange(size)
    # The previous and next rows with the same symbol identify the first and last occurrence of
    # each symbol within an interval.
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[order[1:]] = np.where(same_symbol, order[:-1], -1)
    next_occurrence[order[:-1]] = np.where(same_symbol, order[1:], size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    start = np.zeros(1, np.int32)
    stop = np.full(1, size, np.int32)
    for length in range(max_lcp):
        sizes = stop - start
        rows = expand_ranges(start, sizes)
        start = np.sort(
            lf_mapping[rows.compress(prev_occurrence[rows] < start.repeat(sizes))]
        )
        stop = (
            np.sort(
                lf_mapping[rows.compress(next_occurrence[rows] >= stop.repeat(sizes))]
            )
            + 1
        )
        unvisited = lcp.take(stop) == max_lcp
        start = start.compress(unvisited)
        stop = stop.compress(unvisited)
        lcp[stop] = length
    return lcp[:size]

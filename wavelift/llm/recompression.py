"""Removes long word sequences that occur more than once, using recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016)
rewrites a text level by level. Each run of one symbol is merged into a new symbol, then the
alphabet is partitioned into left and right sets and every left-right pair is merged. Equal
substrings are rewritten identically except near their boundaries, so they share interior symbols.

A symbol's name is a hash of its parts, and one bit derived from that hash selects its set. Names
are therefore consistent across the cluster without shuffling a dictionary, and all levels run in
one Spark stage. Each symbol also records its context: the range of words it depends on. If the
context lies inside a window, every equal window contains the symbol, so the window can repeat only
if the symbol does. :mod:`wavelift.llm.repeats` finds the shared symbols and co-locates the
surrounding passages for exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wavelift.llm.arrays import (
    WordSequence,
    mix64,
    odd_factors,
    prefix_ranks,
    expand_ranges,
    run_starts,
)
from wavelift.llm.frames import to_internal_columns, restore_columns
from wavelift.llm.repeats import Anchors, PartitionLayout, remove_repeats

_SERIAL_BITS = 40
_WINDOW_BATCH_SIZE = 1 << 17


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    spare_first: bool = False,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Occurrences may be in the same document. Words are compared exactly, ignoring the whitespace
    between them, and matching runs on the original input, before any removal. The output has one
    row per input row, so an empty input gives an empty result. Null texts and texts shorter than
    ``window`` words are unchanged. Texts of any length are searched in full. Duplicate rows match
    each other, and ids, null or not, are ignored.

    With ``spare_first``, a window is removed only if it also occurs in a document with a smaller
    id; a null id is then treated as the largest possible id.

    Returns:
        ``docs`` with ``n_words`` (before removal), ``n_removed`` and the maximal removed ``spans``,
        all measured in words. The removed words and their trailing whitespace are deleted from
        ``text``, which is otherwise unchanged.
    """
    return restore_columns(
        _remove_repeated_windows(docs, window, spare_first, layout),
        docs,
        "n_words",
        "n_removed",
        "spans",
    )


def strip_repeated_words(
    docs: DataFrame,
    window: int = 35,
    spare_first: bool = False,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Deduplicate texts as in :func:`remove_repeated_words`, dropping rows that become empty."""
    deduped_df = _remove_repeated_windows(docs, window, spare_first, layout)
    return restore_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), docs
    )


def _remove_repeated_windows(
    docs: DataFrame, window: int, spare_first: bool, layout: PartitionLayout | None
) -> DataFrame:
    matcher = RecompressionMatcher(window, spare_first)
    deduped_df = remove_repeats(
        to_internal_columns(docs), matcher, layout or PartitionLayout()
    )
    return deduped_df.withColumns(
        {"text": col("kept").cast("string"), "n_words": col("length")}
    )


class Symbols(NamedTuple):
    """Symbols that span the words ``[start, stop)`` and depend on the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield each level's new symbols until every context exceeds ``max_context`` words."""
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, start + 1, start, start + 1)
    for level in count(1):
        # Adjacent symbols cannot be equal if their first or last words differ.
        first_word = words.take(symbols.start)
        last_word = words.take(symbols.stop - 1)
        symbols = symbols._replace(
            low=np.minimum(symbols.low, symbols.start - 1),
            high=np.maximum(symbols.high, symbols.stop + 1),
        )
        symbols = _extend_context(
            symbols, last_word[1:] == last_word[:-1], first_word[:-1] == first_word[1:]
        )
        symbols, runs = _merge_adjacent_symbols(
            symbols, symbols.name[1:] == symbols.name[:-1]
        )
        yield runs

        is_left = mix64(symbols.name + np.uint64(level)).view(np.int64) < 0
        symbols = _extend_context(symbols, ~is_left[1:], is_left[:-1])
        symbols, pairs = _merge_adjacent_symbols(symbols, is_left[:-1] & ~is_left[1:])
        yield pairs
        if (symbols.high - symbols.low).min() > max_context or len(symbols.name) == 1:
            return


def _extend_context(
    symbols: Symbols, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
) -> Symbols:
    """Extend each symbol's context to include the contexts of the neighbours it depends on."""

    def extend_bound(bound: np.ndarray, combine: np.ufunc) -> np.ndarray:
        extended, delta = bound.copy(), np.diff(bound)
        combine(extended[1:], bound[1:] - delta * depends_on_prev, out=extended[1:])
        combine(extended[:-1], bound[:-1] + delta * depends_on_next, out=extended[:-1])
        return extended

    return symbols._replace(
        low=extend_bound(symbols.low, np.minimum),
        high=extend_bound(symbols.high, np.maximum),
    )


def _merge_adjacent_symbols(
    symbols: Symbols, merge_mask: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge the neighbours flagged by ``merge_mask``; return all symbols and the new ones."""
    group_starts = np.flatnonzero(np.concatenate(([True], ~merge_mask)))
    sizes = np.diff(group_starts, append=len(symbols.name))
    new_idx = np.flatnonzero(sizes > 1)
    merged = symbols.take(group_starts)
    first = group_starts[new_idx]
    sizes = sizes[new_idx]
    last = first + sizes - 1
    a, b = odd_factors(2)
    merged.name[new_idx] = mix64(
        symbols.name[first] * a + symbols.name[last] * b + sizes.view(np.uint64)
    )
    merged.stop[new_idx] = symbols.stop[last]
    target_idx = np.repeat(new_idx, sizes - 1)
    source_idx = np.flatnonzero(merge_mask) + 1
    np.minimum.at(merged.low, target_idx, symbols.low[source_idx])
    np.maximum.at(merged.high, target_idx, symbols.high[source_idx])
    return merged, merged.take(new_idx)


@dataclass(frozen=True)
class RecompressionMatcher:
    """Finds equal word windows using their interior symbols."""

    width: int
    spare_first: bool = False

    def read(self, texts: pa.Array | pa.ChunkedArray) -> WordSequence:
        """Tokenise the texts into a word sequence."""
        return WordSequence(texts)

    def anchors(self, texts: WordSequence) -> Anchors:
        """Anchor each window at its longest interior symbol, falling back to its fingerprint."""
        parts = []
        for offset in range(0, len(texts.symbols) - self.width + 1, _WINDOW_BATCH_SIZE):
            words = texts.symbols[offset : offset + _WINDOW_BATCH_SIZE + self.width - 1]
            symbol_idx, symbols = self._interior_symbols(words)
            run_offsets = run_starts(
                np.where(symbol_idx < 0, -1 - np.arange(len(symbol_idx)), symbol_idx)
            )
            symbol_idx = symbol_idx[run_offsets]
            start = offset + run_offsets
            hashes = np.empty(len(start), np.uint64)
            occurrence = start.copy()
            hashes[symbol_idx < 0] = texts.fingerprints(
                start[symbol_idx < 0], self.width
            )
            hashes[symbol_idx >= 0] = symbols.name[symbol_idx[symbol_idx >= 0]]
            occurrence[symbol_idx >= 0] = (
                offset + symbols.start[symbol_idx[symbol_idx >= 0]]
            )
            parts.append((start, hashes, occurrence))
        return Anchors(*map(np.concatenate, zip(*parts, strict=True)))

    def _interior_symbols(self, words: np.ndarray) -> tuple[np.ndarray, Symbols]:
        """Return each window's selected symbol index (-1 if none) and the candidate symbols.

        Symbols spanning at least a quarter of the window are rare enough to rank equally. Shorter
        ones rank by length, and ties go to the symbol created first. Symbols shorter than an
        eighth of the window are too common to use.
        """
        n_windows = len(words) - self.width + 1
        target_length = max(1, self.width // 4)
        candidates = [
            new.take(np.flatnonzero(new.stop - new.start > target_length // 2))
            for new in recompress(words, self.width)
        ]
        symbols = Symbols(*map(np.concatenate, zip(*candidates, strict=True)))
        first_window = np.maximum(symbols.high - self.width, 0)
        window_counts = np.maximum(
            np.minimum(symbols.low + 1, n_windows) - first_window, 0
        )
        length = np.minimum(symbols.stop - symbols.start, target_length).astype(
            np.int64
        )
        rank = (target_length - length << _SERIAL_BITS) + np.arange(len(length))
        best_rank = np.full(n_windows, target_length << _SERIAL_BITS)
        np.minimum.at(
            best_rank,
            expand_ranges(first_window, window_counts),
            np.repeat(rank, window_counts),
        )
        symbol_idx = best_rank & (1 << _SERIAL_BITS) - 1
        return (
            np.where(best_rank < target_length << _SERIAL_BITS, symbol_idx, -1),
            symbols,
        )

    def classes(self, texts: WordSequence) -> np.ndarray:
        """Rank the windows by their actual words."""
        return prefix_ranks(texts.vocabulary.indices.to_numpy() + 1, self.width)

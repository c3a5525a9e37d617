"""Vectorised operations on text batches as flat arrays, avoiding per-byte and per-word loops."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Target chunk size. Batches are split because intermediate arrays are several times the text size.
_CHUNK_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the standard SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@cache
def odd_factors(count: int) -> np.ndarray:
    """Return fixed pseudo-random odd multipliers for hashing a sequence as a weighted sum."""
    return mix64(np.arange(1, count + 1)) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) segment ranges within ``max_size``; an oversized segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def unpack(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, sized to limit the memory of intermediate arrays."""
    for start, stop in iter_chunk_bounds(unpack(texts)[1], _CHUNK_BYTES):
        yield texts[start:stop]
    pa.default_memory_pool().release_unused()


class ByteSequence:
    """Texts flattened into one sequence of byte ``symbols``, with text boundaries in ``bounds``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.offsets = unpack(texts)
        self.bounds = self.offsets

    @property
    def symbols(self) -> np.ndarray:
        """The symbol value at each position. Values are consistent across batches."""
        return self.data

    def extent(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges."""
        return starts, stops

    def gap(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges to delete when removing the given symbol ranges."""
        return starts, stops

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the given symbol ranges as an Arrow binary array."""
        byte_starts, byte_ends = self.extent(starts, stops)
        offsets = lengths_to_offsets(byte_ends - byte_starts)
        data = np.empty(offsets[-1], np.uint8)
        for lo, hi in iter_chunk_bounds(offsets, 1 << 18):
            data[offsets[lo] : offsets[hi]] = self.data[
                expand_ranges(byte_starts[lo:hi], byte_ends[lo:hi] - byte_starts[lo:hi])
            ]
        return pack(data, offsets)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the texts minus the ranges, which must be sorted, disjoint and each in one text."""
        byte_starts, byte_ends = self.gap(starts, stops)
        boundaries = np.concatenate(
            ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_bytes = lengths_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return pack(self.data[keep_mask], self.offsets - removed_bytes)

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of ``width`` symbols at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset, factor in enumerate(odd_factors(width)):
            hashes += self.symbols[starts + offset] * factor
        return mix64(hashes)


class WordSequence(ByteSequence):
    """Texts flattened into one sequence of words, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        super().__init__(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def vocabulary(self) -> pa.DictionaryArray:
        """The words, dictionary-encoded against this batch's distinct words."""
        lengths = self.ends - self.starts
        return pack(
            self.data[self._in_word], lengths_to_offsets(lengths)
        ).dictionary_encode()

    @cached_property
    def symbols(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        distinct_words = self.vocabulary.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return word_hashes[self.vocabulary.indices.to_numpy()]

    def extent(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to byte ranges, excluding leading and trailing whitespace."""
        return self.starts[starts], self.ends[stops - 1]

    def gap(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges to delete for the word ranges, including trailing whitespace."""
        next_word_starts = np.append(self.starts, len(self.data))[stops]
        return self.starts[starts], np.minimum(
            next_word_starts, self.offsets[self.text_of(starts) + 1]
        )


def prefix_ranks(codes: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes of a positive integer array by their first ``depth`` values (1-based).

    Uses prefix doubling. Each pass packs the position and as many previous ranks as fit into
    64-bit keys and sorts those directly, which is several times faster than an argsort.
    """
    size, prefix_len = len(codes), 1
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = codes.astype(np.uint64)
    while True:
        rank_bits = int(ranks.max()).bit_length()
        next_prefix_len = min(
            depth, prefix_len * max(2, (64 - position_bits) // rank_bits)
        )
        shifts = [
            min(shift, next_prefix_len - prefix_len)
            for shift in range(prefix_len, next_prefix_len, prefix_len)
        ]
        keys = ranks.copy()
        for shift in shifts:
            keys <<= np.uint64(rank_bits)
            keys[: max(0, size - shift)] |= ranks[shift:]
        if rank_bits * (len(shifts) + 1) + position_bits <= 64:
            keys = np.sort(keys << np.uint64(position_bits) | positions)
            order = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
            keys >>= np.uint64(position_bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = np.cumsum(np.concatenate(([True], keys[1:] != keys[:-1])))
        ranks[order], prefix_len = sorted_ranks.view(np.uint64), next_prefix_len
        if prefix_len == depth or sorted_ranks[-1] == size:
            return ranks.view(np.int64)

"""Encode text as token ids with the ``tokenizers`` library.

Most words in a corpus repeat, and per-word work dominates the library's runtime. For tokenizers
whose tokens are known never to cross a word boundary, text is split at those boundaries, each
distinct segment is encoded once, and the ids are reassembled. All other tokenizers receive whole
texts. Both paths produce the same ids.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wavelift.llm.arrays import lengths_to_offsets, pack, iter_chunk_bounds, unpack
from wavelift.llm.frames import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 << 20
_ENCODE_BATCH_BYTES = 1 << 16

# Normalizers and pre-tokenizers that guarantee a token boundary before whitespace and between a
# letter and punctuation: the standard byte-level split, and a split into lowercase words.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_WORD_LEVEL_PIPELINES = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]
# Flags that make an added token depend on the surrounding text.
_CONTEXT_SENSITIVE_FLAGS = ("lstrip", "rstrip", "single_word")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a tokenizer definition to all executors. Its size scales with the vocabulary."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes batches of texts without adding special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._marks = _build_byte_mask(
            "".join(set(string.punctuation) - set(added_token_chars))
        )
        self.wordwise = (
            (config["normalizer"], config["pre_tokenizer"]) in _WORD_LEVEL_PIPELINES
            and not config["model"].get("dropout")
            and not any(character.isspace() for character in added_token_chars)
            and not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in _CONTEXT_SENSITIVE_FLAGS
            )
        )
        self._pieces = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        # Arrow's allocator would otherwise retain the memory of old copies of the segment cache.
        pa.default_memory_pool().release_unused()
        data, offsets = unpack(texts)
        boundaries = self._cuts(data, offsets)
        segments = pack(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack(
            self._recall(segments.dictionary).take(segments.indices)
        )
        ends = (
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(ids.view(TOKEN_ID_DTYPE), ends[1:], end_id), ends + np.arange(
            len(ends)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are guaranteed to be token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.wordwise:
            left, right = data[:-1], data[1:]
            # Visible ASCII and U+00C0 to U+07FF are never whitespace.
            is_non_space = (left > 0x20) & (left < 0x7F)
            is_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            is_letter = (left | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = (
                is_non_space & ((right == 0x20) | (right == 0x0A))
                | is_letter & self._marks[right]
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, tokenizing only the cache misses."""
        input_indices = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(input_indices) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, *self._tokenize(misses)])
        result = ids.take(cache_indices)
        cache_keys = pa.concat_arrays([self._pieces, misses])
        counts = np.append(
            self._uses + (input_indices >= 0), np.ones(len(misses), np.int32)
        )
        while len(cache_keys) and cache_keys.nbytes + ids.nbytes > _REMEMBERED_BYTES:
            cache_keys = cache_keys.filter(counts > 1)
            ids = ids.filter(counts > 1)
            counts = counts[counts > 1] // 2
        self._pieces, self._ids, self._uses = cache_keys, ids, counts
        return result

    def _tokenize(self, segments: pa.Array) -> list[pa.Array]:
        encoded_batches = []
        for start, stop in iter_chunk_bounds(unpack(segments)[1], _ENCODE_BATCH_BYTES):
            texts = segments[start:stop].to_numpy(zero_copy_only=False)
            texts = [text.decode(errors="replace") for text in texts]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            encoded_batches.append(
                pack(np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), offsets)
            )
        return encoded_batches


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per process."""
    return Encoder(definition)

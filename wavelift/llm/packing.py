"""Packs tokenised documents into training sequences with first-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Documents
are hash-partitioned into groups of a few thousand, and each group is tokenised and packed
independently, so text is shuffled once and token ids are never shuffled. A tournament tree over the
remaining capacity of each sequence finds the first fit in logarithmic time.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wavelift.llm.arrays import lengths_to_offsets, pack, expand_ranges
from wavelift.llm.frames import map_numbered_groups, to_internal_columns, text_or_empty
from wavelift.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

_GROUP_BITS = 32
_ROW_BYTES = 64
_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    sequence_length: int = 1024,
    group_bytes: int = 8 << 20,
    seed: int = 1,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and assign every token to exactly one sequence.

    Null or empty text encodes to just ``end_id``, texts are never truncated, and empty input gives
    an empty result. Document ids may be null or duplicated. Rows with the same id and text are all
    packed, numbered in ``copy`` and spread across groups. Other columns are ignored. Pieces of
    equal length are ordered by a seeded hash, so the result doesn't depend on input row order.

    Args:
        docs: Input documents.
        tokenizer: Path on the driver to a tokenizer file in ``tokenizers`` format.
        end_id: End-of-document token id.
        sequence_length: Maximum number of tokens per sequence.
        group_bytes: Average text size per group, in bytes. Larger groups pack slightly better but
            need more memory.
        seed: Hash seed for group assignment.

    Returns:
        One row per piece, with ``doc_id``, ``copy``, its ``start`` in the document, ``length``,
        ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id`` and its ``offset`` in that
        sequence. Pieces within a sequence are contiguous.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence needs room for an id, not {sequence_length}")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    grouped_docs, num_groups = _assign_groups(
        to_internal_columns(docs), group_bytes, seed
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(
            group, encoder_for(tokenizer_bc.value), end_id, sequence_length
        )

    return map_numbered_groups(
        grouped_docs, "group", num_groups, pack_group, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Return the padded ``ids`` and piece ``lengths`` (for masking) of each ``sequence_id``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        token_ids,
        sequence_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.withColumns({"ids": padded, "lengths": col("parts.length")}).drop(
        "parts"
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items with first-fit decreasing and return each item's bin and offset within it.

    Tree leaves store each bin's remaining capacity; internal nodes store their subtree's maximum.
    """
    num_leaves = 1 << max(0, len(lengths) - 1).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[item], offsets[item] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node > 1 and remaining[node // 2] > (
            child_max := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = child_max
    return bins, offsets


def _assign_groups(
    docs: DataFrame, group_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return rows with their ``group`` and copy indices (``copies``), and the number of groups."""
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    total_bytes, has_duplicate_ids = docs.agg(
        F.sum(octet_length("text") + _ROW_BYTES), count("*") > count_distinct("doc_id")
    ).first()
    num_groups = 1 + (total_bytes or 0) // group_bytes
    # Counting duplicate rows shuffles the text, so skip it when ids are unique.
    if has_duplicate_ids:
        doc_counts = docs.groupBy("doc_id", "text").count()
    else:
        doc_counts = docs.withColumn("count", lit(1).cast("long"))
    salt = explode(sequence(lit(0), least("count", lit(num_groups)) - 1)).alias("turn")
    salted = doc_counts.select(
        "*", xxhash64(lit(seed), "doc_id", "text").alias("draw"), salt
    )
    group = (pmod("draw", lit(num_groups)) + col("turn")) % num_groups
    copies = sequence("turn", col("count") - 1, lit(num_groups)).alias("copies")
    return (
        salted.select(
            "doc_id", "text", "draw", copies, group.cast("int").alias("group")
        ),
        num_groups,
    )


def _pack_group(
    group: pa.Table, encoder: Encoder, end_id: int, capacity: int
) -> pa.Table:
    group = group.sort_by("draw")
    token_ids, doc_offsets = encoder.encode(group["text"], end_id)
    token_counts = np.diff(doc_offsets)
    piece_counts = -(-token_counts // capacity)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    bounds = np.append(
        np.repeat(doc_offsets[:-1], piece_counts) + starts, len(token_ids)
    )

    copies = group["copies"].combine_chunks()
    parent_idx = copies.value_parent_indices().to_numpy()
    piece_idx = expand_ranges(
        lengths_to_offsets(piece_counts)[parent_idx], piece_counts[parent_idx]
    )
    doc_idx = np.repeat(parent_idx, piece_counts[parent_idx])
    lengths = np.diff(bounds)[piece_idx]
    sequence_idx, sequence_offsets = first_fit_decreasing(lengths, capacity)
    return pa.table(
        {
            "doc_id": group["doc_id"].take(doc_idx),
            "copy": np.repeat(copies.flatten().to_numpy(), piece_counts[parent_idx]),
            "start": starts[piece_idx],
            "length": lengths,
            "ids": pack(token_ids, bounds).take(piece_idx),
            "doc_tokens": token_counts[doc_idx],
            "sequence_id": (group["group"][0].as_py() << _GROUP_BITS) + sequence_idx,
            "offset": sequence_offsets,
        }
    )

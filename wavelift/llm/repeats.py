"""Removes repeated windows from a corpus by exact matching, without shuffling every window.

A :class:`Matcher` assigns each window an *anchor* that depends only on the window's content, so
equal windows have equal anchors, and adjacent windows usually share one. The steps are:

1. Documents are grouped into blocks of a few megabytes.
2. Each block lists its distinct anchors. The lists are bucketed by anchor, and every anchor that
   occurs more than once is assigned a *route* (a shuffle key). All other windows are unique.
3. Each block emits the passages around routed anchors, keyed by route. A route identifies a region
   of the first block containing the anchor, so a long repeat is shuffled as one passage and
   co-located with its duplicates.
4. The matcher finds the equal windows among each route's passages by comparing actual symbols.
   Hashes are used only for partitioning: a collision costs time but never changes the result.
5. The repeated ranges are cogrouped with their source blocks and removed.

Very frequent passages do not cause task skew. Each block deduplicates its anchors and passages
before the shuffle. The more frequent an anchor is, the fewer anchors share its route, and windows
with the most frequent anchors are routed individually by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavelift.llm.arrays import (
    ByteSequence,
    mix64,
    lengths_to_offsets,
    pack,
    expand_ranges,
    run_starts,
    iter_chunk_bounds,
    unpack,
)
from wavelift.llm.frames import map_numbered_groups, ship_library, materialise

_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("place", "<u2"), ("load", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("route", "<i8")])
_MAX_LOAD = 0xFFFF
_ROUTE_BY_WINDOW = 0
_POSITION_BITS = 9
_PASSAGE_WINDOWS = 1024
_WINDOW_BATCH_SIZE = 1 << 17
_MATCH_BATCH_BYTES = (1 << 16) - 1
_NULL_ID = np.iinfo(np.int64).max

_CONSUMED_COLUMNS = ["text", "block", "row"]
_PASSAGE_SCHEMA = "route long, owner long, passage binary, block long, starts array<long>, length long"
_RANGE_SCHEMA = "block long, first long, stop long"
_RESULT_SCHEMA = "kept binary, length long, n_removed long, spans array<struct<start:long,length:long>>"


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor; each run ends where the next starts.

    Windows can be duplicates of each other only if their runs differ in ``occurrence``.
    """

    start: np.ndarray
    name: np.ndarray
    occurrence: np.ndarray


class Matcher(Protocol):
    """Interface for finding equal windows of ``width`` symbols.

    With ``spare_first``, a window counts as repeated if it also occurs in a document with a
    smaller id. Without it, an occurrence at any other position counts.
    """

    width: int
    spare_first: bool

    def read(self, texts: pa.Array | pa.ChunkedArray) -> ByteSequence:
        """Return the texts as a single sequence of symbols."""

    def anchors(self, texts: ByteSequence) -> Anchors:
        """Return the anchors of all windows. The sequence must contain at least one window."""

    def classes(self, texts: ByteSequence) -> np.ndarray:
        """Return a small class id per position; full windows share an id exactly when equal."""


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. These affect performance only, never the result.

    Attributes:
        block_bytes: Bytes of text per block. A larger document gets its own block.
        wide_load: Maximum occurrences for anchors to share a route per 8,192-symbol region.
        narrow_load: Maximum occurrences for anchors to share a route per 512-symbol region.
        single_load: Maximum occurrences for an anchor to get its own route. Above this, each
            window is routed individually.
    """

    block_bytes: int = 4 << 20
    wide_load: int = 64
    narrow_load: int = 1024
    single_load: int = 16384


def remove_repeats(
    df: DataFrame, matcher: Matcher, layout: PartitionLayout
) -> DataFrame:
    """Remove every symbol covered by a repeated window from documents in the internal schema.

    Returns:
        The rows with ``text`` replaced by the ``kept`` bytes (null for a null text), the original
        ``length`` and ``n_removed``, both in symbols, and the maximal removed ``spans``.
    """
    if matcher.width < 1:
        raise ValueError(f"a window needs at least one symbol, not {matcher.width}")
    ship_library(df.sparkSession)
    block_schema = StructType([*df.schema, *StructType.fromDDL("block long, row long")])
    blocks_df = materialise(
        df.mapInArrow(lambda batches: _assign_blocks(batches, layout), block_schema)
    )
    n_buckets = 1 + blocks_df.select("block").distinct().count() // 2

    anchors_df = blocks_df.select("block", "text").mapInArrow(
        lambda batches: _list_anchors(batches, matcher, n_buckets),
        "bucket int, block long, anchors binary",
    )
    routes_df = map_numbered_groups(
        anchors_df,
        "bucket",
        n_buckets,
        lambda anchor_lists: _route_anchors(anchor_lists, layout),
        "block long, routes binary",
    )
    passages_df = (
        blocks_df.groupBy("block")
        .cogroup(materialise(routes_df).groupBy("block"))
        .applyInArrow(
            lambda block, routes: _emit_candidate_passages(block, routes, matcher),
            _PASSAGE_SCHEMA,
        )
    )
    repeated_ranges_df = (
        passages_df.repartition("route")
        .sortWithinPartitions("route", "owner")
        .mapInArrow(lambda batches: _match_passages(batches, matcher), _RANGE_SCHEMA)
    )
    result_schema = StructType(
        [
            *blocks_df.drop(*_CONSUMED_COLUMNS).schema,
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    # Pass-through timestamp columns arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(result_schema)
    return (
        blocks_df.groupBy("block")
        .cogroup(repeated_ranges_df.groupBy("block"))
        .applyInArrow(
            lambda block, ranges: _remove_ranges(block, ranges, matcher).cast(
                arrow_schema
            ),
            result_schema,
        )
    )


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], layout: PartitionLayout
) -> Iterator[pa.RecordBatch]:
    """Assign block and row ids within each partition, so duplicate texts cannot skew blocks."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            unpack(batch["text"])[1], layout.block_bytes
        ):
            chunk = batch[start:stop].append_column(
                "block", np.full(stop - start, block_id)
            )
            yield chunk.append_column("row", np.arange(stop - start))
            block_id += 1


def _find_anchor_runs(
    texts: ByteSequence, matcher: Matcher
) -> tuple[Anchors, np.ndarray]:
    """Return the anchor runs, clipped to document boundaries, and each run's window count."""
    doc_start = texts.bounds[:-1]
    doc_stop = texts.bounds[1:] - matcher.width + 1
    doc_start, doc_stop = (
        doc_start[doc_start < doc_stop],
        doc_stop[doc_start < doc_stop],
    )
    if not len(doc_start):
        return Anchors(doc_start, doc_start.astype(np.uint64), doc_start), doc_start
    anchors = matcher.anchors(texts)
    boundaries = np.sort(
        np.concatenate((anchors.start, doc_start, doc_stop)), kind="stable"
    )
    start = boundaries[:-1]
    window_counts = np.diff(boundaries)
    doc_idx = np.searchsorted(doc_start, start, "right") - 1
    is_valid = (window_counts > 0) & (doc_idx >= 0) & (start < doc_stop[doc_idx])
    run_idx = np.searchsorted(anchors.start, start[is_valid], "right") - 1
    occurrence = (
        doc_idx[is_valid] if matcher.spare_first else anchors.occurrence[run_idx]
    )
    return (
        Anchors(start[is_valid], anchors.name[run_idx], occurrence),
        window_counts[is_valid],
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct anchors, grouped by bucket.

    The ``load`` field counts occurrences, with a long run counting as several. Its lowest bit
    flags anchors that already repeat within the block.
    """
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, stop in pairwise([*run_starts(block_ids), len(block_ids)]):
            runs, window_counts = _find_anchor_runs(
                matcher.read(batch["text"][start:stop]), matcher
            )
            order = np.argsort(runs.name)
            group_starts = run_starts(runs.name[order])
            occurrence = runs.occurrence[order]
            is_repeated = np.minimum.reduceat(
                occurrence, group_starts
            ) < np.maximum.reduceat(occurrence, group_starts)
            load = np.add.reduceat(
                -(-window_counts[order] // matcher.width), group_starts
            )
            anchors = np.empty(len(group_starts), _ANCHOR_DTYPE)
            anchors["anchor"] = runs.name[order[group_starts]]
            anchors["place"] = runs.start[order[group_starts]] >> _POSITION_BITS
            anchors["load"] = np.minimum(load, _MAX_LOAD // 2) * 2 + is_repeated
            bucket = ((anchors["anchor"] >> 32) * n_buckets >> 32).astype(np.int32)
            group_starts = run_starts(bucket)
            yield pa.record_batch(
                {
                    "bucket": bucket[group_starts],
                    "block": np.full(len(group_starts), block_ids[start]),
                    "anchors": pack(anchors, np.append(group_starts, len(anchors))),
                }
            )


def _route_anchors(anchor_lists: pa.Table, layout: PartitionLayout) -> pa.Table:
    """Assign a route to every anchor that occurs more than once; return the routes per block."""
    anchor_lists = anchor_lists.sort_by("block")
    data, offsets = unpack(anchor_lists["anchors"])
    anchors = data.view(_ANCHOR_DTYPE)
    offsets = offsets // _ANCHOR_DTYPE.itemsize
    block_ids = np.repeat(anchor_lists["block"].to_numpy(), np.diff(offsets))
    order = np.argsort(anchors["anchor"], kind="stable")
    group_starts = run_starts(anchors["anchor"][order])
    block_counts = np.diff(group_starts, append=len(order))
    first_entry = anchors[order[group_starts]]
    load = np.add.reduceat(anchors["load"][order] >> 1, group_starts, dtype=np.int64)
    block_hash = mix64(block_ids[order[group_starts]])
    position = first_entry["place"].astype(np.uint64)
    region = np.where(load <= layout.wide_load, position >> 4 << 1, position << 1 | 1)
    route = (
        mix64(
            np.where(
                load <= layout.narrow_load, block_hash + region, first_entry["anchor"]
            )
        )
        | 1
    )
    route = np.where(load <= layout.single_load, route.view(np.int64), _ROUTE_BY_WINDOW)

    anchor_routes = np.empty(len(anchors), _ROUTE_DTYPE)
    is_repeated = np.empty(len(anchors), bool)
    anchor_routes["anchor"] = anchors["anchor"]
    anchor_routes["route"][order] = np.repeat(route, block_counts)
    is_repeated[order] = np.repeat(
        (block_counts > 1) | (first_entry["load"] & 1 == 1), block_counts
    )
    offsets = lengths_to_offsets(is_repeated)[offsets]
    routes = pa.table(
        {
            "block": anchor_lists["block"],
            "routes": pack(anchor_routes[is_repeated], offsets),
        }
    )
    return routes.filter(np.diff(offsets) > 0)


def _emit_candidate_passages(
    block: pa.Table, routes: pa.Table, matcher: Matcher
) -> pa.Table:
    """Return a block's candidate duplicate passages with their routes."""
    block = block.sort_by("row")
    texts = matcher.read(block["text"])
    doc_ids = block["doc_id"].fill_null(_NULL_ID).to_numpy()
    start, window_counts, route = _find_routed_spans(texts, routes, matcher)
    is_hot = route == _ROUTE_BY_WINDOW
    parts = _deduplicate_passages(
        texts, doc_ids, start[~is_hot], window_counts[~is_hot], route[~is_hot], matcher
    )
    start = start[is_hot]
    window_counts = window_counts[is_hot]
    for lo, hi in iter_chunk_bounds(
        lengths_to_offsets(window_counts), _WINDOW_BATCH_SIZE
    ):
        window_starts = expand_ranges(start[lo:hi], window_counts[lo:hi])
        route = texts.fingerprints(window_starts, matcher.width).view(np.int64)
        parts += _deduplicate_passages(
            texts, doc_ids, window_starts, np.ones_like(window_starts), route, matcher
        )
    passages = pa.concat_tables(parts)
    return passages.append_column("block", pa.repeat(block["block"][0], len(passages)))


def _find_routed_spans(
    texts: ByteSequence, routes: pa.Table, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows by route; return each span's start, window count and route."""
    anchor_routes = unpack(routes["routes"])[0].view(_ROUTE_DTYPE)
    runs, window_counts = _find_anchor_runs(texts, matcher)
    route_idx = (
        pc.index_in(runs.name, pa.array(anchor_routes["anchor"]))
        .fill_null(-1)
        .to_numpy()
    )
    start = runs.start[route_idx >= 0]
    window_counts = window_counts[route_idx >= 0]
    route = anchor_routes["route"][route_idx[route_idx >= 0]]
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = (route[1:] != route[:-1]) | (
        start[1:] != (start + window_counts)[:-1]
    )
    is_span_start[run_starts(texts.text_of(start))] = True
    start = start[is_span_start]
    window_counts = np.add.reduceat(window_counts, np.flatnonzero(is_span_start))
    chunk_counts = -(-window_counts // _PASSAGE_WINDOWS)
    chunk_offsets = (
        expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * _PASSAGE_WINDOWS
    )
    window_counts = np.minimum(
        np.repeat(window_counts, chunk_counts) - chunk_offsets, _PASSAGE_WINDOWS
    )
    return (
        np.repeat(start, chunk_counts) + chunk_offsets,
        window_counts,
        np.repeat(route[is_span_start], chunk_counts),
    )


class _DistinctPassages(NamedTuple):
    """Distinct passages in order of appearance; ``code`` maps each input row to its passage."""

    code: np.ndarray
    passage: pa.Array
    route: np.ndarray
    owner: np.ndarray
    copies: np.ndarray


def _dictionary_encode_passages(
    passages: pa.Array, route: np.ndarray, owner: np.ndarray
) -> _DistinctPassages:
    encoded = passages.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    routes = np.empty(n_distinct, np.int64)
    min_owner = np.full(n_distinct, _NULL_ID)
    routes[codes] = route
    np.minimum.at(min_owner, codes, owner)
    return _DistinctPassages(
        codes, encoded.dictionary, routes, min_owner, np.bincount(codes)
    )


def _deduplicate_passages(
    texts: ByteSequence,
    doc_ids: np.ndarray,
    start: np.ndarray,
    window_counts: np.ndarray,
    route: np.ndarray,
    matcher: Matcher,
) -> list[pa.Table]:
    """Return one row per distinct passage, with its minimum document id and unresolved starts.

    Occurrences already confirmed as duplicates within the block are returned in a second table,
    as ranges with a null passage.
    """
    stop = start + window_counts + matcher.width - 1
    owner = doc_ids[texts.text_of(start)]
    distinct = _dictionary_encode_passages(texts.excerpts(start, stop), route, owner)
    is_duplicate = (
        owner > distinct.owner[distinct.code]
        if matcher.spare_first
        else distinct.copies[distinct.code] > 1
    )
    codes = distinct.code[~is_duplicate]
    offsets = lengths_to_offsets(np.bincount(codes, minlength=len(distinct.route)))
    length = np.empty_like(distinct.route)
    length[distinct.code] = stop - start
    dup_start, dup_stop = _merge_ranges(
        start[is_duplicate], stop[is_duplicate], texts.text_of(start[is_duplicate])
    )
    candidate_passages = {
        "route": distinct.route,
        "owner": distinct.owner,
        "passage": distinct.passage,
        "starts": pa.ListArray.from_arrays(
            offsets, start[~is_duplicate][np.argsort(codes)]
        ),
        "length": length,
    }
    duplicate_ranges = {
        "route": mix64(
            mix64(doc_ids[texts.text_of(dup_start)]) + dup_start.astype(np.uint64)
        ).view(np.int64),
        "owner": doc_ids[texts.text_of(dup_start)],
        "passage": pa.nulls(len(dup_start), pa.binary()),
        "starts": pa.ListArray.from_arrays(np.arange(len(dup_start) + 1), dup_start),
        "length": dup_stop - dup_start,
    }
    return [pa.table(candidate_passages), pa.table(duplicate_ranges)]


def _merge_ranges(
    start: np.ndarray, stop: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text. Input must be sorted by ``start``."""
    is_range_start = np.ones(len(start), bool)
    is_range_start[1:] = (start[1:] > np.maximum.accumulate(stop)[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    return start[is_range_start], np.maximum.reduceat(
        stop, np.flatnonzero(is_range_start)
    )


def _match_passages(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges of passages sorted by route and document id.

    When a route spans batches, only the first row of each distinct passage is carried over, so
    memory doesn't grow with the number of duplicates. Those rows' ranges may be emitted twice.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield _full_passage_ranges(batch.filter(batch["passage"].is_null()))
        batch = batch.filter(batch["passage"].is_valid())
        if not len(batch):
            continue
        batch = pa.concat_batches([*carryover, batch])
        route = batch["route"].to_numpy()
        owner = batch["owner"].to_numpy()
        distinct = _dictionary_encode_passages(batch["passage"], route, owner)
        is_duplicate = owner > distinct.owner[distinct.code]
        yield _full_passage_ranges(batch.filter(is_duplicate))
        passage_idx, start, stop = _find_repeated_ranges(distinct, matcher)
        bounds = np.searchsorted(passage_idx, np.arange(len(distinct.route) + 1))
        row_idx = batch["starts"].value_parent_indices().to_numpy()
        counts = np.where(
            is_duplicate[row_idx], 0, np.diff(bounds)[distinct.code[row_idx]]
        )
        range_idx = expand_ranges(bounds[distinct.code[row_idx]], counts)
        offsets = np.repeat(batch["starts"].flatten().to_numpy(), counts)
        block_ids = np.repeat(batch["block"].to_numpy()[row_idx], counts)
        yield pa.record_batch(
            {
                "block": block_ids,
                "first": offsets + start[range_idx],
                "stop": offsets + stop[range_idx],
            }
        )
        first_rows = run_starts(np.maximum.accumulate(distinct.code))
        carryover = [batch.take(first_rows[distinct.route == route[-1]])]


def _full_passage_ranges(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Return the ranges of passages that are duplicated in full."""
    row_idx = passages["starts"].value_parent_indices()
    start = passages["starts"].flatten()
    stop = pc.add(start, passages["length"].take(row_idx))
    return pa.record_batch(
        {"block": passages["block"].take(row_idx), "first": start, "stop": stop}
    )


def _find_repeated_ranges(
    distinct: _DistinctPassages, matcher: Matcher
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and stop of repeats in each passage's earliest occurrence.

    Whole routes are matched together in chunks sized to fit the CPU cache.
    """
    route_bounds = np.append(run_starts(distinct.route), len(distinct.route))
    ranges = []
    for lo, hi in iter_chunk_bounds(
        unpack(distinct.passage)[1][route_bounds], _MATCH_BATCH_BYTES
    ):
        lo, hi = route_bounds[lo], route_bounds[hi]
        texts = matcher.read(distinct.passage[lo:hi])
        window_counts = np.diff(texts.bounds) - matcher.width + 1
        window_starts = expand_ranges(texts.bounds[:-1], window_counts)
        class_ids = matcher.classes(texts)[window_starts]
        if matcher.spare_first:
            owner = np.repeat(distinct.owner[lo:hi], window_counts)
            min_owner = np.full(class_ids.max() + 1, _NULL_ID)
            np.minimum.at(min_owner, class_ids, owner)
            window_starts = window_starts[min_owner[class_ids] < owner]
        else:
            window_starts = window_starts[
                np.bincount(
                    class_ids, np.repeat(distinct.copies[lo:hi], window_counts)
                )[class_ids]
                > 1
            ]
        start, stop = _merge_ranges(
            window_starts, window_starts + matcher.width, texts.text_of(window_starts)
        )
        passage_idx = texts.text_of(start)
        ranges.append(
            (
                lo + passage_idx,
                start - texts.bounds[passage_idx],
                stop - texts.bounds[passage_idx],
            )
        )
    return tuple(map(np.concatenate, zip(*ranges, strict=True)))


def _remove_ranges(block: pa.Table, ranges: pa.Table, matcher: Matcher) -> pa.Table:
    block, ranges = block.sort_by("row"), ranges.sort_by("first")
    texts = matcher.read(block["text"])
    start = ranges["first"].to_numpy()
    start, stop = _merge_ranges(start, ranges["stop"].to_numpy(), texts.text_of(start))
    offsets = np.searchsorted(start, texts.bounds)
    spans = pa.StructArray.from_arrays(
        [start - texts.bounds[texts.text_of(start)], stop - start], ["start", "length"]
    )
    return pa.table(
        {
            **{
                name: block[name]
                for name in block.column_names
                if name not in _CONSUMED_COLUMNS
            },
            "kept": pc.if_else(
                block["text"].is_valid(), texts.without(start, stop), None
            ),
            "length": np.diff(texts.bounds),
            "n_removed": np.diff(lengths_to_offsets(stop - start)[offsets]),
            "spans": pa.ListArray.from_arrays(offsets, spans),
        }
    )

"""Groups near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard similarity.

Signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation"
(2022): one permutation shuffles the shingles, and the circular shifts of a second one replace the
independent permutations of classic MinHash.

Any two similar texts that share a band are grouped, without expanding buckets into all pairs:

1. Identical texts are deduplicated into one node.
2. Every member of a bucket is compared with the bucket's leader. This resolves a group of
   near-duplicates of any size in linear time.
3. In buckets that still contain multiple groups, members that share too few shingles with all
   other groups combined are pruned. This eliminates texts that only share a passage.
4. The remaining candidates are compared with their whole bucket, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wavelift.llm.arrays import (
    WordSequence,
    mix64,
    odd_factors,
    lengths_to_offsets,
    run_starts,
    iter_text_chunks,
)
from wavelift.llm.frames import (
    WORD_PATTERN,
    to_internal_columns,
    ship_library,
    materialise,
    text_or_empty,
    restore_columns,
)
from wavelift.operators.components import connected_components
from wavelift.operators.joins import semi_join, skew_join
from wavelift.session import delete_materialized

_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096
_TILE_SHINGLES = 500_000
_LINKS_AT_ONCE = 250_000
_STAR_EDGE_SCHEMA = "node long, component long"


@dataclass(frozen=True)
class CirculantMinHash:
    """Similarity criteria and MinHash LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Only ASCII letters are lowercased.
        threshold: Minimum Jaccard similarity for two texts to be near-duplicates.
        band_rows: Signature coordinates per band.
        miss_rate: Probability that two texts exactly at the threshold share no band. Determines
            the number of bands. The false negative rate is lower for more similar texts.
        tile_texts: Number of texts on each side of one task's comparison tile.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-7
    tile_texts: int = 512
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")

    @property
    def bands(self) -> int:
        """Number of bands needed to keep the false negative rate within ``miss_rate``."""
        band_miss_rate = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes.

        A text shorter than ``shingle_words`` has a single shingle, or none if it has no words.
        """
        factors = odd_factors(self.shingle_words)
        for chunk in iter_text_chunks(texts):
            words = WordSequence(pc.ascii_lower(chunk))
            for start, stop in pairwise(words.bounds):
                hashes = words.symbols[start:stop]
                if len(hashes):
                    hashes = np.sort(np.correlate(hashes, factors[: len(hashes)]))
                yield hashes[run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Coordinate k is the set's minimum under the second permutation shifted by k.
        """
        permutation, shifts = _build_permutations(
            self.seed, self.bands * self.band_rows
        )
        indices = permutation[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        return np.min(
            [shifts[indices[i : i + _SHINGLE_BATCH_SIZE]].min(0) for i in starts], 0
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        weighted = self.signature(shingles) * odd_factors(self.bands * self.band_rows)
        return mix64(weighted.reshape(self.bands, -1).sum(1))

    def similar(self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Check the Jaccard threshold, given two sets' intersection size and sum of sizes."""
        ratio = Fraction(str(self.threshold))
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


@lru_cache(maxsize=1)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row i holds all shifts of the second at i."""
    rng = np.random.default_rng(seed)
    size = 1 << _UNIVERSE_BITS
    first, second = (
        np.arange(size + padding, dtype=np.uint32) for padding in (0, coordinates - 1)
    )
    rng.shuffle(first)
    rng.shuffle(second[:size])
    second[size:] = second[: coordinates - 1]
    return first, sliding_window_view(second, coordinates)


def mark_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Returns one row per input row, so empty input gives empty output. Texts are never truncated.
    Null texts and texts with no words match nothing. Rows that share an id are separate documents,
    and duplicate rows get the same result. ``component_id`` is null only if every id in the
    component is null.
    """
    rows = to_internal_columns(docs).withColumn("digest", _digest())
    texts = _cluster_texts(rows, minhash or CirculantMinHash())
    min_ids = texts.groupBy("group").agg(F.min("doc_id").alias("least"))
    texts = skew_join(texts.drop("doc_id"), min_ids, "group")
    component = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    marked = skew_join(rows, texts, "digest").withColumns(
        {"component_id": component, "kept": component.eqNullSafe(col("doc_id"))}
    )
    return restore_columns(marked, docs, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash | None = None
) -> DataFrame:
    """Keep the row with the minimum id in each component of :func:`mark_near_duplicates`.

    Duplicate rows are reduced to one. Ties between different texts go to the smaller digest.
    """
    rows = to_internal_columns(docs).withColumn("digest", _digest())
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    texts = _cluster_texts(rows, minhash or CirculantMinHash())
    min_keys = texts.groupBy("group").agg(F.min(sort_key).alias("key"))
    deduplicated = rows.withColumn("key", sort_key).dropDuplicates(["key"])
    should_keep = col("group").isNotNull() | ~text_or_empty().rlike(WORD_PATTERN)
    return restore_columns(
        deduplicated.join(min_keys, "key", "left").filter(should_keep), docs
    )


def _digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def _cluster_texts(rows: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Return ``digest``, minimum ``doc_id``, ``n_shingles`` and ``group`` per distinct text."""
    ship_library(rows.sparkSession)
    texts = materialise(_compute_signatures(rows, minhash))
    banded = texts.select("node", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    followers = skew_join(banded, buckets.filter("n > 1").drop("n"), "bucket")
    followers = materialise(followers.filter("node <> leader"))

    members = followers.select(explode(F.array("node", "leader")).alias("node"))
    shingle_sets = materialise(
        _build_shingle_sets(rows, semi_join(texts, members, "node"), minhash)
    )
    groups = _find_components(_find_leader_edges(followers, shingle_sets, minhash))
    unresolved = materialise(
        _find_unresolved_candidates(followers, groups, shingle_sets, minhash)
    )
    if not unresolved.isEmpty():
        groups = _find_components(
            groups.union(
                materialise(_find_cross_group_edges(unresolved, shingle_sets, minhash))
            )
        )
    group = coalesce("component", "node").alias("group")
    grouped = texts.join(groups, "node", "left").select(
        "digest", "doc_id", "n_shingles", group
    )
    grouped = materialise(grouped)
    for df in (texts, followers, shingle_sets, unresolved):
        delete_materialized(df)
    return grouped


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components of materialised edges, contracting them within each task first."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.zeros((0, 2), np.int64)
        for batch in batches:
            edge_buffer = np.concatenate((edge_buffer, np.column_stack(batch.columns)))
            if len(edge_buffer) >= _LINKS_AT_ONCE:
                yield _contract_to_stars(edge_buffer)
                edge_buffer = edge_buffer[:0]
        yield _contract_to_stars(edge_buffer)

    coalesced = links.coalesce(1 + links.count() // _LINKS_AT_ONCE)
    return connected_components(
        coalesced.mapInArrow(contract_partition, _STAR_EDGE_SCHEMA)
    )


def _contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one edge from every other node to its minimum."""
    nodes, edges = np.unique(links.ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges := edges[parent[edges[:, 0]] != parent[edges[:, 1]]]):
        np.minimum.at(parent, parent[edges].max(1), parent[edges].min(1))
        while (parent[parent] < parent).any():
            parent = parent[parent]
    star_edges = pa.record_batch({"node": nodes, "component": nodes[parent]})
    return star_edges.filter(nodes[parent] < nodes)


def _compute_signatures(rows: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    @arrow_udf("n_shingles long, buckets array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        sizes, buckets = [], []
        for shingles in minhash.shingle_sets(texts):
            sizes.append(len(shingles))
            buckets.append(minhash.buckets(shingles))
        columns = [pa.array(sizes, pa.int64()), _to_list_array(buckets)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])

    return (
        rows.select("digest", "doc_id", compute_buckets("text").alias("signed"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), any_value("signed").alias("signed"))
        .select(
            "digest", "doc_id", "signed.*", monotonically_increasing_id().alias("node")
        )
    )


def _build_shingle_sets(
    rows: DataFrame, nodes: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Build full shingle sets for the given nodes only, since sets are larger than their texts."""

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(list(minhash.shingle_sets(texts)))

    key = struct("doc_id", "digest").alias("key")
    matched = skew_join(
        rows.select(key, "text"), nodes.select(key, "node", "n_shingles"), "key"
    )
    matched = matched.dropDuplicates(["node"])
    return matched.select(
        "node", "n_shingles", compute_shingles("text").alias("shingles")
    )


def _find_leader_edges(
    followers: DataFrame, shingle_sets: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    pairs = skew_join(
        followers.select("node", "leader").distinct(), shingle_sets, "node"
    )
    pairs = skew_join(
        pairs, shingle_sets.toDF("leader", "n_leading", "leading"), "leader"
    )
    overlap = F.size(array_intersect("shingles", "leading")).cast("long")
    pairs = pairs.select(
        "node", "leader", "n_shingles", "n_leading", overlap.alias("common")
    )
    is_similar = minhash.similar(col("common"), col("n_shingles") + col("n_leading"))
    return materialise(pairs).filter(is_similar).select("node", "leader")


def _filter_multi_group_buckets(members: DataFrame, *aggs: Column) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the given per-bucket aggregates."""
    is_multi_group = (F.min("group") < F.max("group")).alias("several")
    buckets = (
        members.groupBy("bucket")
        .agg(is_multi_group, *aggs)
        .filter("several")
        .drop("several")
    )
    return skew_join(members, buckets, "bucket")


def _find_unresolved_candidates(
    followers: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    minhash: CirculantMinHash,
) -> DataFrame:
    """Return the followers that could still match another group in their bucket.

    At threshold t, a match needs an overlap of t / (1 + t) times the sum of the two set sizes. Only
    shingles that occur in multiple groups can contribute to it. The bucket's smallest set gives a
    lower bound on the size of the other set.
    """
    nodes = shingle_sets.join(groups, "node", "left")
    nodes = nodes.select(
        "node", "n_shingles", coalesce("component", "node").alias("group")
    )
    members = followers.select("bucket", "node").join(nodes, "node")
    members = materialise(
        _filter_multi_group_buckets(members, F.min("n_shingles").alias("smallest"))
    )

    shingles = shingle_sets.join(members.select("node", "group").distinct(), "node")
    shingles = shingles.select("node", "group", explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_shingles = skew_join(
        shingles.drop("group"), shingle_flags.filter("several"), "shingle"
    )
    min_other_size = greatest("smallest", col("n_shingles") * minhash.threshold)
    min_overlap = (col("n_shingles") + min_other_size) * (
        minhash.threshold / (1 + minhash.threshold)
    )
    candidates = members.join(shared_shingles.groupBy("node").count(), "node")
    candidates = candidates.filter(col("count") >= min_overlap * (1 - 1e-12))
    return candidates.select("bucket", "node", "group", "n_shingles")


def _find_cross_group_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Find edges between groups by comparing members outside a pivot group with their bucket.

    The pivot is the group of a randomly sampled member, so it is likely to be a large one.
    """
    pivot_group = min_by("group", struct(xxhash64("node"), "node")).alias("drawn")
    members = materialise(
        _filter_multi_group_buckets(members, pivot_group).withColumn(
            "outside", expr("group <> drawn")
        )
    )
    load = greatest(lit(1 / minhash.tile_texts), col("n_shingles") / _TILE_SHINGLES)
    grids = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("outside"), load))).alias("height"),
        ceil(F.sum(load)).alias("width"),
    )
    grid_row = pmod(xxhash64("node"), "height")
    grid_col = pmod(F.hash("node"), "width")
    col_tiles = sequence(grid_col, col("height") * col("width") - 1, "width")
    row_tiles = sequence(grid_row * col("width"), (grid_row + 1) * col("width") - 1)
    tile = explode(
        when(col("outside"), array_union(col_tiles, row_tiles)).otherwise(col_tiles)
    )
    tiled = skew_join(members, grids, "bucket").join(
        shingle_sets.drop("n_shingles"), "node"
    )
    return (
        tiled.select("bucket", tile.alias("tile"), "group", "shingles")
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda texts: _find_tile_spanning_edges(texts, minhash), _STAR_EDGE_SCHEMA
        )
    )


def _find_tile_spanning_edges(texts: pa.Table, minhash: CirculantMinHash) -> pa.Table:
    """Return a spanning forest of the groups connected by similar texts in a tile."""
    group = texts["group"].to_numpy()
    sizes = pc.list_value_length(texts["shingles"]).to_numpy()
    column = (
        pc.list_flatten(texts["shingles"]).combine_chunks().dictionary_encode().indices
    )
    column = column.to_numpy()
    row = np.repeat(np.arange(len(group)), sizes)
    is_shared = np.bincount(column) > 1
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    overlap = np.zeros((len(group), len(group)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (column >= start) & (column < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(group), min(_COLUMN_BATCH_SIZE, is_shared.sum() - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    adjacency = minhash.similar(overlap, sizes[:, None] + sizes) & (
        group[:, None] < group
    )
    return pa.table(_contract_to_stars(group[np.argwhere(adjacency)]))

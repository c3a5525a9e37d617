"""Approximate nearest neighbour search with a forest of random-projection trees.

The trees are built on a bounded sample, then every row is assigned to one leaf per tree. A query
runs a best-first search over all trees with a single priority queue, ordered by distance to the
splitting hyperplanes. The candidates in the visited leaves are reranked by exact distance.

Rows and queries are cogrouped by subtree (a "cell"), so a query is only shuffled to the cells whose
leaves it visits. Cells with too many rows or queries are split into tiles. No hyperplane can
separate duplicate vectors, so they are reduced to the few ids that can win the tie-break, which
avoids comparing them pairwise.

The number of leaves a query must visit depends on the data: few for clustered vectors, many
otherwise. It is calibrated on the sample against brute-force search to reach a target recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from wavelift.llm.arrays import expand_ranges, matrix_to_list_array, run_starts
from wavelift.llm.frames import ship_library, materialise
from wavelift.operators.joins import anti_join, semi_join
from wavelift.operators.ordering import top_n_per_group
from wavelift.session import delete_materialized, get_parallelism

_PILOT_QUERIES = 200
_LEAF_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the index.

    Attributes:
        trees: Number of trees. More trees need fewer leaf visits per query, but each row is
            shuffled once per tree.
        leaf_rows: Maximum number of sample rows per leaf.
        sample_values: Maximum size (rows times dimensions) of the in-memory sample used to build
            the trees. The broadcast forest is smaller than this.
        recall: Target recall on the sample. In a larger dataset, neighbours are closer and
            therefore easier to find.
        min_leaves: Minimum number of leaves visited per query.
        tile_rows: Approximate number of rows, and maximum number of queries, a task holds at once.
        seed: Random seed for the sample and the hyperplanes.
    """

    trees: int = 8
    leaf_rows: int = 32
    sample_values: int = 1 << 23
    recall: float = 0.97
    min_leaves: int = 128
    tile_rows: int = 8192
    seed: int = 1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap layout: the root is 1 and node n has children 2n and 2n + 1.

    Attributes:
        normals: Unit normal of each splitting hyperplane, indexed by tree and internal node.
        offsets: Signed distance of each hyperplane from the origin.
        visits: Number of leaves visited per query.
    """

    normals: np.ndarray
    offsets: np.ndarray
    visits: int

    @property
    def width(self) -> int:
        """Number of leaves per tree. Leaves are numbered tree by tree, from left to right."""
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        nodes = np.ones((len(self.offsets), len(vectors)), np.int32)
        for tree, node in enumerate(nodes):
            for _ in range(self.width.bit_length() - 1):
                projections = np.einsum("ij,ij->i", self.normals[tree, node], vectors)
                node[:] = 2 * node + (projections > self.offsets[tree, node])
            node += (tree - 1) * self.width
        return nodes.T

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, ordered by the sum of squared margins to the hyperplanes crossed."""
        queue = [(0.0, tree, 1) for tree in range(len(self.offsets))]
        width = self.width
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < width:
                margin = float(
                    self.normals[tree, node].dot(query) - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * width + node


def build_forest(sample: np.ndarray, count: int, settings: ForestSettings) -> Forest:
    """Build the trees from a sample and calibrate the number of leaf visits per query.

    Each node is split at the median projection onto the line through two of its points.
    """
    rng = np.random.default_rng(settings.seed)
    width = 1 << ((len(sample) - 1) // settings.leaf_rows).bit_length()
    normals = np.zeros((settings.trees, width, sample.shape[1]))
    offsets = np.zeros((settings.trees, width))
    for tree in range(settings.trees):
        rows_by_node = {1: np.arange(len(sample))}
        for node in range(1, width):
            rows = rows_by_node.pop(node)
            normal = np.subtract(*sample[rng.choice(rows, 2, replace=len(rows) < 2)])
            normal = normal if normal.any() else rng.normal(size=len(normal))
            normals[tree, node] = normal / math.hypot(*normal)
            projections = sample[rows] @ normals[tree, node]
            order = np.argsort(projections)
            mid = len(rows) // 2
            offsets[tree, node] = (
                projections[order[mid - 1]] + projections[order[mid]]
            ) / 2
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[order[:mid]],
                rows[order[mid:]],
            )
    forest = Forest(normals, offsets, 0)
    required_visits = _estimate_leaf_visits(forest, sample, count, settings.recall)
    return replace(
        forest, visits=min(max(required_visits, settings.min_leaves), offsets.size)
    )


def _estimate_leaf_visits(
    forest: Forest, sample: np.ndarray, count: int, target_recall: float
) -> int:
    """Estimate the leaf visits needed to reach ``target_recall``, using sample rows as queries."""
    leaves = forest.leaves_of(sample)
    visits_to_hit = [1]
    for query_idx, query in enumerate(sample[:_PILOT_QUERIES]):
        distances = _euclidean_distances(sample, query)
        nearest = np.argpartition(distances, min(count, len(sample) - 1))[: count + 1]
        missing = [set(leaves[row].tolist()) for row in nearest if row != query_idx]
        for num_visits, leaf in enumerate(forest.search(query), 1):
            remaining = [leaf_ids for leaf_ids in missing if leaf not in leaf_ids]
            visits_to_hit += [num_visits] * (len(missing) - len(remaining))
            if not (missing := remaining):
                break
    return math.ceil(np.quantile(visits_to_hit, target_recall))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is
    dropped if its id is null, or if its vector is null, all zero, contains a null or non-finite
    value, or doesn't have the most common dimension in ``vectors``. A query never matches its own
    id. Rows that share an id are deduplicated, keeping the minimum distance. Ties are broken by the
    smaller id. The result is empty if either input is empty.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``distance`` in double precision.
    """
    settings = settings or ForestSettings()
    spark = vectors.sparkSession
    ship_library(spark)
    rows, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    dimensions, _ = dimension_counts.orderBy(desc("count"), "length").first() or (1, 0)
    rows, queries = (
        df.filter(F.size("embedding") == dimensions) for df in (rows, queries)
    )
    rows = materialise(_limit_duplicate_vectors(rows, count))
    num_rows = rows.count()

    sample = _sample_vectors(
        rows, num_rows, max(1, settings.sample_values // dimensions), settings.seed
    )
    forest = build_forest(sample, count, settings)
    # A cell is a subtree that holds roughly tile_rows rows.
    cell_bits = max(
        0, (forest.width * settings.tile_rows // max(num_rows, 1)).bit_length() - 1
    )
    cell_bits = min(cell_bits, forest.width.bit_length() - 1)
    forest_bc = spark.sparkContext.broadcast(forest)

    @arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(forest_bc.value.leaves_of(_to_matrix(embeddings)))

    indexed = materialise(rows.withColumn("leaves", assign_leaves("embedding")))
    delete_materialized(rows)
    indexed = indexed.select("vec_id", "embedding", explode("leaves").alias("leaf"))
    visits = queries.repartition(get_parallelism(spark), "vec_id").mapInArrow(
        lambda batches: _route_queries(batches, forest_bc.value, cell_bits),
        f"{queries.schema.toNullable().toDDL()}, cell int, leaves array<int>",
    )
    indexed = indexed.withColumn("cell", shiftright("leaf", cell_bits))
    candidates = _rerank(indexed, materialise(visits), count, settings.tile_rows)
    candidates = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    top_k = top_n_per_group(
        candidates, "query_id", [col("distance"), col("vec_id")], count
    )
    return top_k.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "distance"
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Find the exact nearest neighbours by brute force, using a forest with a single leaf."""
    return nearest_neighbours(
        vectors, queries, count, ForestSettings(trees=1, sample_values=1)
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of :func:`exact_neighbours` a search found, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return rows.filter(is_finite & exists("embedding", lambda value: value != 0))


def _limit_duplicate_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Keep only the ``count + 1`` smallest ids per distinct vector, without affecting results.

    Duplicate vectors have the same leaves and distances, and ties are broken by the smaller id. So
    only the ``count`` smallest ids can be returned, or the next one if the query is among them.
    """
    hashed = rows.withColumn("hash", xxhash64("embedding"))
    hot_keys = materialise(
        hashed.groupBy("hash").count().filter(col("count") > count + 1)
    )
    duplicates = semi_join(hashed, hot_keys, "hash").select(rows.columns).distinct()
    capped = top_n_per_group(duplicates, "embedding", [col("vec_id")], count + 1)
    return (
        anti_join(hashed, hot_keys, "hash")
        .select(rows.columns)
        .union(capped.drop("place"))
    )


def _sample_vectors(
    rows: DataFrame, size: int, max_samples: int, seed: int
) -> np.ndarray:
    """Sample up to ``max_samples`` vectors in seeded order; empty input gives one placeholder."""
    sample_key = xxhash64(lit(seed), "vec_id", "embedding")
    prefiltered = rows.filter(
        pmod(sample_key, lit(max(size, 1))) < 2 * max_samples + 64
    )
    sample = prefiltered.orderBy(sample_key).limit(max_samples).toArrow()
    if size and not len(sample):
        sample = rows.orderBy(sample_key).limit(1).toArrow()
    return _to_matrix(sample["embedding"]) if len(sample) else np.ones((1, 1))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    deltas = points - query
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _route_queries(
    batches: Iterator[pa.RecordBatch], forest: Forest, cell_bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and visited cell, listing the leaves to search in that cell."""
    chunk_size = max(1, _LEAF_BATCH_SIZE // (forest.visits * forest.normals.shape[2]))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            searches = (
                forest.search(query) for query in _to_matrix(chunk["embedding"])
            )
            visited = [sorted(islice(search, forest.visits)) for search in searches]
            leaves = np.array(visited, np.int32).ravel()
            query_idx = np.repeat(np.arange(len(chunk)), forest.visits)
            cells = leaves >> cell_bits
            offsets = run_starts(query_idx << 32 | cells)
            leaf_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(leaves)), leaves
            )
            columns = [
                *chunk.take(query_idx[offsets]).columns,
                pa.array(cells[offsets]),
                leaf_lists,
            ]
            yield pa.record_batch(columns, ["vec_id", "embedding", "cell", "leaves"])


def _rerank(
    indexed: DataFrame, visits: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Split cells into tiles by salting, and return each query's nearest rows per visited tile."""

    def count_splits(df: DataFrame, name: str, size: int) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / size).cast("int").alias(name))

    def assign_salt(splits_col: str) -> Column:
        return pmod(F.hash("vec_id", "embedding"), splits_col)

    def explode_salts(splits_col: str) -> Column:
        return explode(sequence(lit(0), col(splits_col) - 1))

    def group_by_tile(df: DataFrame, row_salt: Column, query_salt: Column):
        salted = df.join(grid, "cell").select(
            "*", row_salt.alias("part"), query_salt.alias("block")
        )
        return salted.drop("parts", "blocks").groupBy("cell", "part", "block")

    # Small enough to broadcast: at most one row per leaf of the forest.
    grid = count_splits(indexed, "parts", 2 * tile_rows).join(
        count_splits(visits, "blocks", tile_rows), "cell"
    )
    grid = broadcast(materialise(grid))
    tiles = group_by_tile(indexed, assign_salt("parts"), explode_salts("blocks"))
    return tiles.cogroup(
        group_by_tile(visits, explode_salts("parts"), assign_salt("blocks"))
    ).applyInArrow(
        lambda rows, queries: _rerank_tile(rows, queries, count),
        "query_id long, vec_id long, distance double",
    )


def _estimate_distances(
    points: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each query, its squared distances minus a constant, and a rounding error bound.

    Matrix multiplication is much faster than direct subtraction, but less precise. A point whose
    estimate exceeds another's by more than the bound is guaranteed to be farther away.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    finfo = np.finfo(np.float64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        with np.errstate(over="ignore", invalid="ignore"):
            estimates = -2 * batch @ points.T
            estimates += sq_norms
            scale = (
                4 * (points.shape[1] + 4) * (sq_norms.max() + (batch * batch).sum(1))
            )
        yield from zip(batch, estimates, scale * finfo.eps + finfo.tiny, strict=True)


def _rerank_tile(rows: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    results: list[dict[int, float]] = [{} for _ in range(len(queries))]
    query_ids = queries["vec_id"].to_numpy()
    if len(rows) and len(queries):
        rows = rows.sort_by("leaf")
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        points = _to_matrix(rows["embedding"])
        num_dups = len(ids) - len(np.unique(ids))
        query_estimates = _estimate_distances(points, _to_matrix(queries["embedding"]))
        per_query = zip(
            query_ids, query_estimates, queries["leaves"], results, strict=True
        )
        for query_id, (query, estimates, tolerance), visited, top_k in per_query:
            starts = np.searchsorted(leaves, visited.values)
            candidates = expand_ranges(
                starts, np.searchsorted(leaves, visited.values, "right") - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates) > count + num_dups and math.isfinite(tolerance):
                approx = estimates[candidates]
                candidates = candidates[
                    approx
                    <= np.partition(approx, count + num_dups)[count + num_dups]
                    + tolerance
                ]
            distances = _euclidean_distances(points[candidates], query)
            for idx in np.lexsort((ids[candidates], distances)):
                top_k.setdefault(ids[candidates[idx]], distances[idx])
                if len(top_k) == count:
                    break
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(top_k) for top_k in results]),
            "vec_id": np.array(
                [vec_id for top_k in results for vec_id in top_k], np.int64
            ),
            "distance": np.array(
                [dist for top_k in results for dist in top_k.values()], np.float64
            ),
        }
    )

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df
from wavelift.llm import neighbours
from wavelift.llm.neighbours import (
    ForestSettings,
    exact_neighbours,
    build_forest,
    nearest_neighbours,
    recall,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def clustered_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 12)) * 4
    return (
        rng.choice(centroids, num_vectors) + rng.normal(size=(num_vectors, 12))
    ).astype(np.float32)


def brute_force_neighbours(points: np.ndarray, query_ids: range, k: int) -> dict:
    neighbours_by_rank = {}
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        for rank, vec_id in enumerate(nearest_ids, 1):
            neighbours_by_rank[query_id, rank] = (
                vec_id,
                pytest.approx(distances[vec_id], rel=1e-12),
            )
    return neighbours_by_rank


def collect_by_rank(result) -> dict:
    return {
        (row.query_id, row["rank"]): (row.vec_id, row.distance)
        for row in result.collect()
    }


def test_forest_built_on_sample_reaches_90_percent_recall(spark):
    points = clustered_vectors(6000)
    vectors = create_df(spark, VECTOR_SCHEMA, *enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 50 = 0")
    exact_df = exact_neighbours(vectors, queries)
    assert collect_by_rank(exact_df) == brute_force_neighbours(
        points, range(0, 6000, 50), 10
    )
    settings = ForestSettings(sample_values=2000 * 12, min_leaves=1, tile_rows=500)
    assert (
        recall(nearest_neighbours(vectors, queries, settings=settings), exact_df) >= 0.9
    )


def test_clustered_vectors_need_fewer_leaf_visits_than_unclustered_vectors():
    settings = ForestSettings(min_leaves=1)
    clustered_forest = build_forest(clustered_vectors(4000).astype(float), 10, settings)
    unclustered_forest = build_forest(
        np.random.default_rng(1).normal(size=(4000, 64)), 10, settings
    )
    assert (
        clustered_forest.visits
        < 0.03 * clustered_forest.offsets.size
        < unclustered_forest.visits / 3
    )


def test_duplicate_vectors_are_tiled_and_ties_are_broken_by_lowest_id(spark):
    points = clustered_vectors(300)
    points[100:200] = points[100]
    vectors = create_df(spark, VECTOR_SCHEMA, *enumerate(points.tolist()))
    settings = ForestSettings(trees=2, leaf_rows=8, min_leaves=1000, tile_rows=10)
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 4 = 0"), 5, settings)
    assert collect_by_rank(result) == brute_force_neighbours(
        points, range(0, 300, 4), 5
    )


def test_large_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    points = clustered_vectors(900)
    points[300:600] = points[300]
    duplicate_rows = [(301, points[301].tolist())] * 50
    vectors = create_df(
        spark, VECTOR_SCHEMA, *enumerate(points.tolist()), *duplicate_rows
    )
    candidate_counts = []
    original_rerank = neighbours._rerank

    def rerank_spy(indexed_df, *args):
        candidate_counts.append(indexed_df.filter("vec_id BETWEEN 300 AND 599").count())
        return original_rerank(indexed_df, *args)

    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    result = exact_neighbours(vectors, vectors.filter("vec_id % 3 = 0"), 5)
    assert collect_by_rank(result) == brute_force_neighbours(
        points, range(0, 900, 3), 5
    )
    assert candidate_counts == [6]


@pytest.mark.parametrize("centre, spread", [(1e9, 1), (1e160, 1e150), (1e-150, 1e-152)])
def test_close_vectors_far_from_the_origin_are_ranked_exactly(spark, centre, spread):
    points = centre + spread * np.random.default_rng(2).normal(size=(200, 6))
    vectors = create_df(
        spark, "vec_id long, embedding array<double>", *enumerate(points.tolist())
    )
    result = exact_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 5)
    assert collect_by_rank(result) == brute_force_neighbours(
        points, range(0, 200, 20), 5
    )


def test_ignores_invalid_rows_and_deduplicates_neighbour_ids(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [*enumerate(invalid_embeddings, 10), (None, [1.0, 0.0])]
    vectors = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, *rows), "cell", "leaf", "rank", "distance"
    )
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_by_rank(result) == {(0, 1): (2, 1.0), (0, 2): (1, 5.0)}


@pytest.mark.parametrize("rows, asked", [(0, 1), (1, 0), (1, 1)])
def test_returns_no_neighbours_for_empty_input_or_self_match_only(spark, rows, asked):
    single_vector_df = create_df(spark, VECTOR_SCHEMA, (0, [1.0, 2.0]))
    assert (
        nearest_neighbours(
            single_vector_df.limit(rows), single_vector_df.limit(asked)
        ).count()
        == 0
    )

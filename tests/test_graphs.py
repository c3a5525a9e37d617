"""Test the iterative graph operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from tests.support import row_multiset, create_df
from wavelift.operators import hierarchy
from wavelift.operators.components import connected_components
from wavelift.operators.hierarchy import compute_distances, find_roots
from wavelift.operators.spelling import build_fuzzy_match_edges, within_one_edit
from wavelift.session import materialize


def random_edges(seed: int, nodes: int, links: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(links)]


def shuffled_chain(length: int) -> list[tuple]:
    return list(itertools.pairwise(random.Random(0).sample(range(length), length)))


GRAPHS = {
    "empty": [],
    "odd": [(1, 1), (1, None), (None, 2), (3, 0), (3, 0), (0, 3), (7, 3)],
    "random": random_edges(1, nodes=60, links=70),
    "chain": shuffled_chain(70),
    "ring": [(node, (node + 1) % 16) for node in range(16)],
}


def bfs_distances(links: list[tuple], start: int) -> dict[int, int]:
    """Return the shortest path length (at least one edge) from ``start`` to each reachable node."""
    distances, frontier = {}, {start}
    for distance in itertools.count(1):
        frontier = {
            dst for src, dst in links if src in frontier and dst not in distances
        }
        if not frontier:
            return distances
        distances.update(dict.fromkeys(frontier, distance))


def expected_components(links: list[tuple]) -> list[tuple]:
    undirected_edges = [*links, *[(b, a) for a, b in links]]
    labels = {
        node: min(bfs_distances(undirected_edges, node)) for node, _ in undirected_edges
    }
    return [(node, label) for node, label in labels.items() if node != label]


@pytest.mark.parametrize("graph", GRAPHS)
def test_distances_match_breadth_first_search(spark, graph):
    edges = [edge for edge in GRAPHS[graph] if None not in edge]
    origins = range(0, 70, 2)
    targets = [node for node in range(70) if node % 5 < 2]
    expected = [
        (node, dst, distance)
        for node in origins
        for dst, distance in (bfs_distances(edges, node) | {node: 0}).items()
        if dst in targets
    ]
    result = compute_distances(
        create_df(spark, "node long, parent long", *GRAPHS[graph]),
        create_df(spark, "node long", *zip(origins)),
        create_df(spark, "node long", *zip(targets)),
    )
    assert row_multiset(result) == row_multiset(expected)


def test_distances_on_long_chain_do_not_materialize_all_pairs(spark, monkeypatch):
    length, row_counts = 5000, []

    def materialize_and_count(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(hierarchy, "materialize", materialize_and_count)
    nodes = spark.range(length).toDF("node")
    result = compute_distances(
        nodes.selectExpr("*", "node + 1 AS parent"), nodes.limit(1), nodes
    )
    assert row_multiset(result) == row_multiset(
        (0, node, node) for node in range(length)
    )
    assert sum(row_counts) < 2 * length * math.log2(length)


def walk_to_root(parents: dict, start: int) -> tuple:
    node = start
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return start, node, depth, "rooted" if parents[node] is None else "orphaned"
        node = parents[node]
    return start, None, None, "cyclic"


FORESTS = {
    "empty": {},
    "only tops": {1: None, 2: 99},
    "odd": {1: 1, 2: 1, 3: None, 4: 3, 5: 99, 6: 5, 7: 6},
    "random": dict(GRAPHS["random"]) | {0: None, 7: None},
    "chain": dict(GRAPHS["chain"]),
    "deep and branching": {node: node - 1 - node % 3 for node in range(90)} | {0: None},
    "chain into a ring": dict(GRAPHS["ring"])
    | {node: node - 1 for node in range(16, 40)},
}


@pytest.mark.parametrize("forest", FORESTS)
def test_find_roots_matches_naive_parent_traversal(spark, forest):
    parents = FORESTS[forest]
    result = find_roots(create_df(spark, "node long, parent long", *parents.items()))
    assert row_multiset(result) == row_multiset(
        walk_to_root(parents, node) for node in parents
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_components_match_breadth_first_search(spark, graph):
    result = connected_components(create_df(spark, "a long, b long", *GRAPHS[graph]))
    assert row_multiset(result) == row_multiset(
        expected_components([edge for edge in GRAPHS[graph] if None not in edge])
    )


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) != len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    mismatches = [i for i in range(len(a)) if a[i] != b[i]]
    transposed = (
        len(mismatches) == 2
        and a[mismatches[0] : mismatches[0] + 2]
        == b[mismatches[0] : mismatches[0] + 2][::-1]
    )
    return len(mismatches) == 1 or (transposed and mismatches[1] == mismatches[0] + 1)


def test_fuzzy_match_components_equal_pairwise_comparison(spark):
    rng = random.Random(2)
    rows = [
        (
            row_id,
            rng.choice("uvwxyz"),
            "".join(rng.choices("ab1:", k=rng.randint(1, 6))),
        )
        for row_id in range(260)
    ]
    expected_edges = [
        (a, b)
        for (a, scope, text), (b, other_scope, other_text) in itertools.combinations(
            rows, 2
        )
        if scope == other_scope
        and (text == other_text or one_edit_apart(text, other_text))
    ]
    edges = build_fuzzy_match_edges(
        create_df(spark, "id long, scope string, text string", *rows)
    )
    assert row_multiset(expected_components(list(row_multiset(edges)))) == row_multiset(
        expected_components(expected_edges)
    )


def test_within_one_edit_matches_reference_implementation(spark):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product("abé", repeat=n)
    ]
    pairs = list(itertools.product(texts, repeat=2))
    result = create_df(spark, "a string, b string", *pairs).filter(
        within_one_edit("a", "b")
    )
    assert row_multiset(result) == row_multiset(
        (a, b) for a, b in pairs if a == b or one_edit_apart(a, b)
    )


def test_fuzzy_match_allows_at_most_one_edit_anywhere_in_long_string(spark):
    text = "".join(chr(ord("a") + i % 23) for i in range(2100))
    rows, expected_edges = [], []
    for i in (0, 31, 32, 1023, 1024, 2098):
        prefix = text[:i]
        char = text[i]
        next_char = text[i + 1]
        suffix = text[i + 2 :]
        for replacement in (next_char, "#" + next_char, next_char + char):
            base_id, edited = len(rows), prefix + replacement + suffix
            variants = (text, edited, f"??{edited}")
            rows += [
                (base_id + n, str(base_id), variant)
                for n, variant in enumerate(variants)
            ]
            expected_edges.append((base_id, base_id + 1))
    edges = build_fuzzy_match_edges(
        create_df(spark, "id long, scope string, text string", *rows)
    )
    assert row_multiset(expected_components(list(row_multiset(edges)))) == row_multiset(
        expected_components(expected_edges)
    )


def test_fuzzy_match_edge_count_is_linear_for_common_names(spark):
    df = spark.range(500).selectExpr(
        "id", "'x' AS scope", "if(id < 250, 'novakova', 'novakowa') AS text"
    )
    assert build_fuzzy_match_edges(df).filter("id <> _least").count() < 1000

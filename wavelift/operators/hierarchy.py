"""Hierarchy traversal over child-to-parent edges, for a fixed number of levels or to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wavelift.operators.joins import add_match_flag, semi_join, skew_join
from wavelift.operators.reshape import union_by_name
from wavelift.session import delete_materialized, materialize


def map_to_parent(
    rows: DataFrame, nodes: DataFrame, key: str, parent_col: str
) -> DataFrame:
    """Replace ``key`` with its parent, returning one row per matching row of ``nodes``.

    Trees are traversed bottom-up because a node has one parent (ignoring duplicates) but may have
    any number of children.
    """
    joined = skew_join(rows, nodes.select(key, parent_col), key)
    return (
        joined.drop(key).withColumnRenamed(parent_col, key).filter(col(key).isNotNull())
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Find the topmost ancestor of every node.

    Args:
        links: ``node``, ``parent``, with one row per node. Read several times.

    Returns:
        ``node``, ``top``, ``depth``, ``outcome``. The outcome is ``rooted`` if ``top`` has no
        parent, ``orphaned`` if its parent isn't a node, and ``cyclic``, with null ``top`` and
        ``depth``, if the path leads into a cycle.

    Uses pointer jumping: each iteration extends an unresolved path with the path of its current
    endpoint, so depth ``d`` takes about ``log2(d)`` iterations. The shallowest unresolved path
    always resolves in the next iteration, so if none does, the rest lead into cycles. A path only
    advances to another path's endpoint, so each iteration reads just the previous one's output,
    which shrinks to the few deep chains.
    """
    roots = links.filter("parent IS NULL")
    resolved = roots.selectExpr(
        "node", "node AS top", "0L AS depth", "'rooted' AS outcome"
    )
    parents = links.selectExpr("node AS parent", "parent IS NULL AS is_root")
    frontier = materialize(
        skew_join(
            links.filter("parent IS NOT NULL"), parents, "parent", "left"
        ).selectExpr(
            "node",
            "if(is_root IS NULL, node, parent) AS top",
            "if(is_root IS NULL, 0L, 1L) AS depth",
            "CASE WHEN is_root IS NULL THEN 'orphaned' WHEN is_root THEN 'rooted' END AS outcome",
        )
    )
    pointers = frontier
    while not (newly_resolved := frontier.filter("outcome IS NOT NULL")).isEmpty():
        resolved = resolved.union(newly_resolved)
        unresolved = frontier.filter("outcome IS NULL").selectExpr(
            "node", "top AS via", "depth"
        )
        next_hops = pointers.toDF("via", "top", "rest", "outcome")
        extended = materialize(skew_join(unresolved, next_hops, "via"))
        frontier = extended.selectExpr(
            "node", "top", "depth + rest AS depth", "outcome"
        )
        pointers = frontier.union(
            extended.filter("outcome IS NOT NULL").select(next_hops.columns).distinct()
        )
    return resolved.union(frontier.selectExpr("node", "NULL", "NULL", "'cyclic'"))


def compute_distances(
    links: DataFrame, origins: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the shortest distance, in edges, from each origin to each reachable target.

    Args:
        links: ``node``, ``parent``. A node may have several parents, and cycles are allowed.
        origins: ``node``.
        targets: ``node``. Paths continue through a target to any others above it.

    Returns:
        ``node``, ``target``, ``distance``. An origin that is also a target has distance 0 to itself.

    Only the nearest targets are computed for all nodes. Paths from the origins alone are then
    extended from target to target, in jumps that double with every iteration. A chain of ``n``
    targets above one origin therefore writes about ``n log n`` rows rather than one per pair.
    """
    nearest = find_nearest_targets(links, targets)
    self_paths = targets.distinct().selectExpr(
        "node", "node AS target", "0L AS distance"
    )
    paths = materialize(semi_join(nearest.unionByName(self_paths), origins, "node"))
    jumps = materialize(semi_join(nearest, targets, "node"))
    while not (
        improved := materialize(
            _filter_improved_paths(paths, _extend_paths(paths, jumps))
        )
    ).isEmpty():
        paths = paths.unionByName(improved)
        previous_jumps = jumps
        jumps = materialize(_keep_shortest_paths(_extend_paths(jumps, jumps)))
        delete_materialized(previous_jumps)
    return _keep_shortest_paths(paths)


def _extend_paths(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    joined = skew_join(paths.toDF("origin", "node", "head"), jumps, "node")
    return joined.selectExpr("origin AS node", "target", "head + distance AS distance")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node", "target").agg(F.min("distance").alias("distance"))


def _filter_improved_paths(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidate paths that are new or shorter than any known path with the same endpoints."""
    grouped = union_by_name(
        known.withColumnRenamed("distance", "known"), candidates
    ).groupBy("node", "target")
    shortest = grouped.agg(
        F.min("distance").alias("distance"), F.min("known").alias("known")
    )
    return shortest.filter("known IS NULL OR distance < known").drop("known")


def find_nearest_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each node's shortest distance to every target reachable without passing another target.

    Returns ``node``, ``target``, ``distance``, where the distance is at least 1.

    Every iteration doubles the jump length, so depth ``d`` takes about ``log2(d)`` iterations. A
    shortest path contains shortest paths of all smaller lengths, so the search stops as soon as an
    iteration finds no path of its maximum possible length. This also guarantees termination on
    cycles. Each iteration writes only new rows, so the many shallow nodes aren't rewritten for a
    few deep ones.
    """
    links = links.select("node", col("parent").alias("via")).dropna().distinct()
    target_keys = targets.select(col("node").alias("via"))
    frontier = materialize(
        add_match_flag(links, target_keys, "via", "arrived").selectExpr(
            "*", "1L AS distance"
        )
    )
    paths, jump_length = frontier.filter("arrived"), 1
    while (
        not (jumps := frontier.filter(col("distance") == jump_length))
        .filter("arrived")
        .isEmpty()
    ):
        frontier = materialize(
            _double_jumps(jumps.filter("NOT arrived"), paths, jump_length)
        )
        paths = paths.unionByName(frontier.filter("arrived"))
        jump_length = jump_length * 2
    return paths.select("node", col("via").alias("target"), "distance")


def _double_jumps(jumps: DataFrame, paths: DataFrame, jump_length: int) -> DataFrame:
    """Return the jumps of twice ``jump_length`` and any new shortest paths up to that length.

    Each node with a jump also gets a zero-length self-loop. This includes its known ``paths`` in
    the same join, where they eliminate any longer path to the same target.
    """
    first_hops = jumps.selectExpr(
        "node AS origin", f"stack(2, via, {jump_length}L, node, 0L) AS (node, head)"
    )
    return (
        skew_join(first_hops, paths.unionByName(jumps), "node")
        .groupBy("via", col("origin").alias("node"), "arrived")
        .agg(F.min(col("head") + col("distance")).alias("distance"))
        .filter(col("distance") > jump_length)
    )

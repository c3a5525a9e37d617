from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan
from wavelift.llm.sharding import (
    assign_shards,
    load_map,
    plan_shards,
    rebalance,
    save_map,
    write_shards,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus where a third of the rows share one text and a few share another."""
    rng = Random(6)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(2000)]
    return create_documents_df(
        spark, [*enumerate([*texts, *[random_text(rng, 20)] * 1000, *["rare"] * 9])]
    )


def bytes_per_shard(assignments: list) -> Counter:
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return sizes


def test_shards_are_balanced_and_only_large_duplicate_groups_are_split(docs):
    assignments = assign_shards(docs, plan_shards(docs, shards=8, slots=1024)).collect()
    sizes = bytes_per_shard(assignments)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert len({row.shard for row in assignments if row.text == "rare"}) == 1
    assert len({row.shard for row in assignments if 2000 <= row.doc_id < 3000}) == 8


@pytest.mark.parametrize("repeated", [(5, "the same row again"), (None, None)])
def test_large_group_of_identical_rows_is_split_across_shards(spark, repeated):
    rows = [*((n, f"text {n}") for n in range(2000)), *[repeated] * 1000]
    docs = create_documents_df(spark, rows).repartition(4)
    slot_map = plan_shards(docs, shards=8, slots=1024)
    assignments = assign_shards(docs, slot_map).collect()
    sizes = bytes_per_shard(assignments)
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert len({(row.shard, row.position) for row in assignments}) == len(rows)
    assert set(
        assign_shards(create_documents_df(spark, rows[::-1]), slot_map).collect()
    ) == set(assignments)


def test_edge_case_rows_have_correct_sizes_and_contiguous_positions(spark):
    rows = edge_case_rows(Random(1))
    docs = create_documents_df(spark, rows)
    assignments = assign_shards(docs, plan_shards(docs, shards=3, slots=8)).collect()
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in rows
    )
    positions_by_shard = defaultdict(list)
    for row in assignments:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("shards, most_moved", [(8, 0), (9, 0.13), (6, 0.26)])
def test_rebalance_keeps_data_movement_near_minimum(docs, shards, most_moved):
    old_map = plan_shards(docs, shards=8, slots=1024)
    new_map = rebalance(docs, old_map, shards)
    assignments = assign_shards(docs, new_map).collect()
    sizes = bytes_per_shard(assignments)
    assert new_map.version == 2 and sorted(sizes) == list(range(shards))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    moved_bytes = sum(
        row.size for row in assignments if row.shard != old_map.owners[row.virtual_slot]
    )
    assert moved_bytes <= most_moved * sizes.total()


def test_slot_map_versions_are_retained_and_immutable(spark, docs, tmp_path):
    maps_dir = str(tmp_path / "maps")
    map_v1 = plan_shards(docs, shards=2, slots=16)
    map_v2 = rebalance(docs, map_v1, shards=3)
    save_map(spark, maps_dir, map_v1)
    save_map(spark, maps_dir, map_v2)
    assert (load_map(spark, maps_dir, 1), load_map(spark, maps_dir)) == (map_v1, map_v2)
    with pytest.raises(FileExistsError):
        save_map(spark, maps_dir, map_v2)
    write_shards(docs, map_v2, str(tmp_path / "shards"))
    assert (
        spark.read.parquet(str(tmp_path / "shards")).select("shard").distinct().count()
        == 3
    )


def test_handles_empty_input_and_conflicting_columns_without_python_udfs(spark):
    empty_df = create_documents_df(spark, [])
    slot_map = plan_shards(empty_df, shards=4, slots=8)
    assert assign_shards(empty_df, slot_map).count() == 0
    assert Counter(slot_map.owners) == dict.fromkeys(range(4), 2)
    columns = ("place", "before", "text_hash", "count")
    sharded_df = assign_shards(
        with_conflicting_columns(
            create_documents_df(spark, [(1, "a")]), *columns, "shard"
        ),
        slot_map,
    )
    assert_columns_preserved(sharded_df, *columns)
    assert "Python" not in get_final_plan(sharded_df)

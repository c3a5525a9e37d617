"""Partitions documents into shards of nearly equal byte size using a fixed set of virtual slots.

Each document hashes permanently to one of thousands of slots. A small versioned map assigns slots
to shards, so changing the shard count, or rebalancing after the corpus has grown, updates the map
and moves only the necessary slots.

Documents are processed with built-in Spark functions only. The driver collects the bytes per slot
and at most one hash per shard, regardless of corpus size.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from wavelift.llm.frames import (
    to_internal_columns,
    number_duplicates,
    materialise,
    text_or_empty,
    restore_columns,
)
from wavelift.sources.files import Folder

RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Attributes:
        version: Starts at 1 and increments with each update.
        shards: The number of shards.
        owners: The shard assigned to each slot.
        spread_texts: Hashes of skewed texts whose copies exceeded the mean shard size when the map
            was created. Identical texts normally share a slot, but these are salted by id, and
            rows that also share an id are distributed over the slots round-robin.
    """

    version: int
    shards: int
    owners: list[int]
    spread_texts: list[int]


def plan_shards(docs: DataFrame, shards: int, slots: int = 8192) -> SlotMap:
    """Build the initial map by greedily assigning slots, largest first, to the least loaded shard.

    Shard sizes then differ by at most the size of the largest slot. Ties go to the lower index.
    Set ``slots`` to about 100 times the maximum expected shard count.
    """
    _validate_shard_count(shards, slots)
    records_df = materialise(
        _with_hash_and_size(docs).select("doc_id", "text_hash", "size")
    )
    (total_bytes,) = records_df.agg(F.sum("size")).first()
    text_sizes_df = records_df.groupBy("text_hash").agg(F.sum("size").alias("size"))
    # Safe to collect: fewer than `shards` texts can exceed the mean shard size.
    skewed_texts = text_sizes_df.filter(
        col("size") > (total_bytes or 0) // shards
    ).collect()
    unassigned_map = SlotMap(
        1, shards, [shards] * slots, sorted(row.text_hash for row in skewed_texts)
    )
    return replace(
        unassigned_map,
        owners=_assign_unowned_slots(
            unassigned_map.owners,
            _sum_bytes_per_slot(records_df, unassigned_map),
            shards,
        ),
    )


def rebalance(
    docs: DataFrame, slot_map: SlotMap, shards: int, tolerance: float = 0.02
) -> SlotMap:
    """Return the next map version, rebalanced for the current documents and given shard count.

    Slots of removed shards are reassigned first. Slots then move one at a time from larger shards
    to the smallest, until all are within ``tolerance`` of the mean or no move improves the balance.
    """
    _validate_shard_count(shards, len(slot_map.owners))
    sizes = _sum_bytes_per_slot(_with_hash_and_size(docs), slot_map)
    owners = _rebalance_slots(
        _assign_unowned_slots(slot_map.owners, sizes, shards), sizes, shards, tolerance
    )
    return replace(slot_map, version=slot_map.version + 1, shards=shards, owners=owners)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and a contiguous, 0-based ``position`` per shard.

    The size is the text's UTF-8 byte length (0 if null) plus 16; texts may be any length. The
    output has one row per input row, so an empty input gives an empty result. Within a shard, rows
    are ordered by slot, then by id with nulls first, then by text hash. Duplicate rows get
    consecutive positions, unless their text is in the map's ``spread_texts``.
    """
    records_df = _assign_slots(_with_hash_and_size(docs), slot_map)
    owners = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    )
    slot_offsets_df = (
        records_df.groupBy("virtual_slot")
        .count()
        .withColumn("shard", owners[col("virtual_slot")])
        .select("virtual_slot", "shard", (running_count - col("count")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "text_hash")
    )
    # Safe to broadcast: one row per slot, regardless of corpus size.
    sharded_df = records_df.withColumn("place", row_number).join(
        broadcast(materialise(slot_offsets_df)), "virtual_slot"
    )
    sharded_df = sharded_df.withColumn("position", col("before") + col("place") - 1)
    return restore_columns(
        sharded_df, docs, "size", "virtual_slot", "shard", "position"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write :func:`assign_shards` output to a new folder as sorted Parquet partitioned by shard."""
    sharded_df = assign_shards(docs, slot_map).repartitionByRange("shard", "position")
    sharded_df.sortWithinPartitions("shard", "position").write.parquet(
        folder, partitionBy="shard"
    )


def save_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Atomically write a slot map version to ``folder``, failing if that version exists."""
    file_name = _map_file_name(slot_map.version)
    if not Folder(spark, folder).create_text(file_name, json.dumps(asdict(slot_map))):
        raise FileExistsError(f"{folder} already has version {slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """Load a slot map version from ``folder``, defaulting to the latest."""
    map_folder = Folder(spark, folder)
    file_names = [_map_file_name(version)] if version else map_folder.names(".")
    if not file_names:
        raise FileNotFoundError(f"{folder} holds no slot map")
    return SlotMap(**json.loads(map_folder.read_text(file_names[-1])))


def _map_file_name(version: int) -> str:
    return f"slots-{version:010d}.json"


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"{slots} slots can't fill {shards} shards")


def _with_hash_and_size(docs: DataFrame) -> DataFrame:
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    return to_internal_columns(docs).withColumns(
        {"text_hash": xxhash64(text_or_empty()), "size": size}
    )


def _assign_slots(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    slots = lit(len(slot_map.owners))
    slot = pmod("text_hash", slots)
    if slot_map.spread_texts:
        is_skewed = col("text_hash").isin(slot_map.spread_texts)
        df = number_duplicates(df, is_skewed, "text_hash", "doc_id")
        salted_slot = (
            pmod(xxhash64("text_hash", "doc_id"), slots) + col("turn")
        ) % slots
        slot = when(is_skewed, salted_slot).otherwise(slot)
    return df.withColumn("virtual_slot", slot.cast("int"))


def _sum_bytes_per_slot(df: DataFrame, slot_map: SlotMap) -> list[int]:
    bytes_by_slot = dict(
        _assign_slots(df, slot_map).groupBy("virtual_slot").agg(F.sum("size")).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _assign_unowned_slots(
    owners: Sequence[int], sizes: Sequence[int], shards: int
) -> list[int]:
    """Assign unowned slots to shards, distributing empty ones round-robin to allow for growth."""
    owners, loads = list(owners), [0] * shards
    unassigned_slots = []
    for slot, owner in enumerate(owners):
        if owner < shards:
            loads[owner] += sizes[slot]
        elif sizes[slot]:
            unassigned_slots.append(slot)
        else:
            owners[slot] = slot % shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], owners[slot]))
    return owners


def _rebalance_slots(
    owners: list[int], sizes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    slots_by_shard: list[list[int]] = [[] for _ in range(shards)]
    for slot, owner in enumerate(owners):
        slots_by_shard[owner].append(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in slots_by_shard]
    mean = sum(sizes) / shards
    while max(max(loads) - mean, mean - min(loads)) > tolerance * mean:
        target, *sources = sorted(range(shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if candidates := [
                slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
            ]:
                break
        else:
            break
        ideal_size = min(loads[source] - mean, mean - loads[target])
        _, slot = min((abs(sizes[slot] - ideal_size), slot) for slot in candidates)
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].append(slot)
        owners[slot] = target
        loads[source], loads[target] = (
            loads[source] - sizes[slot],
            loads[target] + sizes[slot],
        )
    return owners

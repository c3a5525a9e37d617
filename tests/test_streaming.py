"""Tests for streaming jobs, covering checkpoint restarts and batch replay after a lost commit."""

from __future__ import annotations

import itertools
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from tests.estate import DAY, WAVE, Estate
from tests.support import arrow_table, row_multiset
from wavelift import Migration, Settings, codes, jobs
from wavelift.operators.buckets import BucketedTable
from wavelift.schemas import INPUT_SCHEMAS
from wavelift.sources.store import TableStore
from wavelift.streaming import monitors, overdue, runner, stages
from wavelift.streaming.runner import Pace, read_feed

HOUR = timedelta(hours=1)


class StreamHarness:
    """Feeds files to a streaming query, restarting it from its checkpoint for each delivery."""

    def __init__(self, spark, base_dir, estate, start, *tables):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.tables = tables
        self.sources = estate.write(base_dir / "sources")
        self.numbers = itertools.count()
        for table in tables:
            (base_dir / table).mkdir()

    def migration(self) -> Migration:
        return Migration(
            self.spark,
            self.sources,
            Settings(WAVE, store_dir=str(self.folder / "store")),
        )

    def arrive(self, *batches: Estate) -> None:
        for batch, table in itertools.product(batches, self.tables):
            file_index = next(self.numbers)
            file = self.folder / table / f"{file_index}.parquet"
            pq.write_table(arrow_table(INPUT_SCHEMAS[table], batch.rows[table]), file)
            # Spark orders files by modification time, which can tie for files written this quickly.
            os.utime(file, (file.stat().st_mtime + file_index,) * 2)
        self.run()

    def run(self) -> None:
        input_streams = [
            read_feed(self.spark, str(self.folder / table), table, 1)
            for table in self.tables
        ]
        trigger_config = Pace(state_partitions=2, retention=timedelta(0))
        self.query = self.start(*input_streams, self.migration(), trigger_config)
        self.query.awaitTermination()

    def redeliver_last_batch(self) -> None:
        """Simulate a crash after the store commit but before Spark's checkpoint commit."""
        (commit_log_dir,) = self.folder.glob("store/streams/*/commits")
        last_batch_id = max(int(file.name) for file in commit_log_dir.glob("[0-9]*"))
        for file in (
            commit_log_dir / str(last_batch_id),
            commit_log_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)
        self.run()


@pytest.fixture
def stream(spark, tmp_path):
    return lambda start, *tables, estate=None: StreamHarness(
        spark, tmp_path, estate or Estate(), start, *tables
    )


def test_late_acks_update_hourly_counts_and_redeliveries_are_deduplicated(
    stream, monkeypatch
):
    monkeypatch.setattr(runner, "_COMPACT_AT_WRITES", 2)
    # This hour falls in a daylight saving gap in the session time zone.
    hour = datetime(2024, 3, 10, 2)
    harness = stream(monitors.count_acks, "load_acks")
    first_batch = Estate().ack("e", flag="E", created=hour).ack("undated", created=None)
    for name in "abc":
        first_batch.ack(name, created=hour + HOUR / 2)
    harness.arrive(first_batch)
    assert row_multiset(
        monitors.ACK_COUNTS.read(harness.migration().store)
    ) == row_multiset([("services", hour, 3, 1, 0, True)])

    harness.redeliver_last_batch()
    harness.arrive(
        first_batch.ack("late", flag="", created=hour).ack(
            "late", flag=None, created=hour
        )
    )
    store = harness.migration().store
    assert row_multiset(monitors.ACK_COUNTS.read(store)) == row_multiset(
        [("services", hour, 3, 1, 1, False)]
    )
    assert store.read("ack_counts").count() == 1


def test_completion_requires_all_records_accepted_in_the_same_wave(stream):
    harness = stream(monitors.announce_completions, "load_acks")
    partial_acks = Estate()
    for name in "ab":
        partial_acks.ack(name)
        for characteristic in codes.CHARACTERISTICS:
            partial_acks.ack(name, "service_attrs", attr=characteristic)
    harness.arrive(partial_acks)
    assert monitors.COMPLETED_SERVICES.read(harness.migration().store).count() == 0

    remaining_acks = Estate().ack("a", "service_points", created=DAY + 9 * HOUR)
    harness.arrive(
        remaining_acks.ack("b", "service_points", wave=WAVE - 1).ack(
            "b", "service_points", "E"
        )
    )
    harness.arrive(
        Estate()
        .ack("a", "service_points", created=DAY + HOUR)
        .ack("a", created=DAY - HOUR)
    )
    completed_df = monitors.COMPLETED_SERVICES.read(harness.migration().store)
    assert row_multiset(completed_df) == row_multiset(
        [("a", WAVE, DAY - HOUR, DAY + HOUR)]
    )


def test_older_name_never_overwrites_newer_name(stream):
    harness = stream(monitors.follow_names, "customer_names")
    harness.arrive(
        Estate().names("c", "New", family=None).names("d", "Undated", created=None)
    )
    second_batch = (
        Estate()
        .names("c", "Old", created=DAY - HOUR)
        .names("d", "Dated", wave=1)
        .names(None)
    )
    harness.arrive(second_batch.names("c", "Copy", created=DAY + HOUR, repo="local"))
    latest_df = monitors.LATEST_NAMES.read(harness.migration().store)
    assert row_multiset(
        latest_df.select("customer_id", "first_name", "family_name")
    ) == row_multiset([("c", "New", None), ("d", "Dated", "Novak")])


def test_detects_overdue_selections_regardless_of_arrival_order(stream):
    harness = stream(overdue.watch_overdue, "whitelist", "load_acks")
    deadline = DAY + 48 * HOUR
    microsecond = timedelta(microseconds=1)
    first_batch = (
        Estate()
        .ack("answered first", flag="E")
        .ack("too early", created=DAY - microsecond)
    )
    harness.arrive(
        first_batch.listed("at the deadline")
        .listed("too late")
        .listed("twice")
        .listed("twice")
    )
    second_batch = (
        Estate().listed("answered first").listed("too early").listed("excluded", "N")
    )
    second_batch.ack("at the deadline", created=deadline).ack(
        "too late", created=deadline + microsecond
    )
    harness.arrive(
        second_batch.listed("twice")
        .ack("twice", "customers")
        .ack("twice", wave=WAVE - 1)
    )
    harness.redeliver_last_batch()
    assert row_multiset(
        harness.migration().store.read("overdue_selections")
    ) == row_multiset(
        (name, WAVE, DAY, deadline) for name in ("too early", "too late", "twice")
    )


def test_each_subscriber_is_staged_once_even_if_a_batch_fails(stream):
    source_data = Estate().subscriber("a").subscriber("b").subscriber("never")
    source_data.add("product_roles", "Pb", "customer", "Cb", "NCb")
    harness = stream(
        stages.stage_services_continuously, "whitelist", estate=source_data
    )
    harness.arrive(
        Estate().listed("a").listed("a", wave=1).listed("b", "N").listed("never", "N")
    )
    harness.redeliver_last_batch()

    def fail_commit(*_):
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="outage"
    ):
        patch.setattr(TableStore, "_commit", fail_commit)
        harness.arrive(Estate().listed("a").listed("a", "N").listed("b"))
    harness.run()
    staged_df = harness.migration().store.read("services")
    assert row_multiset(staged_df.select("service_instance_id")) == row_multiset(
        zip("abb")
    )


def test_holds_accumulate_after_subscriber_is_excluded(stream):
    source_data = (
        Estate()
        .listed("a")
        .listed("a", wave=WAVE - 1)
        .listed("free")
        .listed("out", "N")
    )
    orders = [("a", "H2", "completed"), ("a", "H1", "open"), ("out", "H3", "open")]
    for name, order_id, header_status in orders:
        source_data.captured_order(name, order_id, "unused", header_status)
    harness = stream(stages.hold_open_orders, "order_items", estate=source_data)
    harness.arrive(
        Estate()
        .captured_order("a", "H2", "open", None)
        .captured_order("out", "H3", "open", None)
    )
    harness.redeliver_last_batch()
    second_batch = Estate().captured_order("a", "H1", "completed", None)
    harness.arrive(second_batch.captured_order("a", "H2", "open", None))
    migration = harness.migration()
    assert row_multiset(stages.get_held_subscribers(migration)) == row_multiset(
        [("a", 2, "H1")]
    )
    whitelist_df = migration.store.read("whitelist").select(
        "subscriber_id", "mig_load_num", "mig_status_flg"
    )
    assert row_multiset(whitelist_df) == row_multiset(
        [
            ("a", WAVE, "N"),
            ("a", WAVE - 1, "Y"),
            ("free", WAVE, "Y"),
            ("out", WAVE, "N"),
        ]
    )


def test_only_holds_rewrite_the_whitelist_and_hold_log_is_compacted(
    stream, monkeypatch
):
    monkeypatch.setattr("wavelift.streaming.runner._COMPACT_AT_WRITES", 2)
    source_data = Estate().captured_order("a", "H1", "open", "completed").listed("a")
    harness = stream(stages.hold_open_orders, "order_items", estate=source_data)
    harness.arrive(source_data)
    harness.arrive(source_data)
    whitelist_dirs = harness.migration().store.folders("whitelist")
    harness.arrive(Estate().captured_order("a", "H1", "completed", None))
    store = harness.migration().store
    assert store.folders("whitelist") == whitelist_dirs
    assert row_multiset(
        store.read("whitelist").select("mig_status_flg")
    ) == row_multiset([("N",)])
    assert row_multiset(store.read("order_holds", WAVE)) == row_multiset(
        [("a", "H1", WAVE)]
    )


def test_acks_update_progress_table(stream):
    source_data = (
        Estate().subscriber("a").listed("a").progress("a").progress("a").progress("b")
    )
    harness = stream(stages.confirm_continuously, "load_acks", estate=source_data)
    harness.arrive(Estate().ack("Ca", "customers").ack("b", wave=WAVE - 1))
    harness.arrive(Estate().ack("b", flag="E"))
    harness.arrive(Estate().ack("a").ack("a", flag="E").ack("b", "service_points"))
    assert row_multiset(harness.migration().store.read("progress")) == row_multiset(
        [("a", *"YNNY", "Ca"), ("a", *"YNNY", "Ca"), ("b", *"NNYN", None)]
    )


def test_small_batches_avoid_rewriting_large_progress_table_and_keep_store_bounded(
    stream,
):
    source_data = Estate()
    for i in range(5000):
        source_data.progress(f"s{i}")
    harness = stream(stages.confirm_continuously, "load_acks", estate=source_data)
    harness.arrive(Estate())
    store = harness.migration().store
    progress_dirs = store.folders("progress")
    harness.arrive(*[Estate().ack(f"s{i}") for i in range(50)])
    assert store.folders("progress") == progress_dirs
    assert store.read("progress").filter("service_flg = 'Y'").count() == 50
    assert len(list(harness.folder.glob("store/progress*/*"))) < 20
    assert (
        max(file.stat().st_size for file in harness.folder.glob("store/commits/*.json"))
        < 1500
    )


def test_hold_is_not_applied_to_rows_whitelisted_later(spark, stream):
    source_data = Estate().subscriber("a").listed("a").listed("a", wave=WAVE - 1)
    harness = stream(stages.hold_open_orders, "order_items", estate=source_data)
    harness.arrive(Estate().captured_order("a", "Ha", "open", None))
    migration = harness.migration()
    assert not migration.store.folders("whitelist")
    whitelist_df = jobs.select_wave(spark, harness.sources, migration.settings)
    assert row_multiset(
        whitelist_df.select("mig_load_num", "mig_status_flg")
    ) == row_multiset([(WAVE - 1, "Y"), (WAVE, "N"), (WAVE, "Y")])


def test_change_log_compaction_preserves_backlog(stream, monkeypatch):
    monkeypatch.setattr(runner, "_COMPACT_AT_WRITES", 2)
    harness = stream(overdue.watch_overdue, "whitelist", "load_acks")
    harness.arrive(Estate().listed("late").listed("never"), Estate().ack("early"))
    assert not harness.migration().store.folders("overdue_selections_changes")
    harness.arrive(Estate().listed("early").ack("late", created=DAY + HOUR))
    backlog_df = harness.migration().store.read("overdue_selections")
    assert row_multiset(backlog_df.select("subscriber_id")) == row_multiset(
        [("never",)]
    )


def test_staging_batches_are_compacted_and_mark_services_as_staged(stream, monkeypatch):
    monkeypatch.setattr(runner, "_COMPACT_AT_WRITES", 2)
    source_data = Estate().subscriber("a").subscriber("b").subscriber("c")
    harness = stream(
        stages.stage_services_continuously, "whitelist", estate=source_data
    )
    harness.arrive(*[Estate().listed(name) for name in "abc"])
    migration = harness.migration()
    assert row_multiset(
        migration.store.read("services").select("service_instance_id")
    ) == row_multiset(zip("abc"))
    assert len(migration.store.folders("services")) == 1 and migration.is_staged(
        "services"
    )


def test_uses_rocksdb_state_store_without_changing_caller_session_config(spark, stream):
    original_conf = spark.conf.getAll
    harness = stream(monitors.follow_names, "customer_names")
    harness.arrive(Estate().names("c"))
    (state,) = harness.query.lastProgress.stateOperators
    assert state.numShufflePartitions == 2 and "rocksdbPutCount" in state.customMetrics
    assert spark.conf.getAll == original_conf


def test_lookup_prunes_buckets_by_key(spark):
    pruned_df = BucketedTable(spark.range(2000), "id", buckets=20).near(
        spark.range(7, 8)
    )
    assert 7 in {row.id for row in pruned_df.collect()} and pruned_df.count() < 200
    assert pruned_df.select(input_file_name()).distinct().count() == 1

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, upper

from tests.support import row_multiset, create_df
from wavelift.schemas import STORED_SCHEMAS
from wavelift.session import run_in_parallel
from wavelift.sources.store import ConcurrentWriteError, TableStore, append, replace

TABLE, OTHER = "order_holds", "crosswalk"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def holds(spark):
    return lambda *rows: create_df(
        spark, "subscriber_id string, mig_load_num long", *rows
    )


def read_rows(store, wave=None):
    return row_multiset(store.read(TABLE, wave).drop("order_id"))


def test_unwritten_table_is_empty_with_expected_schema(store):
    assert store.read(TABLE).count() == 0
    assert (
        store.read(TABLE).schema.simpleString() == STORED_SCHEMAS[TABLE].simpleString()
    )


def test_appends_accumulate_and_replace_overwrites_one_wave_partition(store, holds):
    store.publish(append(TABLE, holds(("a", 1), ("b", 2), ("c", None), ("e", 12))))
    store.publish(append(TABLE, holds(("b", 2)), wave=2))
    assert read_rows(store, wave=2) == row_multiset([("b", 2), ("b", 2)])
    assert all("wave=2" in file for file in store.read(TABLE, 2).inputFiles())

    store.publish(replace(TABLE, holds(("d", 2)), wave=2))
    assert read_rows(store) == row_multiset(
        [("a", 1), ("d", 2), ("c", None), ("e", 12)]
    )


@pytest.mark.parametrize("wave", [None, 1])
def test_replacing_with_no_rows_empties_the_table(store, holds, wave):
    store.publish(append(TABLE, holds(("a", 1))))
    store.publish(replace(TABLE, holds(), wave))
    assert read_rows(store) == row_multiset([])


def test_overwriting_table_from_itself_preserves_reader_snapshot(store, holds):
    store.publish(append(TABLE, holds(("a", 1))))
    snapshot_df = store.read(TABLE)
    store.publish(
        replace(TABLE, snapshot_df.withColumn("subscriber_id", upper("subscriber_id")))
    )
    assert read_rows(store) == row_multiset([("A", 1)])
    assert row_multiset(snapshot_df.drop("order_id")) == row_multiset([("a", 1)])


def test_failed_transaction_publishes_nothing(spark, store, holds, tmp_path):
    store.publish(append(TABLE, holds(("a", 1))))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('lost')) AS subscriber_id_surrogate"
    )
    with pytest.raises(Exception, match="lost"), store.transaction("step") as txn:
        txn.write(replace(TABLE, holds(("b", 1))))
        assert read_rows(txn) == row_multiset([("b", 1)])
        txn.write(replace(OTHER, failing_df))
    reopened = TableStore(spark, str(tmp_path))
    assert read_rows(reopened) == row_multiset([("a", 1)])
    assert not reopened.finished("step")


def test_steps_and_positions_persist_across_restarts(spark, store, tmp_path):
    with store.transaction("stream", position=3):
        pass
    reopened = TableStore(spark, str(tmp_path))
    assert reopened.finished("stream", 3)
    assert not reopened.finished("stream", 4)


def test_first_partial_write_persists_initial_rows(spark, holds, tmp_path):
    initial_df = holds(("a", 1), ("b", 2), ("c", None)).withColumn("order_id", lit("o"))
    store = TableStore(spark, str(tmp_path), {TABLE: initial_df}.get)
    assert read_rows(store, wave=2) == row_multiset([("b", 2)])
    store.publish(replace(TABLE, holds(("d", 2)), wave=2))
    assert read_rows(TableStore(spark, str(tmp_path))) == row_multiset(
        [("a", 1), ("c", None), ("d", 2)]
    )

    with store.transaction() as txn:
        txn.clear(TABLE)
    assert read_rows(store) == row_multiset([])


def test_audit_columns_are_returned_but_not_part_of_the_table(store, holds):
    df = holds(("a", 1)).withColumn("why", lit("test"))
    (written_df,) = store.publish(replace(TABLE, df, audit=["why"]))
    assert row_multiset(written_df) == row_multiset([("a", None, 1, "test")])
    assert store.read(TABLE).columns == STORED_SCHEMAS[TABLE].names


def test_rejects_rows_with_copies_column(store, holds):
    with pytest.raises(ValueError, match="copies"):
        store.publish(append(TABLE, holds(("a", 1)).withColumn("copies", lit(2))))


def test_sweep_deletes_only_own_versions_after_retention_period(
    spark, store, holds, tmp_path
):
    TableStore(spark, str(tmp_path)).publish(append(TABLE, holds(("earlier job", 1))))
    (other_writer_dir,) = (tmp_path / TABLE).iterdir()
    for name in ("superseded", "current"):
        store.publish(replace(TABLE, holds((name, 1))))
    for retention_hours, expected_unused in ((1, 2), (1, 2), (0, 1)):
        store.sweep(timedelta(hours=retention_hours))
        assert len(store.unused_folders()) == expected_unused
    assert store.unused_folders() == [str(other_writer_dir)]
    assert read_rows(store) == row_multiset([("current", 1)])


def test_concurrent_writers_conflict_only_on_the_same_table(
    spark, store, holds, tmp_path
):
    other_writer = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.write(append(TABLE, holds(("a", 1))))
        other_writer.publish(
            replace(OTHER, create_df(spark, "subscriber_id_surrogate string", ("x",)))
        )
    assert store.read(OTHER).count() == 1

    with pytest.raises(ConcurrentWriteError, match=TABLE), store.transaction() as txn:
        txn.write(append(TABLE, holds(("late", 1))))
        other_writer.publish(append(TABLE, holds(("b", 1))))
    assert read_rows(store) == row_multiset([("a", 1), ("b", 1)])


def test_concurrent_commits_are_all_persisted(spark, tmp_path):
    def commit(step: str) -> None:
        with TableStore(spark, str(tmp_path)).transaction(step):
            pass

    steps = [f"stream {i}" for i in range(8)]
    run_in_parallel(spark, commit, steps)
    assert all(map(TableStore(spark, str(tmp_path)).finished, steps))

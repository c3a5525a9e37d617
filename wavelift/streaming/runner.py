"""Read input streams and write micro-batches to the store incrementally and exactly once."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from wavelift.operators.reshape import max_row_per_key
from wavelift.schemas import BATCH_ID_COL, INPUT_SCHEMAS
from wavelift.session import SHUFFLE_PARTITIONS, get_parallelism
from wavelift.sources.store import (
    TableStore,
    Transaction,
    append,
    get_change_log_name,
    replace,
)

# A wave partition that a stream appends to is compacted once it has this many folders.
_COMPACT_AT_WRITES = 16
# A change log is merged into its table once the table-to-log size ratio is at most this value.
_COMPACTION_RATIO = 4
_NUM_SALTS = 64
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Late rows are never dropped, so state grows with the number of keys and must be kept off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    State is a 16-byte digest per row. A salted deduplication runs first to limit skew, so the task
    that holds a row's state receives only a few duplicates, no matter how many arrive.
    """
    row_json = to_json(struct(*rows.columns), _TIMESTAMP_OPTIONS)
    salted = rows.withColumns(
        {
            "_digest": unhex(substring(sha2(row_json, 256), 1, 32)),
            "_salt": spark_partition_id() % _NUM_SALTS,
        }
    )
    partially_deduplicated = salted.dropDuplicates(["_digest", "_salt"])
    return partially_deduplicated.dropDuplicates(["_digest"]).select(rows.columns)


@dataclass(frozen=True)
class Pace:
    """Trigger, state and retention settings for a streaming query.

    Attributes:
        interval: The trigger interval, such as ``"5 minutes"``. If unset, the query processes all
            available data and stops, which suits scheduled runs.
        state_partitions: The number of state store partitions, fixed when the query first starts.
            Defaults to at least one per core.
        retention: The grace period for readers of a table version that the stream wrote and
            later superseded. The stream deletes the version once this expires.
    """

    interval: str | None = None
    state_partitions: int | None = None
    retention: timedelta = timedelta(hours=6)


AVAILABLE_NOW = Pace()


def start_stream(
    rows: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[DataFrame, int, Transaction], object],
    trigger_config: Pace,
    output_mode: str = "append",
    steps: Sequence[str] = (),
) -> StreamingQuery:
    """Pass each micro-batch to ``apply_batch`` inside a transaction that records the batch id.

    On restart, Spark replays the last batch. If its transaction was committed, it is skipped;
    otherwise none of its writes were ever visible. The checkpoint is kept in the store, so the two
    stay in sync. ``steps`` are the batch job steps that this stream replaces.
    """
    step = f"stream {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.finished(step, batch_id):
            # Stateful operators only commit their state once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction(step, *steps, position=batch_id) as txn:
            apply_batch(batch_df, batch_id, txn)
        store.sweep(trigger_config.retention)

    num_partitions = trigger_config.state_partitions or get_parallelism(
        rows.sparkSession
    )
    rows = _with_cloned_session(
        rows, {**_ROCKSDB_STATE_CONF, SHUFFLE_PARTITIONS: str(num_partitions)}
    )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        rows.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.files.path(f"streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def _with_cloned_session(rows: DataFrame, conf: dict[str, str]) -> DataFrame:
    """Rebind ``rows`` to a cloned session with ``conf`` set, as Spark has no per-query config."""
    shared_session = rows.sparkSession
    cloned_session = shared_session.newSession()
    for key, value in (
        shared_session.conf.getAll | conf
    ).items() - cloned_session.conf.getAll.items():
        try:
            cloned_session.conf.set(key, value)
        except AnalysisException as exc:
            # A second getOrCreate leaves unmodifiable application-level settings in the session conf.
            if key in conf or exc.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    view = f"stream_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        return cloned_session.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)


def compact(
    txn: Transaction,
    name: str,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> bool:
    """Compact the newest folders of each fragmented wave and return whether any were compacted.

    An older folder is included only if it is at most twice the combined size of all newer ones,
    which keeps write amplification logarithmic.
    """
    folders_by_wave = defaultdict(list)
    for folder in txn.folders(name):
        folders_by_wave[folder.partition("/wave=")[2]].append(folder)
    fragmented_waves = [
        folders
        for folders in folders_by_wave.values()
        if len(folders) >= _COMPACT_AT_WRITES
    ]
    for folders in fragmented_waves:
        sizes = [txn.size([folder]) for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        txn.rewrite(name, folders[next(start_indices, -2) :], merge_fn)
    return bool(fragmented_waves)


def append_changes(
    txn: Transaction, name: str, changes: DataFrame, wave: int | None = None
) -> None:
    """Append to a table's change log, which is merged on read, instead of rewriting the table.

    The table is rewritten only once the log reaches a significant fraction of its size, which
    amortizes the cost of the rewrite over many changes.
    """
    log_table = get_change_log_name(name)
    txn.write(append(log_table, changes, wave))
    if compact(txn, log_table, lambda rows: rows.distinct()):
        if txn.size(txn.folders(name)) <= _COMPACTION_RATIO * txn.size(
            txn.folders(log_table)
        ):
            txn.write(replace(name, txn.read(name)))


@dataclass(frozen=True)
class UpsertedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Each batch appends its changed rows with the batch id, and readers take the latest row per key.
    Periodic compaction keeps the number of versions per key small.
    """

    name: str
    keys: Sequence[str]

    def read(self, source: TableStore | Transaction) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(source.read(self.name)).drop(BATCH_ID_COL)

    def upsert(self, updates: DataFrame, batch_id: int, txn: Transaction) -> None:
        """Upsert ``updates``, which must have one row per key."""
        txn.write(append(self.name, updates.withColumn(BATCH_ID_COL, lit(batch_id))))
        compact(txn, self.name, self._newest)

    def follow(
        self, rows: DataFrame, store: TableStore, trigger_config: Pace
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation grouped by the table's keys."""
        return start_stream(
            rows, store, self.name, self.upsert, trigger_config, output_mode="update"
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versions.columns if name not in (*self.keys, BATCH_ID_COL)
        ]
        return max_row_per_key(versions, self.keys, [BATCH_ID_COL, *value_cols]).select(
            versions.columns
        )

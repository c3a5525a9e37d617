"""Utilities for Spark sessions, the shared scratch directory and concurrent Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wavelift.sources.files import Folder

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Wave tables mostly contain identifiers, which compress poorly with Parquet's default codec.
COMPRESSION = "zstd"

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CONF = {
    # Adaptive query execution splits skewed join partitions, and switches from sort-merge to
    # shuffled hash join when every partition on one side fits within the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loop iterations, micro-batches and successive waves rerun the same plans. These three
    # settings let them reuse classes from the codegen cache instead of recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The jobs run unattended, so disable the UI and interactive debugging metadata.
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wavelift").config(
        map={**_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size is a poor estimate of compute cost.

    Local mode uses one task per core. A cluster's executors may not have registered yet, so it
    uses at least ``spark.sql.shuffle.partitions`` tasks.
    """
    sc = spark.sparkContext
    if is_local_mode(spark):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))


@lru_cache(maxsize=4)
def _get_application_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
        if shared_dir.startswith("file:") and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    folder = Folder(spark, f"{shared_dir.rstrip('/')}/wavelift-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that is deleted on exit.

    The path is under ``spark.checkpoint.dir`` or, if that is unset, the warehouse directory.
    """
    return _get_application_folder(spark).path(f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also
    preserves column pruning and gives the planner accurate size statistics for broadcast joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    materialized_df = (
        materialized_df.select(df.columns) if partition_by else materialized_df
    )
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must not be read again."""
    parent, _, name = _MATERIALIZED.pop(df).rpartition("/")
    Folder(df.sparkSession, parent).remove(name)


def run_in_parallel(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run a Spark action concurrently for a few items, so straggler tasks don't leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

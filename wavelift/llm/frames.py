"""DataFrame helpers for the inputs, intermediate tables and outputs of the corpus operators."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    shiftright,
    struct,
    trim,
)

from wavelift.functions.logic import is_true
from wavelift.session import materialize, new_scratch_path, get_parallelism
from wavelift.sources.files import Folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_CHUNK_BITS = 20


def to_internal_columns(docs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``derived_cols``, renaming the rest to ``other_<index>``.

    This avoids collisions with an operator's temporary columns; :func:`restore_columns` undoes it.
    """
    aliases = [f"other_{index}" for index in range(len(docs.columns))]
    doc_id_col, text_col = (
        aliases[_find_column_index(name, docs.columns)] for name in ("doc_id", "text")
    )
    renamed_df = docs.select("*", *derived_cols.values()).toDF(*aliases, *derived_cols)
    required_cols = {
        "doc_id": col(doc_id_col).cast("long"),
        "text": col(text_col).cast("string"),
    }
    return renamed_df.withColumns(required_cols).drop(doc_id_col, text_col)


def _find_column_index(name: str, columns: list[str]) -> int:
    """Return the index of column ``name``, falling back to a case-insensitive match."""
    for candidates in (columns, [column.lower() for column in columns]):
        if name in candidates:
            return candidates.index(name)
    raise ValueError(f"documents need a column {name}, but have only {columns}")


def restore_columns(df: DataFrame, docs: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns of ``docs`` and append ``added_cols``, replacing any of the same name."""
    available_cols = set(df.columns)
    columns = [
        col(f"other_{index}" if f"other_{index}" in available_cols else name).alias(
            name
        )
        for index, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return df.select(*columns, *added_cols)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a compressed table in shared storage, so it survives executor loss.

    The upstream shuffle files are no longer needed, so they are deleted right after the write
    rather than at the next garbage collection. An operator then needs disk for one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def number_duplicates(df: DataFrame, condition: Column, *keys: str) -> DataFrame:
    """Add ``turn``, a 0-based row number per key for rows matching ``condition``; others get 0.

    Unlike a hash, this number distinguishes identical rows. To avoid skew, chunks of up to about a
    million rows are numbered independently and only their counts are combined, so no single task
    has to process a whole key. The chunks are materialised first to keep them stable across task
    retries. ``df`` is read twice.
    """
    helper_cols = {"repeated": struct(*keys), "serial": monotonically_increasing_id()}
    matched_df = materialise(df.filter(condition).withColumns(helper_cols))
    matched_df = matched_df.withColumn("stretch", shiftright("serial", _ROW_CHUNK_BITS))
    running_count = F.sum("count").over(
        Window.partitionBy("repeated").orderBy("stretch")
    )
    chunks_df = matched_df.groupBy("repeated", "stretch").count()
    chunks_df = chunks_df.select(
        "repeated", "stretch", (running_count - col("count")).alias("first_turn")
    )
    chunk_row_number = row_number().over(
        Window.partitionBy("repeated", "stretch").orderBy("serial")
    )
    numbered_df = matched_df.join(chunks_df, ["repeated", "stretch"])
    numbered_df = numbered_df.select(
        *df.columns, (col("first_turn") + chunk_row_number - 1).alias("turn")
    )
    return numbered_df.union(df.filter(~is_true(condition)).withColumn("turn", lit(0)))


def map_numbered_groups(
    df: DataFrame,
    group_id_col: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to equal-sized groups numbered from 0, assigned round-robin to partitions."""
    num_partitions = min(num_groups, 2 * get_parallelism(df.sparkSession))
    partitioned_df = df.repartitionById(num_partitions, group_id_col)
    return partitioned_df.groupBy(group_id_col).applyInArrow(
        lambda group: func(group), schema
    )


@lru_cache(maxsize=4)
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an already shipped archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    archive_name = f"library-{uuid.uuid4().hex}.zip"
    folder.create_file(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")

"""Running totals, line numbering, ranking and sampling without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from wavelift.operators.joins import skew_join
from wavelift.operators.reshape import COPIES_COL, collapse_duplicates
from wavelift.session import materialize

# Spark pads file numbers to five digits; beyond that, lexicographic and numeric order differ.
_FILES_PER_FOLDER = 100_000
_SAMPLE_BUCKET_BITS = 14


def add_running_total(
    rows: DataFrame, order_by: Sequence[Column], weight_col: str, name: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``weight_col`` over all preceding rows, and also return the grand total.

    ``order_by`` must have no ties. Rows are range-partitioned, each partition is summed
    independently, and a per-partition offset is added. The partitions are materialized first
    because their bounds come from a sample and could differ between reads.
    """
    partitioned = rows.repartitionByRange(*order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    partition_sums = sorted(
        partitioned.groupBy("_range").agg(F.sum(weight_col)).collect()
    )
    *start_offsets, grand_total = accumulate(
        (subtotal for _, subtotal in partition_sums), initial=0
    )
    offsets = pa.table(
        {
            "_range": pa.array(
                [partition_id for partition_id, _ in partition_sums], pa.int32()
            ),
            "_start": pa.array(start_offsets, pa.int64()),
        }
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_sum = col("_start") + F.sum(weight_col).over(window) - col(weight_col)
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    joined = partitioned.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined.select(*rows.columns, preceding_sum.alias(name)), grand_total


def write_numbered_lines(rows: DataFrame, path: str, lines_per_file: int) -> None:
    """Write rows sorted by all columns, nulls last, with a gapless ``line_number`` from 1.

    All files but the last have ``lines_per_file`` lines, and file paths sort in row order. Output
    of more than 100,000 files is split into numbered subfolders. Duplicates are shuffled as one row
    with a count and expanded in the files they span, so even a huge group of duplicates is split
    across files. ``rows`` may already have a ``copies`` column.
    """
    if lines_per_file < 1:
        raise ValueError(f"a file needs at least one line, not {lines_per_file}")
    columns = rows.drop(COPIES_COL).columns
    size = lines_per_file
    order_by = [col(name).asc_nulls_last() for name in columns]
    runs, num_lines = add_running_total(
        collapse_duplicates(rows), order_by, COPIES_COL, "_before"
    )
    file_ids_sql = (
        f"sequence(_before div {size}, (_before + {COPIES_COL} - 1) div {size})"
    )
    chunks = runs.selectExpr("*", f"explode({file_ids_sql}) AS _file").selectExpr(
        *columns,
        "CAST(_file AS int) AS _file",
        f"format_string('%05d', _file div {_FILES_PER_FOLDER}) AS volume",
        f"greatest(_before, _file * {size}) + 1 AS _first",
        f"least(_before + {COPIES_COL}, (_file + 1) * {size}) AS _last",
    )
    num_files = max(1, -(-num_lines // size))
    partition_cols = ["volume"] if num_files > _FILES_PER_FOLDER else []
    line_number = explode(sequence("_first", "_last")).alias("line_number")
    numbered = chunks.repartitionById(num_files, "_file").select(
        line_number, *columns, *partition_cols
    )
    numbered.sortWithinPartitions(*partition_cols, "line_number").write.parquet(
        path, partitionBy=partition_cols
    )


def top_n_per_group(
    rows: DataFrame, group_col: str, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their rank in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups don't cause skew.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    ranked = rows.withColumn("place", rank).filter(col("place") <= count)
    return ranked.withColumn("place", col("place").cast("long"))


def stratified_sample(
    rows: DataFrame, key: str, stratum_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up, and add its size as ``stratum_size``.

    Selects the rows with the smallest seeded hashes of their unique ``key``, so the sample doesn't
    depend on row order. Each stratum is split into hash buckets. The bucket counts determine each
    bucket's quota, and only buckets with a positive quota are ranked, each independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"share must lie in (0, 1], not {fraction}")
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    # A row count times the numerator stays below 10^37, so any larger divisor also yields 0.
    denominator = min(denominator, 10**37)
    hashed = rows.withColumn("_draw", xxhash64(lit(seed), key))
    bucket = shiftright("_draw", 64 - _SAMPLE_BUCKET_BITS)
    hashed = materialize(hashed.withColumn("_bucket", bucket))

    stratum_window = Window.partitionBy(stratum_col)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    sample_size = expr(f"(stratum_size * {numerator}BD - 1) div {denominator}BD + 1")
    quotas = (
        hashed.groupBy(stratum_col, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .select(
            stratum_col,
            "_bucket",
            "stratum_size",
            (sample_size - preceding_count).alias("_quota"),
        )
        .filter("_quota > 0")
    )
    rank = row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy("_draw", key)
    )
    ranked = skew_join(hashed, quotas, [stratum_col, "_bucket"]).withColumn(
        "_rank", rank
    )
    return ranked.filter("_rank <= _quota").select(*rows.columns, "stratum_size")

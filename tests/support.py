"""Test helpers for building DataFrames, comparing results and inspecting query plans."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wavelift.schemas import INPUT_SCHEMAS


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema_or_ddl: str | StructType, *rows: Sequence
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def row_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return a multiset of row tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = [tuple(record.values()) for record in rows.to_pylist()]
    return Counter(map(tuple, rows))


def run_sql(input_dir: Path, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(str(input_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.dataType)
            for field in from_arrow_schema(table.schema, True)
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert row_multiset(actual) == row_multiset(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ShuffleMetrics(NamedTuple):
    rows: float
    size: float


def measure_shuffle(action: Callable[[], DataFrame | None]) -> ShuffleMetrics:
    """Estimate the rows and bytes shuffled for the DataFrames ``action`` writes and returns."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df: DataFrame) -> None:
        df.collect()
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))

    def capture_and_write(writer, *args, **kwargs):
        capture_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        if (result_df := action()) is not None:
            capture_plan(result_df)
    stage_pattern = (
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)\w*, rowCount=([\d.E+]+)"
    )
    stages = re.findall(stage_pattern, "".join(plans))
    return ShuffleMetrics(
        sum(float(row_count) for _, _, row_count in stages),
        sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit, _ in stages),
    )


def count_table_scans(action: Callable[[], DataFrame], base_dir: str) -> Counter:
    """Count scans per table in ``base_dir`` for the DataFrames ``action`` writes and returns."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        plans.append(get_final_plan(action()))
    return Counter(
        re.findall(rf"FileScan .*?{re.escape(base_dir)}/(\w+)", "".join(plans))
    )

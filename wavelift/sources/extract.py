"""Read and write CSV extracts in a dialect that round-trips any text losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from wavelift.schemas import extend_schema

RAW_LINE_COL = "raw_line"

# RFC 4180: embedded quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract, capturing malformed records in ``raw_line`` (null for valid records).

    The read fails if a header doesn't match ``schema``. Multiline values make files unsplittable,
    so each is read by a single task and large extracts must be delivered as many files.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_LINE_COL,
    ).csv(path, extend_schema(schema, **{RAW_LINE_COL: StringType()}))

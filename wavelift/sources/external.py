"""Read tables from a catalog or an external system."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wavelift.sources.files import Folder

CATALOG = "table"

# File formats that embed their schema.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")


class SchemaError(ValueError):
    """Raised when an input table or declared column is missing, or a column has the wrong type."""


@dataclass(frozen=True)
class ExternalTable:
    """Source configuration for reading a table, or part of one.

    Attributes:
        format: ``table`` for a table or view in the session catalog; otherwise ``jdbc``,
            ``parquet``, ``csv`` or any other Spark data source.
        location: The path, or the optionally qualified table name for ``table`` and ``jdbc``.
        options: Data source options. For ``jdbc`` these are the ``url`` and, to parallelize the
            read across executors, ``partitionColumn``, its bounds and ``numPartitions``.
        columns: Mapping from declared column names to source column names, where they differ.
        constants: A literal value for each column that the source doesn't have.
    """

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table and conform it to ``schema``, preserving predicate pushdown.

        An explicit schema would read missing columns as nulls, so it is first validated against
        the source schema, if there is one. A mismatch raises :class:`SchemaError`.
        """
        source_names = {c.name: self.columns.get(c.name, c.name) for c in schema}
        expected_schema = StructType()
        for column in schema:
            if column.name not in self.constants:
                expected_schema.add(source_names[column.name], column.dataType)
        try:
            df = self._open(spark, expected_schema)
        except AnalysisException as exc:
            raise SchemaError(
                f"can't read {self.location}: {exc.getCondition()}"
            ) from exc
        if expected_schema.names == schema.names:
            return df.selectExpr(*schema.names)

        def resolve_column(name: str):
            return (
                lit(self.constants[name])
                if name in self.constants
                else col(source_names[name])
            )

        return df.select(
            *[resolve_column(c.name).cast(c.dataType).alias(c.name) for c in schema]
        )

    def _open(self, spark: SparkSession, expected_schema: StructType) -> DataFrame:
        reader = spark.read.options(**self.options)
        if self.format == CATALOG:
            df = reader.table(self.location)
        elif self.format == "jdbc":
            schema_ddl = ", ".join(
                f"`{c.name}` {c.dataType.simpleString()}" for c in expected_schema
            )
            df = reader.load(
                format="jdbc", dbtable=self.location, customSchema=schema_ddl
            )
        elif self.format in _SELF_DESCRIBING_FORMATS:
            self._compare(expected_schema, self._file_schema(spark))
            return reader.load(self.location, self.format, expected_schema)
        elif self.format in ("csv", "json", "xml"):
            # Text formats have no types to validate. Headers are checked as each file is read.
            return reader.load(
                self.location, self.format, expected_schema, enforceSchema=False
            )
        else:
            df = reader.load(self.location, self.format)
        self._compare(expected_schema, df.schema)
        return df

    def _file_schema(self, spark: SparkSession) -> StructType:
        changed_at = Folder(spark, self.location).changed_at()
        infer_schema = (
            _infer_file_schema.__wrapped__ if not changed_at else _infer_file_schema
        )
        return infer_schema(
            spark, self.format, self.location, tuple(self.options.items()), changed_at
        )

    def _compare(self, expected_schema: StructType, actual_schema: StructType) -> None:
        actual_types = {
            column.name.lower(): column.dataType for column in actual_schema
        }
        mismatches = [
            (
                f"{c.name} is {actual_types[c.name.lower()].simpleString()}, not {c.dataType.simpleString()}"
                if c.name.lower() in actual_types
                else f"{c.name} is missing"
            )
            for c in expected_schema
            if actual_types.get(c.name.lower()) != c.dataType
        ]
        if mismatches:
            raise SchemaError(f"{'; '.join(mismatches)} in {self.location}")


@lru_cache(maxsize=256)
def _infer_file_schema(
    spark: SparkSession, kind: str, path: str, options: tuple, changed_at: int | None
) -> StructType:
    """Infer the schema. Cached until the path is modified, as reading a footer runs a Spark job."""
    return spark.read.load(path, kind, **dict(options)).schema

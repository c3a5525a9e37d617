"""Run a wave in a data warehouse and publish its results as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wavelift.jobs.migration import Migration
from wavelift.jobs.waves import wave_outcome
from wavelift.schemas import INPUT_SCHEMAS, WAVE_TABLE_SCHEMAS
from wavelift.session import run_in_parallel
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.external import CATALOG, SchemaError
from wavelift.sources.files import Folder

_TABLE_COMMENT = "Published by wavelift"


def migrate_in_catalog(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_schema: str = "migration",
) -> DataFrame:
    """Run a wave and publish its ten tables to a schema in the session's catalog.

    ``settings.inputs`` specifies the catalog tables, views or external tables to read. Nothing is
    published if an input table or column is missing, or if an output would overwrite an input or a
    table this job doesn't own. Returns the same result as ``migrate_wave``, computed from the
    published tables.
    """
    migration = Migration(spark, source_dir, settings)
    qualified_names = {
        table: f"{output_schema}.{table}" for table in WAVE_TABLE_SCHEMAS
    }
    _check_name_conflicts(migration, list(qualified_names.values()))
    migration.run()

    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": output_schema})
    output_dir = Folder(
        spark, migration.store.files.path(f"published/{uuid.uuid4().hex}")
    )
    snapshot = migration.store.snapshot()
    run_in_parallel(
        spark,
        lambda table: snapshot.read(table).write.parquet(output_dir.path(table)),
        qualified_names,
    )
    for table, qualified_name in qualified_names.items():
        _register_table(spark, qualified_name, table, output_dir.path(table))
    return wave_outcome(
        lambda table: spark.table(qualified_names[table]), settings.wave
    )


def _check_name_conflicts(migration: Migration, output_names: list[str]) -> None:
    catalog = migration.spark.catalog

    def resolve_table_id(name: str) -> tuple:
        table = catalog.getTable(name)
        return table.catalog, *(table.namespace or ()), table.name.lower()

    existing_names = [name for name in output_names if catalog.tableExists(name)]
    if not existing_names:
        return
    input_parts = [
        part for table in INPUT_SCHEMAS for part in migration.sources.parts(table)
    ]
    input_names = [part.location for part in input_parts if part.format == CATALOG]
    input_ids = {
        resolve_table_id(name) for name in input_names if catalog.tableExists(name)
    }
    for name in existing_names:
        if (
            catalog.getTable(name).description != _TABLE_COMMENT
            or resolve_table_id(name) in input_ids
        ):
            raise SchemaError(
                f"{name} is an input or somebody else's table, and isn't replaced"
            )


def _register_table(
    spark: SparkSession, qualified_name: str, table: str, path: str
) -> None:
    """Point a table at fully written files. Readers see the old or new files; none are deleted."""
    location = Folder(spark, path).qualified
    if spark.catalog.tableExists(qualified_name):
        alter_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location"
        spark.sql(alter_sql, {"name": qualified_name, "location": location})
    else:
        spark.catalog.createTable(
            qualified_name,
            location,
            "parquet",
            WAVE_TABLE_SCHEMAS[table],
            _TABLE_COMMENT,
        )

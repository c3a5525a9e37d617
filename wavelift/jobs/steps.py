"""Standalone steps that refresh a single table without running the rest of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelift.jobs.migration import Migration
from wavelift.jobs.preview import WavePreview
from wavelift.plans import names, validation
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.store import append, replace


def progress_register(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select a wave and return the progress ledger, including newly whitelisted subscribers.

    Existing rows are unchanged. Each new subscriber gets one progress row per whitelist row.
    """
    migration = Migration(spark, source_dir, settings)
    migration.select()
    return migration.store.read("progress")


def stage_services(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage one service per live product and customer for the selected subscribers."""
    return _stage_table(Migration(spark, source_dir, settings), "services")


def stage_service_attrs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the six attributes that the target expects for each DSL service."""
    return _stage_table(Migration(spark, source_dir, settings), "service_attrs")


def stage_service_points(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage each service's installation address, once per order that added the product."""
    return _stage_table(Migration(spark, source_dir, settings), "service_points")


def stage_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage all parties on the selected products, classified as business or residential."""
    return _stage_table(Migration(spark, source_dir, settings), "customers")


def sync_customer_names(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the wave's missing customer names from the remote source and return the local table.

    The wave's existing customers are never updated; use ``upsert_customer_names`` for that.
    """
    migration = Migration(spark, source_dir, settings)
    with migration.store.transaction() as txn:
        local_names_df = txn.read("customer_names", settings.wave)
        missing_names_df = names.find_missing_names(
            migration.sources, local_names_df, settings.wave, settings.options
        )
        txn.write(append("customer_names", missing_names_df))
    return migration.store.read("customer_names")


def error_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild ``errors``, which records where the wave's subscribers lack required fields."""
    preview = WavePreview.open(spark, source_dir, settings)
    (errors_df,) = preview.store.publish(replace("errors", preview.errors()))
    return errors_df


def subscriber_crosswalk(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild ``crosswalk``, mapping whitelisted subscribers to customers by active subscription."""
    migration = Migration(spark, source_dir, settings)
    mapping_df = validation.crosswalk(
        migration.sources, migration.store.read("whitelist"), settings.options
    )
    (crosswalk_df,) = migration.store.publish(replace("crosswalk", mapping_df))
    return crosswalk_df


def progress_fill_customer(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill missing customers from the crosswalk and return the updated progress ledger."""
    migration = Migration(spark, source_dir, settings)
    migration.fill_customers()
    return migration.store.read("progress")


def _stage_table(migration: Migration, table: str) -> DataFrame:
    migration.stage([table])
    return migration.store.read(table, migration.wave)

"""Deliver staged rows to the target system.

Deliveries are written to an outbox of plain Parquet directories, which need no special reader::

    <table>/wave=5                        delivered rows
    held_<table>/wave=5                   held rows
    manifest/wave=5                       exists only while all of the above is complete
    supplement_<table>/wave=5/number=1    held rows that were released later
    supplement_manifest/wave=5/number=1
    service_attr_lines/wave=5             sorted load files
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from wavelift.jobs.migration import Migration
from wavelift.jobs.preview import WavePreview
from wavelift.operators.changes import conform_to_schema
from wavelift.operators.joins import anti_join, semi_join
from wavelift.operators.ordering import write_numbered_lines
from wavelift.operators.reshape import union_by_name
from wavelift.plans import names, staging, validation
from wavelift.schemas import ATTRIBUTE_LINES_SCHEMA, MANIFEST_SCHEMA, TARGETS
from wavelift.session import run_in_parallel, materialize
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.files import Folder
from wavelift.sources.handover import FolderPublisher
from wavelift.sources.store import replace


def _open_outbox(migration: Migration, outbox_dir: str | None) -> FolderPublisher:
    return FolderPublisher(
        migration.spark, outbox_dir or migration.store.files.path("outbox")
    )


def _target_folders(path_template: str) -> dict[str, str]:
    """Map each target table to its folder by substituting its name for ``{}`` in the template."""
    return {table: path_template.format(table) for table in TARGETS}


def _read_target_tables(
    spark: SparkSession, root: Folder, folders: Mapping[str, str]
) -> dict[str, DataFrame]:
    return {
        table: spark.read.schema(TARGETS[table].schema).parquet(root.path(folder))
        for table, folder in folders.items()
    }


def deliver_wave(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    outbox_dir: str | None = None,
) -> DataFrame:
    """Deliver a wave as four datasets, holding back subscribers that fail validation.

    A customer is delivered only if at least one of its services is. The outbox defaults to
    ``outbox`` in the store. Any previous delivery of the wave is replaced, including its
    supplements. The manifest is computed from the written files, published last and returned.
    """
    migration = Migration(spark, source_dir, settings)
    migration.ensure_staged()
    preview = WavePreview(migration)
    outbox = _open_outbox(migration, outbox_dir)
    partition = f"wave={settings.wave}"
    stale_folders = [
        f"supplement_{name}/{partition}" for name in (*TARGETS, "manifest")
    ]
    _write_delivery(
        outbox,
        preview.staged_tables(),
        preview.failed(),
        "{}/" + partition,
        partition,
        stale_folders,
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        outbox.files.path(f"manifest/{partition}")
    )


def release_held_records(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    outbox_dir: str | None = None,
) -> DataFrame:
    """Refresh customer names and deliver held records that now pass validation as a supplement.

    The wave is delivered first if needed. Each call adds a numbered supplement; records are never
    redelivered or retracted. Returns every record held by the original delivery, with its
    ``row_count`` and a ``released`` flag.
    """
    migration = Migration(spark, source_dir, settings)
    outbox = _open_outbox(migration, outbox_dir)
    partition = f"wave={settings.wave}"
    migration.ensure_staged()
    preview = WavePreview(migration)
    if not outbox.files.exists(f"manifest/{partition}"):
        _write_delivery(
            outbox,
            preview.staged_tables(),
            preview.failed(),
            "{}/" + partition,
            partition,
        )

    held_folders = _target_folders("held_{}/" + partition)
    supplement_template = "supplement_{}/" + partition
    supplement_number = (
        len(outbox.files.names(supplement_template.format("manifest"))) + 1
    )
    held_dfs = _read_target_tables(spark, outbox.files, held_folders)
    failed_df = _revalidate_with_refreshed_names(preview)
    _write_delivery(
        outbox,
        held_dfs,
        failed_df,
        f"{supplement_template}/number={supplement_number}",
        partition,
    )

    def read_record_counts(folders: Mapping[str, str], released: bool) -> DataFrame:
        counts_df = staging.count_rows_per_record(
            _read_target_tables(spark, outbox.files, folders)
        )
        return counts_df.withColumn("released", lit(released))

    return union_by_name(
        read_record_counts(_target_folders(supplement_template), True),
        read_record_counts(held_folders, False),
    )


def _revalidate_with_refreshed_names(preview: WavePreview) -> DataFrame:
    """Publish refreshed names and recomputed errors; return the subscribers that still fail."""
    staged_dfs = preview.staged_tables()
    wave = preview.wave
    options = preview.options
    with preview.store.transaction() as txn:
        local_df = txn.read("customer_names", wave)
        remote_df = preview.sources.remote_names(wave)
        refreshed_names = replace(
            "customer_names", names.upsert_names(local_df, remote_df), wave
        )
        (refreshed_names,) = txn.write(refreshed_names)
        name_errors_df = validation.name_findings(
            refreshed_names, staged_dfs["services"], options
        )
        errors_df = validation.error_report(staged_dfs, name_errors_df, wave, options)
        (errors_df,) = txn.write(replace("errors", errors_df))
    count_mismatches_df = validation.miscounted(
        staged_dfs, refreshed_names, preview.crosswalk(), preview.listed(), options
    )
    return union_by_name(
        errors_df.select("subscriber_id"), count_mismatches_df.select("subscriber_id")
    )


def _write_delivery(
    outbox: FolderPublisher,
    table_dfs: Mapping[str, DataFrame],
    failed_df: DataFrame,
    path_template: str,
    partition: str,
    stale_folders: Sequence[str] = (),
) -> None:
    """Write valid rows to the ``path_template`` folders, hold the rest, then write the manifest."""
    spark = failed_df.sparkSession
    failed_df = materialize(failed_df.distinct().toDF("service_instance_id"))
    valid_services_df = anti_join(
        table_dfs["services"], failed_df, "service_instance_id"
    )
    delivery_folders = _target_folders(path_template)
    held_folders = _target_folders("held_{}/" + partition)
    output_dfs = {}
    manifest_folder = path_template.format("manifest")
    for table, target in TARGETS.items():
        keys_df, matched_folders, unmatched_folders = (
            (valid_services_df, delivery_folders, held_folders)
            if table == "customers"
            else (failed_df, held_folders, delivery_folders)
        )
        for folders, join_fn in (
            (matched_folders, semi_join),
            (unmatched_folders, anti_join),
        ):
            filtered_df = join_fn(table_dfs[table], keys_df, target.record_column)
            output_dfs[folders[table]] = conform_to_schema(filtered_df, target.schema)

    with outbox.replacing([*stale_folders, *output_dfs, manifest_folder]) as temp_dir:
        run_in_parallel(
            spark,
            lambda folder: output_dfs[folder].write.parquet(temp_dir.path(folder)),
            output_dfs,
        )
        delivered_dfs = _read_target_tables(spark, temp_dir, delivery_folders)
        held_dfs = _read_target_tables(spark, temp_dir, held_folders)
        manifest_df = union_by_name(
            *[
                _build_manifest_entry(table, delivered_dfs[table], held_dfs[table])
                for table in TARGETS
            ]
        )
        manifest_df.coalesce(1).write.parquet(temp_dir.path(manifest_folder))


def _build_manifest_entry(
    table: str, delivered_df: DataFrame, held_df: DataFrame
) -> DataFrame:
    record_id = col(TARGETS[table].record_column).alias("record_id")
    combined_df = union_by_name(
        delivered_df.select(record_id, lit(True).alias("delivered")),
        held_df.select(lit(False).alias("delivered")),
    )
    return combined_df.agg(
        lit(table).alias("table_name"),
        count_if("delivered").alias("delivered_rows"),
        count_if(~col("delivered")).alias("held_rows"),
        count_distinct("record_id").alias("delivered_records"),
    )


def export_service_attrs(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    outbox_dir: str | None = None,
    lines_per_file: int = 2_000_000,
) -> DataFrame:
    """Export the wave's service attributes as numbered lines, sorted by service, name and value.

    Overwrites ``service_attr_lines/wave=N`` in the outbox. Reading the files in path order
    preserves the global sort order.
    """
    preview = WavePreview.open(spark, source_dir, settings, ["service_attrs"])
    outbox = _open_outbox(preview.migration, outbox_dir)
    folder = f"service_attr_lines/wave={preview.wave}"
    with outbox.replacing([folder]) as temp_dir:
        write_numbered_lines(
            preview.staged("service_attrs"), temp_dir.path(folder), lines_per_file
        )
    reader = spark.read.schema(ATTRIBUTE_LINES_SCHEMA)
    return reader.parquet(outbox.files.path(folder), recursiveFileLookup=True)

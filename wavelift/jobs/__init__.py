"""Jobs that modify tables. Each takes a SparkSession, an input directory and :class:`Settings`."""

from wavelift.jobs.catalog import migrate_in_catalog
from wavelift.jobs.delivery import (
    deliver_wave,
    export_service_attrs,
    release_held_records,
)
from wavelift.jobs.ingest import ingest_sources, load_names_extract, read_target_acks
from wavelift.jobs.repairs import (
    catch_up_acks,
    compact_whitelist,
    dedupe_progress,
    quarantine_errors,
    refresh_progress_customers,
    restage_rejected,
    upsert_customer_names,
    withdraw_wave,
)
from wavelift.jobs.resets import rerun_wave, reset_and_restage, reset_tables
from wavelift.jobs.source_repair import repair_sources
from wavelift.jobs.steps import (
    error_report,
    progress_fill_customer,
    progress_register,
    stage_customers,
    stage_service_attrs,
    stage_service_points,
    stage_services,
    subscriber_crosswalk,
    sync_customer_names,
)
from wavelift.jobs.waves import (
    confirm_wave,
    follow_up_wave,
    migrate_wave,
    replay_waves,
    select_next_wave,
    select_wave,
    stage_own_wave_only,
    stage_wave,
    stage_wave_strict,
    validate_wave,
)

__all__ = [
    "catch_up_acks",
    "compact_whitelist",
    "confirm_wave",
    "dedupe_progress",
    "deliver_wave",
    "error_report",
    "export_service_attrs",
    "follow_up_wave",
    "ingest_sources",
    "load_names_extract",
    "migrate_in_catalog",
    "migrate_wave",
    "progress_fill_customer",
    "progress_register",
    "quarantine_errors",
    "read_target_acks",
    "refresh_progress_customers",
    "release_held_records",
    "repair_sources",
    "replay_waves",
    "rerun_wave",
    "reset_and_restage",
    "reset_tables",
    "restage_rejected",
    "select_next_wave",
    "select_wave",
    "stage_customers",
    "stage_own_wave_only",
    "stage_service_attrs",
    "stage_service_points",
    "stage_services",
    "stage_wave",
    "stage_wave_strict",
    "subscriber_crosswalk",
    "sync_customer_names",
    "upsert_customer_names",
    "validate_wave",
    "withdraw_wave",
]

"""Job settings (wave, run time, locations) and feature flags for the migration rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from wavelift.sources.external import ExternalTable

# Current state of the migration. Used as defaults when the caller specifies no wave or run time.
CURRENT_WAVE = 5
CURRENT_RUN_TIME = datetime(2024, 3, 18)


@dataclass(frozen=True)
class Options:
    """Feature flags that override the standard migration rules. All are disabled by default.

    Attributes:
        abort_on_ambiguity: Fail the job without publishing when a lookup finds multiple matches.
            Otherwise the lookup returns null and is recorded in ``ambiguous_matches``.
        register_once: Create one progress row per new subscriber, even if it is listed repeatedly.
        ignore_customer_flag: Don't exclude a subscriber just because its customer was accepted.
        own_wave_only: Stage only this wave's selection, excluding any left from earlier waves.
        strict_filters: Stage only internet products in service, their customers, and completed
            customer orders.
        sync_own_wave_names: Copy only this wave's remote names, so reruns add no duplicates.
        check_tariff: Report a missing tariff as well as a missing technology.
        business_name_only: Require only a company name for businesses, not personal names.
        check_names_of_all_waves: Report invalid names on the services of every staged wave.
        crosswalk_live_products: Look up customers through any live subscription, so that suspended
            subscribers are also reconciled and confirmed.
        reconcile_missing: Flag selected subscribers that have no rows in one or more tables.
        quarantine: Remove subscribers with field errors from the wave during validation.
    """

    abort_on_ambiguity: bool = False
    register_once: bool = False
    ignore_customer_flag: bool = False
    own_wave_only: bool = False
    strict_filters: bool = False
    sync_own_wave_names: bool = False
    check_tariff: bool = False
    business_name_only: bool = False
    check_names_of_all_waves: bool = False
    crosswalk_live_products: bool = False
    reconcile_missing: bool = False
    quarantine: bool = False


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        wave: The wave to process.
        run_time: Timestamp for new whitelist rows, and the as-of date for aging reports.
        store_dir: Directory for output tables. If unset, the job is a dry run in scratch space.
        run_id: Run identifier. A selection or staging step already completed under this ID is
            skipped, making restarts idempotent. Use a new ID to force a rerun.
        options: The feature flags to enable.
        remote_names: The remote system's customer names. Defaults to those in the input directory.
        ack_tables: The target's load tables. Defaults to ``load_acks`` in the input directory.
        inputs: Per-table sources that override the input directory. Each table can have several
            parts (catalog tables, views or external tables), such as one per repository.
    """

    wave: int = CURRENT_WAVE
    run_time: datetime = CURRENT_RUN_TIME
    store_dir: str | None = None
    run_id: str = "first"
    options: Options = Options()
    remote_names: ExternalTable | None = None
    ack_tables: tuple[ExternalTable, ...] = ()
    inputs: Mapping[str, Sequence[ExternalTable]] = field(default_factory=dict)


DEFAULTS = Settings()

"""The four stages of a wave: select, stage, validate and confirm."""

from __future__ import annotations

import copy
import dataclasses
import logging
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from wavelift.operators.changes import insert
from wavelift.operators.reshape import union_by_name
from wavelift.plans import (
    confirmation,
    deadlines,
    names,
    selection,
    staging,
    validation,
)
from wavelift.schemas import INPUT_SCHEMAS, SUBSCRIBER_TARGETS, TARGETS, WAVE_COL
from wavelift.session import materialize, new_scratch_path
from wavelift.settings import DEFAULTS, Settings
from wavelift.sources.inputs import Sources
from wavelift.sources.store import TableStore, PendingWrite, append, replace

log = logging.getLogger(__name__)

# Order attributes are only read by reports.
WAVE_INPUTS = tuple(table for table in INPUT_SCHEMAS if table != "order_attrs")

# Output tables of each step. Truncating any of them marks the step as incomplete.
_STEP_TABLES = {
    "select": {"whitelist", "progress"},
    **{f"stage {table}": {table} for table in TARGETS},
    "restage rejected": set(TARGETS),
    "validate": {"customer_names", "errors", "crosswalk", "whitelist_check"},
    "fill customers": {"progress"},
    "confirm": {"progress"},
    "summarize": {"replay_summary"},
}

# Functions that merge streaming change logs into their tables.
_MERGES = {
    "progress": confirmation.set_flags,
    "whitelist": selection.apply_holds,
    "overdue_selections": deadlines.still_unanswered,
}


class AmbiguousMatchError(RuntimeError):
    """Raised when a unique lookup finds multiple matches and ``abort_on_ambiguity`` is set."""


class Migration:
    """Run a single wave against a read-only input directory and an output table store.

    Each stage can run independently. It reads the output of earlier stages and publishes its own
    tables atomically. Selection and staging append rows, so they are skipped once they have
    completed under the same ``run_id``. Validation and confirmation run on every call and pick up
    newly arrived names and acknowledgements.

    Consecutive jobs over the same installed base and orders can be given a shared :class:`Sources`
    instance instead of a directory, to reuse results derived solely from those tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | Sources,
        settings: Settings = DEFAULTS,
    ):
        self.spark = spark
        self.settings = settings
        reuse_sources = isinstance(source_dir, Sources)
        self.sources = (
            source_dir if reuse_sources else Sources(spark, source_dir, settings)
        )
        store_dir = settings.store_dir or new_scratch_path(spark, "store")
        self.store = TableStore(spark, store_dir, self.sources.initial_state, _MERGES)

    @property
    def wave(self) -> int:
        """The wave number for this run."""
        return self.settings.wave

    def for_wave(self, wave: int) -> Migration:
        """Return a copy of this run for another wave."""
        return self._varied(wave=wave)

    def renamed(self, suffix: str) -> Migration:
        """Return a copy with a suffixed ``run_id``, so that completed stages run again."""
        return self._varied(run_id=f"{self.settings.run_id} {suffix}")

    def with_options(self, **overrides: bool) -> Migration:
        """Return a copy of this run with the given options overridden."""
        return self._varied(
            options=dataclasses.replace(self.settings.options, **overrides)
        )

    def _varied(self, **overrides: object) -> Migration:
        clone = copy.copy(self)
        clone.settings = dataclasses.replace(self.settings, **overrides)
        return clone

    def step(self, name: str) -> str:
        """Return the key the store uses to track a step of this wave and run."""
        return f"{name}/wave={self.wave}/run={self.settings.run_id}"

    def finished(self, name: str) -> bool:
        """Return whether a step of this wave and run has been committed."""
        return self.store.finished(self.step(name))

    def run(self) -> None:
        """Run the wave's four stages, skipping any that have already completed.

        With ``abort_on_ambiguity`` set, all stages are published atomically at the end.
        """
        self.sources.verify(*WAVE_INPUTS)
        may_abort = self.settings.options.abort_on_ambiguity
        with self.store.all_or_nothing() if may_abort else nullcontext():
            self.select()
            self.stage()
            if not self._skips("validate"):
                self.validate()
            if not self._skips("confirm"):
                self.confirm()

    def select(self) -> None:
        """Whitelist subscribers eligible for migration and add new ones to ``progress``."""
        if self._skips("select"):
            return
        wave, options = self.wave, self.settings.options
        with self.store.transaction(self.step("select")) as txn:
            old_whitelist_df = txn.read("whitelist")
            progress_df = txn.read("progress")
            selection.precompute_selection(self.sources)
            new_entries_df = selection.build_whitelist_entries(
                self.sources, wave, self.settings.run_time
            )
            exclusions_df = selection.find_exclusions(
                self.sources, progress_df, options
            )
            whitelist_df = insert(
                selection.deactivate_wave(old_whitelist_df, wave), new_entries_df
            )
            affected_df, waves_to_overwrite = whitelist_df, None
            if txn.folders("whitelist"):
                exclusions_df = materialize(exclusions_df)
                affected_waves = {wave} | selection.get_affected_waves(
                    old_whitelist_df, exclusions_df, wave
                )
                if None not in affected_waves:
                    affected_df, waves_to_overwrite = (
                        whitelist_df.filter(col(WAVE_COL).isin(affected_waves)),
                        affected_waves,
                    )
            txn.write(
                replace(
                    "whitelist",
                    selection.apply_exclusions(affected_df, exclusions_df, wave),
                    waves_to_overwrite,
                ),
                append(
                    "progress",
                    selection.build_new_progress_rows(
                        progress_df, whitelist_df, options
                    ),
                ),
            )

    def staging_plan(self, targets: Collection[str] = TARGETS) -> staging.Staging:
        """Build the plan for staging all currently eligible subscribers in the given tables."""
        options = self.settings.options
        subscribers_df = staging.get_subscribers_to_stage(
            self.store.read("whitelist"), self.wave, options
        )
        return staging.Staging.prepare(
            self.sources, subscribers_df, self.wave, options, targets
        )

    def stage(
        self, targets: Iterable[str] = TARGETS, plan: staging.Staging | None = None
    ) -> None:
        """Append the selected subscribers' records to the given staging tables.

        The records come from :meth:`staging_plan` unless a ``plan`` is provided.
        """
        pending_tables = [name for name in targets if not self._skips(f"stage {name}")]
        if not pending_tables:
            return
        with self.store.transaction(
            *[self.step(f"stage {name}") for name in pending_tables]
        ) as txn:
            plan = plan or self.staging_plan(pending_tables)
            ambiguity_writes = self.ambiguity_report(plan.ambiguities(pending_tables))
            txn.write(
                *[append(name, plan.table(name), self.wave) for name in pending_tables],
                *ambiguity_writes,
            )

    def is_staged(self, table: str) -> bool:
        """Return whether any run, regardless of ``run_id``, has staged this wave in the table.

        Checking for the wave's rows is not enough, because rejected records from the previous wave
        are also restaged under this one.
        """
        return self.store.any_finished(f"stage {table}/wave={self.wave}/")

    def ensure_staged(self, targets: Iterable[str] = TARGETS) -> None:
        """Stage any of the given tables that have not been staged yet."""
        self.stage([name for name in targets if not self.is_staged(name)])

    def validate(self, pairs_df: DataFrame | None = None) -> None:
        """Fetch customer names and rebuild ``errors``, ``crosswalk`` and ``whitelist_check``.

        The crosswalk is built from the sources unless it is provided as ``pairs_df``.
        """
        self.sources.refresh("customer_names")
        wave, options = self.wave, self.settings.options
        with self.store.transaction(self.step("validate")) as txn:
            local_names_df = txn.read("customer_names", wave)
            fetched_names_df = names.find_missing_names(
                self.sources, local_names_df, wave, options
            )
            if pairs_df is None:
                pairs_df = validation.crosswalk(
                    self.sources, txn.read("whitelist"), options
                )
            _, crosswalk_df = txn.write(
                append("customer_names", fetched_names_df),
                replace("crosswalk", pairs_df),
            )

            staged_dfs = {name: txn.read(name, wave) for name in SUBSCRIBER_TARGETS}
            wave_names_df = txn.read("customer_names", wave)
            services_df = txn.read(
                "services", None if options.check_names_of_all_waves else wave
            )
            name_errors_df = validation.name_findings(
                wave_names_df, services_df, options
            )
            pending_writes = [
                replace(
                    "errors",
                    validation.error_report(staged_dfs, name_errors_df, wave, options),
                )
            ]

            whitelist_df = txn.read("whitelist", wave)
            if options.quarantine:
                (errors_df,) = txn.write(pending_writes.pop())
                updated_whitelist_df = selection.exclude_subscribers(
                    whitelist_df, errors_df, wave
                )
                (whitelist_df,) = txn.write(
                    replace("whitelist", updated_whitelist_df, wave)
                )

            count_mismatches_df = validation.miscounted(
                staged_dfs, wave_names_df, crosswalk_df, whitelist_df, options
            )
            txn.write(
                *pending_writes,
                replace(
                    "whitelist_check",
                    validation.whitelist_check(
                        whitelist_df, crosswalk_df, count_mismatches_df
                    ),
                ),
                *self.ambiguity_report(
                    [validation.find_snapshot_ambiguities(whitelist_df, crosswalk_df)]
                ),
            )

    def crosswalk(self) -> DataFrame:
        """Return the crosswalk from this run's validation, or build one from current sources."""
        if self.finished("validate"):
            return self.store.read("crosswalk")
        whitelist_df = self.store.read("whitelist")
        return materialize(
            validation.crosswalk(self.sources, whitelist_df, self.settings.options)
        )

    def confirm(self, crosswalk: DataFrame | None = None) -> None:
        """Backfill customer IDs and set progress flags for records accepted in this wave.

        Customer IDs come from :meth:`crosswalk` unless a ``crosswalk`` is provided.
        """
        self.sources.refresh("load_acks")
        accepted_df = confirmation.get_accepted_acks(self.sources, self.wave)
        self._update_progress("confirm", crosswalk, accepted_df)

    def fill_customers(self) -> None:
        """Run only the customer backfill of :meth:`confirm`, for when a stream sets the flags."""
        self._update_progress("fill customers", crosswalk=None, accepted=None)

    def _update_progress(
        self, step_name: str, crosswalk: DataFrame | None, accepted: DataFrame | None
    ) -> None:
        with self.store.transaction(self.step(step_name)) as txn:
            progress_df = txn.read("progress")
            crosswalk = self.crosswalk() if crosswalk is None else crosswalk
            ambiguity_writes = self.ambiguity_report(
                [confirmation.find_backfill_ambiguities(progress_df, crosswalk)]
            )
            if accepted is None:
                progress_df = confirmation.fill_customers(progress_df, crosswalk)
            else:
                progress_df = confirmation.confirmed_progress(
                    progress_df, crosswalk, accepted
                )
            txn.write(replace("progress", progress_df), *ambiguity_writes)

    def reset(self, tables: Collection[str]) -> None:
        """Truncate the given tables in all waves and mark the steps that wrote them incomplete."""
        with self.store.transaction(self.step("reset")) as txn:
            for name in tables:
                txn.clear(name)
            for step, output_tables in _STEP_TABLES.items():
                if not output_tables.isdisjoint(tables):
                    txn.reopen(f"{step}/")

    def ambiguity_report(
        self, ambiguity_dfs: Sequence[DataFrame]
    ) -> list[PendingWrite]:
        """Return the write that logs ambiguous matches, or raise on any if configured to abort."""
        if not ambiguity_dfs:
            return []
        report_df = union_by_name(*ambiguity_dfs)
        if self.settings.options.abort_on_ambiguity:
            summary_df = report_df.groupBy("kind").agg(
                count("*"), F.min(struct("match_key", "match_count"))
            )
            if summary_rows := sorted(summary_df.collect()):
                examples = ", ".join(
                    f"{n} like {kind} {key!r} ({match_count})"
                    for kind, n, (key, match_count) in summary_rows
                )
                raise AmbiguousMatchError(
                    f"{sum(n for _, n, _ in summary_rows)} ambiguous matches stopped wave {self.wave}:"
                    f" {examples}. The report ambiguous_matches lists them all."
                )
            return []
        audit_cols = {"run_id": lit(self.settings.run_id), WAVE_COL: lit(self.wave)}
        return [
            append("ambiguous_matches", report_df.withColumns(audit_cols), self.wave)
        ]

    def _skips(self, step_name: str) -> bool:
        is_finished = self.finished(step_name)
        log.info(
            "%s: %s",
            self.step(step_name),
            "already finished" if is_finished else "starting",
        )
        return is_finished

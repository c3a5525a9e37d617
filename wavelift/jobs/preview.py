"""Read-only access to a wave's tables, whether or not its stages have run."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavelift.jobs.migration import Migration
from wavelift.operators.changes import insert
from wavelift.operators.reshape import COPIES_COL, union_by_name
from wavelift.plans import confirmation, names, staging, validation
from wavelift.schemas import SUBSCRIBER_TARGETS, TARGETS, WAVE_COL
from wavelift.settings import Settings


class WavePreview:
    """A view of each stage's published output, or its dry-run output if it has not run yet.

    This lets the same report detect problems before a run and diagnose them afterwards. It never
    modifies the store. Callers that need only some staging tables can list them in ``targets`` to
    avoid reading the sources of the others.
    """

    def __init__(self, migration: Migration, targets: Collection[str] = TARGETS):
        self.migration, self._targets = migration, targets
        self.sources = migration.sources
        self.store = migration.store
        self.wave = migration.wave
        self.options = migration.settings.options

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        settings: Settings,
        targets: Collection[str] = TARGETS,
    ) -> WavePreview:
        """Create a preview of the run configured by ``settings``."""
        return cls(Migration(spark, source_dir, settings), targets)

    @cached_property
    def staging_plan(self) -> staging.Staging:
        """The plan that staging would execute if it ran now."""
        return self.migration.staging_plan(self._targets)

    def listed(self) -> DataFrame:
        """Return the wave's whitelist rows."""
        return self.store.read("whitelist", self.wave)

    def staged(self, table: str) -> DataFrame:
        """Return the wave's staging rows. Until written, duplicates are represented as counts."""
        if self.migration.is_staged(table):
            return self.store.read(table, self.wave)
        planned_df = self.staging_plan.counted(table)
        if not self.store.folders(table, self.wave):
            return planned_df
        combined_df = union_by_name(planned_df, self.store.read(table, self.wave))
        return (
            combined_df.fillna({COPIES_COL: 1})
            if COPIES_COL in combined_df.columns
            else combined_df
        )

    def staged_tables(self, tables: Iterable[str] = TARGETS) -> dict[str, DataFrame]:
        """Return the wave's rows for the given staging tables, keyed by table name."""
        return {table: self.staged(table) for table in tables}

    def names(self) -> DataFrame:
        """Return the wave's local customer names, including those that validation fetches."""
        local_names_df = self.store.read("customer_names", self.wave)
        if self.migration.finished("validate"):
            return local_names_df
        fetched_names_df = names.find_missing_names(
            self.sources, local_names_df, self.wave, self.options
        )
        return insert(
            local_names_df, fetched_names_df.filter(col(WAVE_COL) == self.wave)
        )

    def crosswalk(self) -> DataFrame:
        """Return the mapping from whitelisted subscribers to customers."""
        if self.migration.finished("validate"):
            return self.store.read("crosswalk")
        return validation.crosswalk(
            self.sources, self.store.read("whitelist"), self.options
        )

    def name_findings(self) -> DataFrame:
        """Return staged services whose customer is missing a required name."""
        services_df = self.staged("services")
        if self.options.check_names_of_all_waves:
            services_df = insert(self.store.read("services"), services_df)
        return validation.name_findings(self.names(), services_df, self.options)

    def errors(self) -> DataFrame:
        """Return the wave's field validation errors."""
        staged_dfs = self.staged_tables(SUBSCRIBER_TARGETS)
        return validation.error_report(
            staged_dfs, self.name_findings(), self.wave, self.options
        )

    def miscounted(self, crosswalk: DataFrame | None = None) -> DataFrame:
        """Return subscribers with row count mismatches, using the given or default crosswalk."""
        staged_dfs = self.staged_tables(SUBSCRIBER_TARGETS)
        pairs_df = self.crosswalk() if crosswalk is None else crosswalk
        return validation.miscounted(
            staged_dfs, self.names(), pairs_df, self.listed(), self.options
        )

    def failed(self) -> DataFrame:
        """Return each ``subscriber_id`` with a field error or count mismatch, not deduplicated."""
        return union_by_name(
            *[df.select("subscriber_id") for df in (self.errors(), self.miscounted())]
        )

    def confirmed_progress(self) -> DataFrame:
        """Return the progress table with the wave's accepted acknowledgements applied."""
        progress_df = self.store.read("progress")
        if self.migration.finished("confirm"):
            return progress_df
        accepted_df = confirmation.get_accepted_acks(self.sources, self.wave)
        return confirmation.confirmed_progress(
            progress_df, self.crosswalk(), accepted_df
        )

"""A Parquet table store with atomic multi-table commits.

Parquet has no transactions, and a stage updates several tables that it also reads. Every write
therefore goes to a new folder, and a small commit file then lists the folders of each table::

    commits/000000000002.json
    progress/<id>/part-*.parquet
    services/<id>/wave=5/part-*.parquet

Readers use the latest commit, so they never see partial output from an incomplete stage. The
commit also records completed steps, so that a restarted job can skip them. Files are never
overwritten, and a job deletes only versions that it wrote itself.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wavelift.operators.changes import conform_to_schema
from wavelift.operators.reshape import COPIES_COL, create_empty_df
from wavelift.schemas import STORED_SCHEMAS, WAVE_COL
from wavelift.session import COMPRESSION, run_in_parallel
from wavelift.sources.files import Folder

# Applies a change log to a table's base rows and returns the current rows.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified a table that this one was writing. Nothing is committed."""


@dataclass(frozen=True)
class PendingWrite:
    """A pending append or overwrite of a whole table or of specific ``waves``."""

    table: str
    rows: DataFrame
    replaces: bool
    waves: Collection[int] | None = None
    audit: Sequence[str] = ()


def append(table: str, rows: DataFrame, wave: int | None = None) -> PendingWrite:
    """Build a write that appends to a table. Pass ``wave`` if all rows belong to that wave."""
    return PendingWrite(table, rows, replaces=False, waves=_normalize_waves(wave))


def replace(
    table: str,
    rows: DataFrame,
    wave: int | Collection[int] | None = None,
    audit: Sequence[str] = (),
) -> PendingWrite:
    """Build a write that overwrites a table, or only the given ``wave`` partitions, with ``rows``.

    ``audit`` columns are written to the files as an audit trail but aren't in the table schema.
    """
    return PendingWrite(
        table, rows, replaces=True, waves=_normalize_waves(wave), audit=audit
    )


def get_change_log_name(table: str) -> str:
    """Return the name of the change log that streams append to instead of rewriting ``table``."""
    return f"{table}_changes"


@dataclass
class _Commit:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)


def _normalize_waves(wave: int | Collection[int] | None) -> Collection[int] | None:
    return [wave] if isinstance(wave, int) else wave


def _filter_wave_folders(
    folders: Sequence[str], waves: Collection[int] | None
) -> list[str]:
    suffixes = "" if waves is None else tuple(f"/wave={wave}" for wave in waves)
    return [folder for folder in folders if folder.endswith(suffixes)]


def _parse_version(folder: str) -> str:
    return folder.partition("/wave=")[0]


class TableStore:
    """A transactional store for the tables under one root folder.

    ``initial`` returns the seed data used until a table's first write, or None if there is none.
    ``merges`` maps a table to the function that applies its change log
    (see :func:`get_change_log_name`).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Callable[[str], DataFrame | None] = lambda table: None,
        merges: Mapping[str, Merge] | None = None,
    ):
        self.spark = spark
        self.files = Folder(spark, root)
        self.initial = initial
        self.merges = merges or {}
        self._known = _Commit()
        self._held_back: Transaction | None = None
        self._own_versions: dict[str, float | None] = {}

    def read(self, table: str, wave: int | None = None) -> DataFrame:
        """Read the current snapshot of a table or one wave. Later commits don't affect it."""
        return self.snapshot().read(table, wave)

    def folders(self, table: str, wave: int | None = None) -> list[str]:
        """List a table's data folders, optionally filtered by wave."""
        return self.snapshot().folders(table, wave)

    def finished(self, step: str, position: int = 0) -> bool:
        """Return whether a step was committed and, for a stream, has reached ``position``."""
        return self.snapshot().base.steps.get(step, -1) >= position

    def any_finished(self, prefix: str) -> bool:
        """Return whether any step whose name starts with ``prefix`` was committed."""
        return any(step.startswith(prefix) for step in self.snapshot().base.steps)

    def snapshot(self) -> Transaction:
        """Return the current snapshot of all tables."""
        outer_txn = self._held_back
        return Transaction(
            self, outer_txn.applied_to(outer_txn.base) if outer_txn else self._latest()
        )

    @contextmanager
    def transaction(self, *steps: str, position: int = 0) -> Iterator[Transaction]:
        """Commit the block's writes and mark ``steps`` as completed, unless the block raises."""
        txn = self.snapshot()
        yield txn
        txn.steps |= dict.fromkeys(steps, position)
        if self._held_back:
            self._held_back.absorb(txn)
        else:
            self._commit(txn)

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Commit nested transactions atomically on exit. Each sees the writes of earlier ones."""
        with self.transaction() as txn:
            outer_txn, self._held_back = self._held_back, txn
            try:
                yield
            finally:
                self._held_back = outer_txn

    def publish(self, *writes: PendingWrite) -> list[DataFrame]:
        """Run ``writes`` in a new transaction and return the written rows of each."""
        with self.transaction() as txn:
            return txn.write(*writes)

    def write_files(self, table: str, rows: DataFrame, wave: int | None) -> list[str]:
        """Write rows, partitioned by wave where applicable, and return the new folders."""
        folder = f"{table}/{uuid.uuid4().hex}"
        if wave is None and WAVE_COL in rows.columns:
            rows.withColumn("wave", col(WAVE_COL)).write.parquet(
                self.files.path(folder), partitionBy="wave", compression=COMPRESSION
            )
            wave_folders = [f"{folder}/{name}" for name in self.files.names(folder)]
            if not wave_folders:
                self.files.remove(folder)
            return wave_folders
        if wave is not None:
            folder += f"/wave={wave}"
        rows.write.parquet(self.files.path(folder), compression=COMPRESSION)
        return [folder]

    def sweep(self, retention: timedelta) -> None:
        """Delete superseded versions written by this instance once their retention has expired.

        ``retention`` is the grace period for readers still using a superseded version.
        """
        in_use = self._versions_in_use()
        now = time.monotonic()
        for version, unused_since in list(self._own_versions.items()):
            if version in in_use:
                self._own_versions[version] = None
            elif unused_since is None:
                self._own_versions[version] = now
            elif now - unused_since >= retention.total_seconds():
                self.files.remove(version)
                self._own_versions.pop(version, None)

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders for manual cleanup. Delete only while no job runs."""
        all_versions = {
            f"{table}/{name}"
            for table in STORED_SCHEMAS
            for name in self.files.names(table)
        }
        return sorted(map(self.files.path, all_versions - self._versions_in_use()))

    def _versions_in_use(self) -> set[str]:
        return {
            _parse_version(folder)
            for folders in self._latest().folders.values()
            for folder in folders
        }

    def _latest(self) -> _Commit:
        commit_files = self.files.names("commits") if self._known.version == 0 else []
        version = (
            int(commit_files[-1].removesuffix(".json"))
            if commit_files
            else self._known.version
        )
        while self.files.exists(_get_commit_path(version + 1)):
            version += 1
        if version != self._known.version:
            self._known = _Commit(
                **json.loads(self.files.read_text(_get_commit_path(version)))
            )
        return self._known

    def _commit(self, txn: Transaction) -> None:
        base, changed = txn.base, txn.changed
        while changed or txn.steps:
            latest = self._latest()
            conflicts = [
                t for t in changed if latest.folders.get(t) != base.folders.get(t)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"changed by another job: {', '.join(conflicts)}"
                )
            commit = txn.applied_to(latest)
            commit_json = json.dumps(asdict(commit), indent=1)
            if self.files.create_text(_get_commit_path(commit.version), commit_json):
                self._known = commit
                self._own_versions.update(
                    dict.fromkeys(map(_parse_version, txn.written))
                )
                return
            if not self.files.exists(_get_commit_path(commit.version)):
                raise OSError(
                    f"can't write {self.files.path(_get_commit_path(commit.version))}"
                )


def _get_commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


class Transaction:
    """A snapshot of the tables at one commit, plus this transaction's uncommitted writes."""

    def __init__(self, store: TableStore, base: _Commit):
        self._store = store
        self.base = base
        self.changed: dict[str, list[str]] = {}
        self.steps: dict[str, int | None] = {}
        self.written: list[str] = []

    def read(self, table: str, wave: int | None = None) -> DataFrame:
        """Read a table or one wave of it. Other waves' partitions are pruned before file listing."""
        df = self._initial(table)
        if df is None:
            df = self._scan(self.folders(table, wave), STORED_SCHEMAS[table])
        elif wave is not None:
            df = df.filter(col(WAVE_COL) == wave)
        if self.folders(get_change_log_name(table)):
            merged = self._store.merges[table](
                df, self.read(get_change_log_name(table), wave)
            )
            return conform_to_schema(merged, STORED_SCHEMAS[table])
        return df

    def folders(self, table: str, wave: int | None = None) -> list[str]:
        """List a table's data folders, oldest first, optionally filtered by wave."""
        return _filter_wave_folders(
            self.changed.get(table, self.base.folders.get(table, [])),
            _normalize_waves(wave),
        )

    def size(self, folders: Sequence[str]) -> int:
        """Return the total size of ``folders`` in bytes."""
        return sum(map(self._store.files.size, folders))

    def clear(self, table: str) -> None:
        """Truncate a table. It remains readable and keeps its schema."""
        if table not in STORED_SCHEMAS:
            raise KeyError(f"no such table: {table}")
        self.changed[table] = []
        if self.folders(get_change_log_name(table)):
            self.changed[get_change_log_name(table)] = []

    def reopen(self, prefix: str) -> None:
        """Mark all steps whose names start with ``prefix`` as incomplete."""
        self.steps |= {
            step: None for step in self.base.steps if step.startswith(prefix)
        }

    def write(self, *writes: PendingWrite) -> list[DataFrame]:
        """Run writes to different tables in parallel and return the written rows of each."""
        if tables_with_counts := [
            write.table for write in writes if COPIES_COL in write.rows.columns
        ]:
            raise ValueError(
                f"counted rows would lose their copies in {', '.join(tables_with_counts)}"
            )
        all_writes = [*filter(None, map(self._carry_over, writes)), *writes]
        write_schemas = [
            StructType(
                [
                    *STORED_SCHEMAS[write.table],
                    *[write.rows.schema[name] for name in write.audit],
                ]
            )
            for write in all_writes
        ]

        def write_files(index: int) -> list[str]:
            write = all_writes[index]
            wave = min(write.waves) if write.waves and len(write.waves) == 1 else None
            return self._store.write_files(
                write.table, conform_to_schema(write.rows, write_schemas[index]), wave
            )

        written_folders = run_in_parallel(
            self._store.spark, write_files, range(len(all_writes))
        )
        for write, folders in zip(all_writes, written_folders):
            if write.replaces and write.waves is None:
                self.clear(write.table)
            old_folders = (
                _filter_wave_folders(self.folders(write.table), write.waves)
                if write.replaces
                else []
            )
            self._swap(write.table, old_folders, folders)
        requested_indices = range(len(all_writes) - len(writes), len(all_writes))
        return [
            self._scan(written_folders[index], write_schemas[index])
            for index in requested_indices
        ]

    def rewrite(
        self,
        table: str,
        folders: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the given folders into a single write, applying ``merge_fn`` to their rows."""
        df = conform_to_schema(
            merge_fn(self._scan(folders, STORED_SCHEMAS[table])), STORED_SCHEMAS[table]
        )
        self._swap(table, folders, self._store.write_files(table, df, None))

    def absorb(self, nested_txn: Transaction) -> None:
        """Merge the changes of a nested transaction into this one."""
        self.changed |= nested_txn.changed
        self.steps |= nested_txn.steps
        self.written += nested_txn.written

    def applied_to(self, commit: _Commit) -> _Commit:
        """Build the next commit by applying this transaction's changes to ``commit``."""
        steps = {
            step: position
            for step, position in (commit.steps | self.steps).items()
            if position is not None
        }
        return _Commit(commit.version + 1, commit.folders | self.changed, steps)

    def _swap(
        self, table: str, old_folders: Sequence[str], new_folders: list[str]
    ) -> None:
        self.changed[table] = [
            name for name in self.folders(table) if name not in old_folders
        ] + new_folders
        self.written += new_folders

    def _carry_over(self, write: PendingWrite) -> PendingWrite | None:
        """Build a write that preserves the rows unaffected by ``write``, or None if not needed.

        It is needed when the seed data hasn't been stored yet or the change log has entries.
        """
        is_materialized = self._initial(write.table) is None and not self.folders(
            get_change_log_name(write.table)
        )
        if is_materialized or (write.replaces and write.waves is None):
            return None
        unaffected_rows = self.read(write.table)
        if write.replaces:
            unaffected_rows = unaffected_rows.filter(
                col(WAVE_COL).isNull() | ~col(WAVE_COL).isin(*write.waves)
            )
        return replace(write.table, unaffected_rows)

    def _initial(self, table: str) -> DataFrame | None:
        is_written = table in self.changed or table in self.base.folders
        return None if is_written else self._store.initial(table)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self._store.spark, schema)
        return self._store.spark.read.schema(schema).parquet(
            *map(self._store.files.path, folders)
        )

"""Publish directories at fixed paths for downstream consumers that don't use this library."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wavelift.sources.files import Folder

_DRAFTS = "_drafts"
_SUPERSEDED = "_superseded"
_PLAN = "plan.json"


class FolderPublisher:
    """Replaces sets of subdirectories under a root by renaming completed drafts into place.

    Previous versions are archived under ``_superseded``. Readers ignore that directory and
    ``_drafts`` because both start with an underscore. A commit interrupted between renames is
    completed by the next job that opens the root. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.files = Folder(spark, root)
        for draft_id in self.files.names(_DRAFTS):
            if self.files.exists(f"{_DRAFTS}/{draft_id}/{_PLAN}"):
                self._swap_in(draft_id)

    @contextmanager
    def replacing(self, names: Sequence[str]) -> Iterator[Folder]:
        """Yield a hidden draft directory to write ``names`` to, and publish them on success.

        Entries that the block doesn't write are archived without replacement. The last entry must
        be written: it is archived first and published last, so its presence marks a complete set.
        """
        draft_id = uuid.uuid4().hex
        draft_dir = f"{_DRAFTS}/{draft_id}"
        try:
            yield Folder(self._spark, self.files.path(draft_dir))
        except Exception:
            self.files.remove(draft_dir)
            raise
        plan = {name: self.files.exists(f"{draft_dir}/{name}") for name in names}
        self.files.create_text(f"{draft_dir}/{_PLAN}", json.dumps(plan))
        self._swap_in(draft_id)
        self.files.remove(draft_dir)

    def _swap_in(self, draft_id: str) -> None:
        """Commit a draft by applying the pending renames in its plan."""
        draft_dir = f"{_DRAFTS}/{draft_id}"
        plan = json.loads(self.files.read_text(f"{draft_dir}/{_PLAN}"))
        pending_names = [
            name for name in plan if self.files.exists(f"{draft_dir}/{name}")
        ]
        if not pending_names:
            return
        for name, has_replacement in reversed(plan.items()):
            if self.files.exists(name) and (
                name in pending_names or not has_replacement
            ):
                self.files.move(name, f"{_SUPERSEDED}/{draft_id}/{name}")
        for name in pending_names:
            self.files.move(f"{draft_dir}/{name}", name)

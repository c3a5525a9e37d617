"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename if the destination exists. Other file systems don't, so serialize renames
# across the application's threads, such as multiple streaming queries writing to one store.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, which resolves the same in any session."""
        return self._fs.makeQualified(self._hadoop_path(self.root)).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for libraries other than Spark."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.root)).toUri().toASCIIString()
        )

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        root = self._hadoop_path(self.root)
        if self._fs.exists(root):
            raise FileExistsError(self.root)
        self._fs.mkdirs(root)
        self._fs.deleteOnExit(root)

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._hadoop_path(self.path(name)))

    def names(self, name: str) -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._hadoop_path(self.path(name)))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            entry_name for entry_name in names if not entry_name.startswith(("_", "."))
        )

    def changed_at(self) -> int | None:
        """Return the root's modification time, None if it is missing, or 0 if it isn't tracked."""
        root = self._hadoop_path(self.root)
        return (
            self._fs.getFileStatus(root).getModificationTime()
            if self._fs.exists(root)
            else None
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in an entry."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.path(name))
        ).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        target_path = self._hadoop_path(self.path(new_name))
        self._fs.mkdirs(target_path.getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._hadoop_path(self.path(name)), target_path
        ):
            raise OSError(f"can't move {self.path(name)} to {self.path(new_name)}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on generated paths that the caller created."""
        self._fs.delete(self._hadoop_path(self.path(name)), True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._hadoop_path(self.path(name)))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        target_path = self._hadoop_path(self.path(name))
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            ):
                return True
        self._fs.delete(temp_path, False)
        return False

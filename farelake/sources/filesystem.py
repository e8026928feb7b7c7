"""Small-file operations on any file system that Spark can read: local, HDFS or object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        location = self._hadoop_path(self.path)
        if not self._system.exists(location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(location)
        )

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically via a temporary file. Return False if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> bool:
        """Rename an entry. Return False if the destination already exists."""
        return not self.has(new_name) and self._system.rename(
            self._entry(old_name), self._entry(new_name)
        )

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._system.mkdirs(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class FolderManager(Folder):
    """Generates unique folder names under a root and only deletes the folders it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._handed_out: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder name and record it as owned by this instance."""
        self._handed_out.add(name := f"{prefix}{uuid.uuid4().hex}")
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a folder if this instance owns it or its parent. Return whether it was deleted."""
        is_owned = not self._handed_out.isdisjoint([name, name.rpartition("/")[0]])
        return is_owned and self._system.delete(self._entry(name), True)

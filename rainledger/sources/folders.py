"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Yield entry names starting with ``prefix`` in descending order, if the folder exists.

        Names are fetched lazily because each one requires JVM calls.
        """
        file_system, pattern = (self / f"{prefix}*")._resolve()
        sorted_matches = file_system.globStatus(pattern) or ()
        return (status.getPath().getName() for status in reversed(sorted_matches))

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def create(self, name: str) -> OwnedFolder:
        """Create a subfolder, failing if it already exists."""
        child = self / name
        file_system, path = child._resolve()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        file_system.mkdirs(path)
        return OwnedFolder(self.spark, child.path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A folder created by this run. The library may only delete folders of this type."""

    def discard(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def discard_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

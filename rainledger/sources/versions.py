"""Publish outputs as versioned folders so readers never see a partial write.

A version is committed once its marker exists in ``_published``. Nothing is overwritten or
renamed, which makes this safe on object stores. Only one job at a time may publish to a folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from rainledger.sources.folders import Folder, OwnedFolder

VERSION_COLUMN = "version"
_PREFIX = f"{VERSION_COLUMN}="
# Commit markers are sharded into subfolders so a lookup does not have to list them all.
MARKERS_PER_FOLDER = 100


@dataclass(frozen=True)
class Version:
    """A committed version: its folder, kind of write and streaming batch id, if any.

    It supersedes the versions starting at ``first``, which equals ``number`` except for merges.
    """

    path: str
    number: int
    kind: str
    first: int
    batch_id: int | None


class Versions:
    """The version history of one path. It is empty if the path does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, str(path))
        self._markers = self.root / "_published"

    def newest_first(self, below: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first. ``below`` is an exclusive upper bound."""
        if below is None:
            below = (
                int(next(self._markers.names_descending(""), 0)) + MARKERS_PER_FOLDER
            )
        for number in range(below - 1, -1, -MARKERS_PER_FOLDER):
            for marker in self._markers_near(number).names_descending(_PREFIX):
                if (version := self._read_marker(marker)).number < below:
                    yield version

    def latest(self, kind: str | None = None) -> str:
        """Return the path of the latest committed version, optionally filtered by ``kind``."""
        for version in self.newest_first():
            if kind in (None, version.kind):
                return version.path
        raise FileNotFoundError(f"Nothing has been published in {self.root.path}")

    def draft(self) -> OwnedFolder:
        """Create the next version folder, skipping any left uncommitted by interrupted runs."""
        latest_number = next((version.number for version in self.newest_first()), 0)
        names = (f"{_PREFIX}{number:08d}" for number in count(latest_number + 1))
        return self.root.create(
            next(name for name in names if not (self.root / name).exists())
        )

    def publish(
        self,
        draft: Folder,
        kind: str,
        batch_id: int | None = None,
        first_version: int | None = None,
    ) -> None:
        name = draft.path.rpartition("/")[2]
        number = int(name.removeprefix(_PREFIX))
        batch_suffix = "" if batch_id is None else f".{batch_id}"
        self._markers_near(number).mark(
            f"{name}.{kind}.{first_version or number}{batch_suffix}"
        )

    @contextmanager
    def publishing(self, kind: str) -> Iterator[OwnedFolder]:
        """Yield a draft folder and publish it if the context exits without an exception."""
        draft = self.draft()
        yield draft
        self.publish(draft, kind)

    def _markers_near(self, number: int) -> Folder:
        return self._markers / f"{number - number % MARKERS_PER_FOLDER:08d}"

    def _read_marker(self, marker: str) -> Version:
        name, kind, first_version, *batch_suffix = marker.split(".")
        number = int(name.removeprefix(_PREFIX))
        batch_id = int(*batch_suffix) if batch_suffix else None
        return Version(
            (self.root / name).path, number, kind, int(first_version), batch_id
        )

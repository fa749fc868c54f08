"""Crash-safe Parquet tables for restartable jobs.

Both table types write a directory with Spark, then commit it with an empty marker file whose name records the
versions (write numbers) it contains. Readers see only committed directories, and retrying a version overwrites any
partial output. Obsolete directories are reused, so the directory count does not track the number of writes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.sources import filesystem

_MARKER = "_complete-"

# A snapshot stays readable while this many newer ones are written.
RETAINED_SNAPSHOTS = 3

# Number of batch directories that are compacted into one directory at the next level.
MERGED_FOLDERS = 8


@dataclass(frozen=True, order=True)
class _Folder:
    """A committed directory containing versions ``first`` through ``last``."""

    last: int
    first: int
    name: str

    def covers(self, other: "_Folder") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class _NumberedFolders:
    spark: SparkSession
    path: str
    schema: StructType | str

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order, optionally only those below ``before``."""
        return sorted(
            {
                number
                for folder in self._folders(before)
                for number in range(folder.first, folder.last + 1)
            }
        )

    def next_number(self) -> int:
        """Return the version number following the latest commit."""
        return max((folder.last for folder in self._folders()), default=-1) + 1

    def _folders(self, before: int | None = None) -> list[_Folder]:
        folders = []
        for marker in filesystem.find(self.spark, self.path, f"*/{_MARKER}*"):
            version_range = marker.name.removeprefix(_MARKER).split("-")
            folders.append(
                _Folder(
                    int(version_range[-1]),
                    int(version_range[0]),
                    marker.path.split("/")[-2],
                )
            )
        return sorted(
            folder for folder in folders if before is None or folder.last < before
        )

    def _store(self, rows: DataFrame, folder: _Folder) -> DataFrame:
        path = filesystem.join(self.path, folder.name)
        rows.write.mode("overwrite").parquet(path)
        version_range = "-".join(map(str, sorted({folder.first, folder.last})))
        filesystem.touch(self.spark, filesystem.join(path, f"{_MARKER}{version_range}"))
        return self._scan([folder])

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (
            filesystem.escape_glob(filesystem.join(self.path, folder.name))
            for folder in folders
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


class SnapshotTable(_NumberedFolders):
    """A table replaced atomically on each write. An interruption leaves either the old or the new snapshot."""

    def write(self, rows: DataFrame, number: int) -> DataFrame:
        """Write ``rows`` as snapshot version ``number`` and read the result back."""
        return self._store(
            rows, _Folder(number, number, f"slot-{number % (RETAINED_SNAPSHOTS + 1)}")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally below version ``before``; empty if there is none."""
        return self._scan(self._folders(before)[-1:])


@dataclass(frozen=True)
class BatchTable(_NumberedFolders):
    """An append-only table of numbered batches, where retrying the latest batch is idempotent.

    Older batches are compacted in levels, so a million batches are read from at most about fifty directories, and
    each row is rewritten once per level. ``compact`` lays out the merged rows, by default into evenly sized files.
    """

    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance")

    def write(self, rows: DataFrame, number: int) -> DataFrame:
        """Write ``rows`` as batch ``number`` and read the result back."""
        level = 0
        while (
            len(to_compact := self._of_level(self._live(before=number), level))
            >= MERGED_FOLDERS
        ):
            level += 1
            self._store(
                self.compact(self._scan(to_compact)),
                _Folder(
                    to_compact[-1].last, to_compact[0].first, self._free_name(level)
                ),
            )
        previous_attempt = [
            folder for folder in self._live() if folder.first == number == folder.last
        ]
        return self._store(
            rows, (previous_attempt or [_Folder(number, number, self._free_name(0))])[0]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches. Pass the latest batch's number as ``before`` to exclude it."""
        return self._scan(self._live(before))

    def _live(self, before: int | None = None) -> list[_Folder]:
        folders = self._folders(before)
        return [
            folder
            for folder in folders
            if not any(other.covers(folder) for other in folders)
        ]

    @staticmethod
    def _of_level(folders: Sequence[_Folder], level: int) -> list[_Folder]:
        return [
            folder for folder in folders if folder.name.startswith(f"level-{level}-")
        ]

    def _free_name(self, level: int) -> str:
        """Pick an unused directory at ``level``, or else the oldest, so recently compacted ones stay readable."""
        last_batch_by_name = {folder.name: folder.last for folder in self._folders()}
        return min(
            (f"level-{level}-{slot}" for slot in range(2 * MERGED_FOLDERS)),
            key=lambda name: last_batch_by_name.get(name, -1),
        )

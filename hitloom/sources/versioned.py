"""Merge-on-read upserts on plain Parquet.

A table is a sequence of versioned folders: full snapshots, with deltas of changed rows in between. A
folder is visible only once Spark has committed it, so a writer can stop at any point, and rewriting a version
replaces it. Upsert cost scales with the rows written; readers take the latest row per key. A single
writer is assumed. Folders older than the last two snapshots are never read again; a writer deletes
those it wrote itself and leaves those from earlier runs in place.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from hitloom.sources import files

_DESCRIPTION = "_table.json"
_FOLDER = re.compile(r"(\d+)-(changes|full)")
_MIN_CHANGES_TO_COMPACT = 16
_MIN_SHARE_TO_COMPACT = 0.25


class VersionedTable:
    """A Parquet table with ``keys`` as its primary key. Without keys it is an append-only log.

    Each file is sorted by ``order`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order)
        self._schemas: dict[str, StructType] = {}
        self._written: set[tuple[int, str]] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Open the table at ``path``, or return None if it is not a versioned table."""
        metadata = files.read_json(spark, files.join(path, _DESCRIPTION))
        return cls(spark, path, metadata["keys"]) if metadata else None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((version + 1 for version, _ in self._live_folders()), default=0)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Write ``rows`` as a full snapshot and read them back."""
        snapshot = self._write(rows, version, "full")
        self._expire_own_folders()
        return snapshot

    def upsert(
        self, rows: DataFrame, version: int, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and read them back. Rows matching ``delete_if`` are deleted from the table."""
        self._compact_if_due(version)
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes = rows.withColumns(
            {"_version": lit(version).cast("long"), "_deleted": is_deleted}
        )
        return self._write(changes, version, "changes").drop("_version", "_deleted")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state prior to version ``before``. Return None if no version qualifies."""
        folders = self._live_folders(before)
        snapshot, changes = self._scan(folders, "full"), self._scan(folders, "changes")
        if changes is None:
            return snapshot
        if self.keys and snapshot is not None:
            join_condition = [
                snapshot[key].eqNullSafe(changes[key]) for key in self.keys
            ]
            snapshot = snapshot.join(changes, join_condition, "left_anti")
        if self.keys and sum(kind == "changes" for _, kind in folders) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            changes = changes.withColumn("_age", version_rank).filter("_age = 1")
        changes = changes.filter(~col("_deleted")).drop("_version", "_deleted", "_age")
        return changes if snapshot is None else snapshot.unionByName(changes)

    def compact(self, before: int | None = None) -> None:
        """Merge the deltas into a new snapshot so that reads need no join."""
        folders = self._live_folders(before)
        if folders and folders[0][1] == "changes":
            self.replace(self.read(before), folders[0][0])

    def _folder(self, version: int, kind: str) -> str:
        return files.join(self.path, f"{version:010d}-{kind}")

    def _live_folders(self, before: int | None = None) -> list[tuple[int, str]]:
        """List committed folders from the newest back to the latest snapshot."""
        live_folders = []
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _FOLDER.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if files.is_complete(self.spark, files.join(self.path, name)):
                live_folders.append((int(match[1]), match[2]))
                if match[2] == "full":
                    break
        return live_folders

    def _scan(self, folders: list[tuple[int, str]], kind: str) -> DataFrame | None:
        paths = [self._folder(*folder) for folder in folders if folder[1] == kind]
        reader = (
            self.spark.read.schema(self._schemas[kind])
            if kind in self._schemas
            else self.spark.read
        )
        return reader.parquet(*paths) if paths else None

    def _write(self, rows: DataFrame, version: int, kind: str) -> DataFrame:
        if not self._schemas and self.open(self.spark, self.path) is None:
            files.write_json(
                self.spark, files.join(self.path, _DESCRIPTION), {"keys": self.keys}
            )
        sorted_rows = rows.sortWithinPartitions(*self.order) if self.order else rows
        sorted_rows.write.mode("overwrite").parquet(self._folder(version, kind))
        self._schemas[kind] = rows.schema
        self._written.add((version, kind))
        return self._scan([(version, kind)], kind)

    def _expire_own_folders(self) -> None:
        """Delete this writer's expired folders, keeping the previous snapshot for active readers and batch retries."""
        snapshots = sorted(folder for folder in self._written if folder[1] == "full")
        expired = {
            folder
            for folder in self._written
            if len(snapshots) > 1 and folder < snapshots[-2]
        }
        for folder in expired:
            fs, hadoop_path = files.get_fs_and_path(self.spark, self._folder(*folder))
            fs.delete(hadoop_path, True)
        self._written -= expired

    def _compact_if_due(self, version: int) -> None:
        """Compact once the deltas are numerous and large relative to the snapshot, to bound write amplification."""
        folders = self._live_folders(before=version)
        if len(folders) < _MIN_CHANGES_TO_COMPACT:
            return
        bytes_by_kind = {"full": 0, "changes": 0}
        for folder_version, kind in folders:
            bytes_by_kind[kind] += files.size_in_bytes(
                self.spark, self._folder(folder_version, kind)
            )
        if bytes_by_kind["changes"] >= _MIN_SHARE_TO_COMPACT * bytes_by_kind["full"]:
            self.compact(before=version)

"""Marker files that let any process distinguish an in-progress write from an aborted one.

Before writing to a store, a job creates the empty marker ``<root>/writes/<version>-<unique name>``,
named after the version it reads, and removes it when it finishes. Its data directories include the
same name, so an uncommitted directory without a marker always belongs to an aborted write.

A killed process leaves its marker behind. Such a write is *aborted* by recording it in the
metadata of a committed version, and the store never commits a write recorded there. Aborting a job
that was merely slow therefore makes it fail, but cannot corrupt a table.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession

from chartsweep.sources import files

WRITES_ABORTED = "writes given up"

_FOLDER_PREFIX = "files-"


class Write:
    """An in-progress write by a job that reads ``version`` or later of the store at ``root``."""

    def __init__(self, spark: SparkSession, root: str, version: int):
        self._spark, self._root = spark, root
        self._notice = files.ManagedFolder(spark, f"{root}/writes", str(version))
        self.name = self._notice.path.rpartition("/")[2]
        self.ended = False
        files.write_text(spark, self._notice.path, "")

    def new_folder(self, table: str) -> files.ManagedFolder:
        """Return a new data directory for ``table``, named after this write."""
        table_dir = f"{self._root}/tables/{table}"
        return files.ManagedFolder(self._spark, table_dir, _FOLDER_PREFIX + self.name)

    def end(self) -> None:
        """Remove the marker. Nothing more can be committed under this write."""
        self.ended = True
        self._notice.remove()


def get_pending_writes(spark: SparkSession, root: str) -> dict[str, int]:
    """Map the name of each pending write to the oldest version it may read."""
    return {
        name: int(name.partition("-")[0])
        for name in _list_entries(spark, f"{root}/writes")
    }


def group_folders_by_write(
    spark: SparkSession, root: str, *tables: str
) -> dict[str, list[str]]:
    """Group the data directories of ``tables`` (default: all) by the write that created them."""
    folders_by_write = defaultdict(list)
    for table in tables or _list_entries(spark, f"{root}/tables"):
        for name in _list_entries(spark, f"{root}/tables/{table}"):
            write_name = name.removeprefix(_FOLDER_PREFIX).rpartition("-")[0]
            folders_by_write[write_name].append(f"{root}/tables/{table}/{name}")
    return folders_by_write


def find_stale_writes(spark: SparkSession, root: str, cutoff: float) -> set[str]:
    """Return the pending writes that have not modified any file after Unix time ``cutoff``."""
    folders_by_write = group_folders_by_write(spark, root)

    def is_active(write_name: str) -> bool:
        paths = f"{root}/writes/{write_name}", *folders_by_write[write_name]
        return any(
            mtime > cutoff for path in paths for _, mtime in files.walk(spark, path)
        )

    return {name for name in get_pending_writes(spark, root) if not is_active(name)}


def _list_entries(spark: SparkSession, folder: str) -> list[str]:
    return files.list_entry_names(spark, folder) if files.exists(spark, folder) else []

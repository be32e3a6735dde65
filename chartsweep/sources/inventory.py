"""Inventory of the physical files in a store, including those the current version does not use.

A purge is only final once the files that still contain its rows are deleted. These read-only
functions inspect storage directly to identify those files and to verify that none remain.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from chartsweep.sources import files, writes
from chartsweep.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class UnusedFiles:
    """Data files that exist in storage but are not referenced by the current version.

    ``superseded`` files belong to earlier versions, and ``aborted`` files were left by writes that
    can never be published; no job needs either. ``under_way`` files are being written, or may
    still be read by an in-progress write. ``outside`` files are also superseded, but belong to the
    source database that the store was initialized from.
    """

    superseded: list[str]
    aborted: list[str]
    under_way: list[str]
    outside: list[str]


def find_unused_files(
    store: TableStore, min_retained_version: int | None = None
) -> UnusedFiles:
    """List the store's folders once and classify the files that the current version does not use.

    Versions from ``min_retained_version`` onward are treated as if a running job were reading them.
    """
    spark = store.spark
    root = store.root
    initial = store.snapshot()
    # Order matters: a write that is no longer pending has published everything it ever will.
    folders_by_write = writes.group_folders_by_write(spark, root)
    pending_writes = writes.get_pending_writes(spark, root)
    current = store.snapshot()
    active_writes = pending_writes.keys() - set(
        current.notes.get(writes.WRITES_ABORTED, ())
    )
    versions = (
        initial.version,
        min_retained_version,
        *map(pending_writes.get, active_writes),
    )
    oldest = store.snapshot(min(version for version in versions if version is not None))
    version_by_part = _get_first_version_by_part(store, current)
    current_files = _VersionFiles(current)
    oldest_files = _VersionFiles(oldest)
    active_prefixes = tuple(
        f"{folder}/" for write in active_writes for folder in folders_by_write[write]
    )
    store_files = _list_data_files(
        spark, chain.from_iterable(folders_by_write.values())
    )
    external_files = files.list_data_files(
        spark, (path for path in version_by_part if not path.startswith(f"{root}/"))
    )

    def classify_file(path: str) -> str:
        version = version_by_part.get(path, version_by_part.get(files.parent(path)))
        if version is None:
            return "under_way" if path.startswith(active_prefixes) else "aborted"
        return (
            "under_way"
            if version > oldest.version or path in oldest_files
            else "superseded"
        )

    unused = UnusedFiles(
        [],
        [],
        [],
        [path for path in external_files if classify_file(path) == "superseded"],
    )
    for path in store_files:
        if path not in current_files:
            getattr(unused, classify_file(path)).append(path)
    return unused


def rows_on_storage(store: TableStore, table: str) -> DataFrame:
    """Read ``table`` from all of its readable files under the store's root, current or not."""
    spark = store.spark
    folders_by_write = writes.group_folders_by_write(store.spark, store.root, table)
    paths = map(
        files.literal,
        _list_data_files(spark, chain.from_iterable(folders_by_write.values())),
    )
    reader = spark.read.schema(store.snapshot().schema(table)).option(
        "ignoreCorruptFiles", True
    )
    return reader.parquet(*paths)


class _VersionFiles:
    """Checks whether a file belongs to a version using its metadata, without listing storage."""

    def __init__(self, snapshot: Snapshot):
        parts = (part for table in snapshot for part in snapshot.parts(table))
        self._lost = {part.path: frozenset(part.removed) for part in parts}

    def __contains__(self, path: str) -> bool:
        folder, _, name = path.rpartition("/")
        return path in self._lost or name not in self._lost.get(folder, {name})


def _get_first_version_by_part(store: TableStore, current: Snapshot) -> dict[str, int]:
    """Map the path of every part ever published to the version that added it."""
    manifest_glob = f"{files.literal(store.root)}/versions/[0-9]*/manifest.json"
    manifests_df = store.spark.read.json(
        manifest_glob, "version long, added array<string>"
    )
    published_df = manifests_df.filter(manifests_df.version <= current.version)
    return dict(published_df.selectExpr("explode(added)", "version").collect())


def _list_data_files(spark: SparkSession, folders: Iterable[str]) -> list[str]:
    """List data files, including uncommitted output in ``_temporary`` that Spark does not list."""
    folders = list(folders)
    temp_dirs = [f"{folder}/_temporary" for folder in folders]
    temp_listings = (
        files.walk(spark, temp_dir)
        for temp_dir in temp_dirs
        if files.exists(spark, temp_dir)
    )
    uncommitted = (
        path
        for path, _ in chain.from_iterable(temp_listings)
        if path.endswith(".parquet")
    )
    return sorted({*files.list_data_files(spark, folders), *uncommitted})

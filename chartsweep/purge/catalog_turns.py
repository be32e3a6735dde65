"""A file-based lock that lets only one process at a time modify a catalog database.

Two concurrent purges would each swap in data that still contains the rows the other deleted. So a
purge first claims the next lock number under ``<database>/_purge_turns``, and writes a release
marker there when it ends. A killed process never releases its lock, which must be *taken over*. If
that process was only slow, it detects the newer lock before its next catalog change and fails.

The lock also records every staging folder before it is written to. Once the lock is released or
taken over, folders that were never swapped in are known to be abandoned. The lock directory is
append-only.
"""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from chartsweep.sources import files
from chartsweep.sources.catalog import CatalogDatabase
from chartsweep.sources.catalog_rewrites import StagedReplacement
from chartsweep.sources.store import PublishConflict

_HOLDER = "holder"
_ENDED = "ended"
_STAGED = "staged"
_USED = "used"


class DatabaseLockedError(PublishConflict):
    """Another purge holds the lock, or held it when its process was killed."""


class DatabaseLock:
    """An exclusive purge lock on ``database``, held from construction until ``with`` exits."""

    def __init__(self, database: CatalogDatabase, take_over: bool = False):
        self._database = database
        self._spark = database.spark
        root = _root(database)
        lock_number = _next_lock_number(database)
        self._folder = f"{root}/{lock_number}"
        self._next = f"{root}/{lock_number + 1}"
        if (
            lock_number
            and not take_over
            and not _is_lock_released(database, lock_number - 1)
        ):
            raise self._busy(f"{root}/{lock_number - 1}")
        claim_id = uuid4().hex
        app_id = self._spark.sparkContext.applicationId
        holder = f"{app_id} since {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC (claim {claim_id})"
        files.write_text(self._spark, f"{root}/_draft-{claim_id}/{_HOLDER}", holder)
        # Renaming onto an existing folder nests the draft inside it, so the holder file of the
        # process that won the race is preserved.
        files.move(self._spark, f"{root}/_draft-{claim_id}", self._folder)
        if files.read_text(self._spark, f"{self._folder}/{_HOLDER}") != holder:
            raise self._busy(self._folder)

    def __enter__(self) -> DatabaseLock:
        return self

    def __exit__(self, *exc_info: object) -> None:
        files.write_text(self._spark, f"{self._folder}/{_ENDED}", "")

    def require_held(self) -> None:
        """Raise ``PublishConflict`` if the lock has been taken over."""
        if files.exists(self._spark, self._next):
            raise PublishConflict(f"Another purge has taken over {self._database.name}")

    def new_folder(self, table: str) -> str:
        """Record and return a new staging folder for ``table`` under the database location."""
        folder = files.ManagedFolder(self._spark, self._database.location, table).path
        self._note(_STAGED, folder)
        return folder

    def switch(self, replacement: StagedReplacement) -> None:
        """Point the catalog at the new files, one partition at a time, while the lock is held."""
        replacement.switch(self.require_held)
        self._note(_USED, replacement.folder)

    def _note(self, state: str, folder: str) -> None:
        files.write_text(
            self._spark, f"{self._folder}/{state}/{folder.rpartition('/')[2]}", ""
        )

    def _busy(self, lock_folder: str) -> DatabaseLockedError:
        holder = files.read_text(self._spark, f"{lock_folder}/{_HOLDER}")
        return DatabaseLockedError(
            f"{self._database.name} is being purged by {holder}; take over if that process is gone"
        )


def find_abandoned_files(spark: SparkSession, name: str) -> list[str]:
    """List the files staged by interrupted purges of the database ``name`` that no table uses.

    Later purges do not scan these files, so rows purged later remain in them until the caller
    deletes them. Files of a purge that may still be running are excluded.
    """
    database = CatalogDatabase(spark, name)
    inactive_count = _next_lock_number(database)
    if inactive_count and not _is_lock_released(database, inactive_count - 1):
        inactive_count -= 1

    def list_folders(state: str) -> set[str]:
        folders = (
            f"{_root(database)}/{lock_number}/{state}"
            for lock_number in range(inactive_count)
        )
        return {
            f"{database.location}/{entry}"
            for folder in folders
            for entry in _names(spark, folder)
        }

    return database.unused_among(
        files.list_data_files(spark, list_folders(_STAGED) - list_folders(_USED))
    )


def _root(database: CatalogDatabase) -> str:
    return f"{database.location}/_purge_turns"


def _next_lock_number(database: CatalogDatabase) -> int:
    lock_numbers = map(
        int, filter(str.isdigit, _names(database.spark, _root(database)))
    )
    return max(lock_numbers, default=-1) + 1


def _is_lock_released(database: CatalogDatabase, lock_number: int) -> bool:
    return files.exists(database.spark, f"{_root(database)}/{lock_number}/{_ENDED}")


def _names(spark: SparkSession, folder: str) -> list[str]:
    return files.list_entry_names(spark, folder) if files.exists(spark, folder) else []

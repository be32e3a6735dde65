"""Recovery state of a catalog purge, stored with its database so that any process can resume it.

Each purge has an append-only folder under ``<database>/_purges``. Its manifest, ``order.json``, is
written just before the first change that is visible to readers. From then on the purge is pending
until its last step completes. A purge that fails earlier leaves nothing to resume.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartsweep.plans.cascade import Cascade
from chartsweep.purge.options import PurgeOptions
from chartsweep.sources import files
from chartsweep.sources.catalog import CatalogDatabase

MARKED = "marked"
STAMPED = "stamped"
FINISHED = "finished"

_RECORDS = "_purges"
_ORDER = "order"
_SUPERSEDED = "superseded"


@dataclass(frozen=True)
class PurgeRecord:
    """The state ``folder`` of one purge and its manifest: rules, options and archive timestamp."""

    spark: SparkSession
    folder: str
    cascade: Cascade
    options: PurgeOptions
    now: datetime
    mark: bool

    @classmethod
    def new(
        cls,
        database: CatalogDatabase,
        cascade: Cascade,
        options: PurgeOptions,
        now: datetime,
        mark: bool,
    ) -> PurgeRecord:
        """Create the record for a new purge without writing anything."""
        started_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        folder = files.ManagedFolder(
            database.spark, f"{database.location}/{_RECORDS}", started_at
        )
        return cls(database.spark, folder.path, cascade, options, now, mark)

    @classmethod
    def pending(cls, database: CatalogDatabase) -> Iterator[PurgeRecord]:
        """Yield the records of committed but unfinished purges, oldest first."""
        spark = database.spark
        for folder in _list_entries(spark, f"{database.location}/{_RECORDS}"):
            names = files.list_entry_names(spark, folder)
            if f"{_ORDER}.json" in names and f"{FINISHED}.json" not in names:
                manifest = json.loads(files.read_text(spark, f"{folder}/{_ORDER}.json"))
                cascade = Cascade.from_json(manifest["cascade"])
                options = manifest["options"]
                now = datetime.fromisoformat(manifest["now"])
                yield cls(
                    spark,
                    folder,
                    cascade,
                    PurgeOptions(**options),
                    now,
                    manifest["mark"],
                )

    def keep_work_list(self, keys: DataFrame) -> None:
        """Persist the root keys, unless the purge is already committed."""
        if not self.has_passed(_ORDER):
            keys.write.parquet(f"{self.folder}/keys", mode="errorifexists")

    def commit(self) -> None:
        """Write the manifest, making the purge pending. The root keys must be persisted first."""
        if not self.has_passed(_ORDER):
            manifest = {
                "cascade": self.cascade.to_json(),
                "options": asdict(self.options),
            }
            self._write(
                _ORDER, {**manifest, "now": self.now.isoformat(), "mark": self.mark}
            )

    def work_list(self) -> DataFrame:
        """Read the committed root keys."""
        return self.spark.read.parquet(files.literal(f"{self.folder}/keys"))

    def has_passed(self, step: str) -> bool:
        """Return whether any attempt has recorded ``step`` as complete."""
        return files.exists(self.spark, f"{self.folder}/{step}.json")

    def note_passed(self, step: str) -> None:
        """Record ``step`` as complete so that later attempts skip it."""
        if not self.has_passed(step):
            self._write(step, datetime.now(UTC).isoformat())

    def keep_verdicts(self, table: str, key_sets: Iterable[DataFrame]) -> None:
        """Persist delete key sets that could not be recomputed from a partially swapped ``table``."""
        for keys in key_sets:
            keys.write.parquet(f"{self._verdicts_folder(table)}/{uuid4().hex}")

    def verdicts(self, table: str) -> list[DataFrame]:
        """Read the delete key sets that earlier attempts finished writing for ``table``."""
        folders = _list_entries(self.spark, self._verdicts_folder(table))
        complete = (
            path for path in folders if files.exists(self.spark, f"{path}/_SUCCESS")
        )
        return [self.spark.read.parquet(files.literal(path)) for path in complete]

    def note_superseded(self, paths: Iterable[str]) -> None:
        """Record the files about to be replaced, since nothing references them after the swap."""
        self._write(f"{_SUPERSEDED}/{uuid4().hex}", list(paths))

    def _verdicts_folder(self, table: str) -> str:
        return f"{self.folder}/verdicts/{self.cascade.tables.index(table)}"

    def _write(self, name: str, content: Any) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial file."""
        temp_path = f"{self.folder}/{name}.{uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(content))
        if not files.move(self.spark, temp_path, f"{self.folder}/{name}.json"):
            raise OSError(f"Cannot store {name} in {self.folder}")


def superseded_files(
    spark: SparkSession, name: str, outside: bool = False
) -> list[str]:
    """List the files that purges have replaced in the database ``name`` and that still exist.

    They contain purged rows until the caller deletes them. Interrupted attempts are included, and
    files in use by any table of the database are excluded. By default only files under the database
    location are listed; ``outside`` lists those of external tables instead, which may be shared.
    """
    database = CatalogDatabase(spark, name)
    recorded_paths = {
        path
        for folder in _list_entries(spark, f"{database.location}/{_RECORDS}")
        for entry in _list_entries(spark, f"{folder}/{_SUPERSEDED}")
        if entry.endswith(".json")
        for path in json.loads(files.read_text(spark, entry))
        if path.startswith(f"{database.location}/") != outside
    }
    existing_paths = files.list_data_files(
        spark, set(map(files.parent, recorded_paths))
    )
    return database.unused_among(recorded_paths.intersection(existing_paths))


def _list_entries(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_entry_names(spark, folder) if files.exists(spark, folder) else []
    return [f"{folder}/{name}" for name in names]

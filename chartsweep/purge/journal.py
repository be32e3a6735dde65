"""The purge journal: one small file per event, readable by other processes while the purge runs.

    <root>/journal/<run>/<entry>.json

A *run* starts when a work list is stored and ends when its last key is purged, across any failures
and restarts. A table is done once its remaining rows are written for the last of those keys; they
become visible together with those of all other tables.
"""

from __future__ import annotations

import json
import time
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from chartsweep.sources import files
from chartsweep.sources.store import Snapshot, TableStore

STARTED = "started"
TABLE_DONE = "table_done"
FAILED = "failed"
FINISHED = "finished"

_ENTRY_SCHEMA = (
    "event string, table_name string, row_count bigint, message string, micros bigint"
)


def generate_run_name(base: Snapshot) -> str:
    """Generate a unique name for a run starting from ``base`` that sorts after earlier runs."""
    return f"{base.version:010d}-{uuid4().hex[:8]}"


class Journal:
    """Reads and writes the journal entries of one run."""

    def __init__(self, store: TableStore, run: str):
        self._spark = store.spark
        self._folder = f"{store.root}/journal/{run}"

    @classmethod
    def latest(cls, store: TableStore) -> Journal:
        """Return the journal of the store's most recent purge, whether or not it has finished."""
        if not files.exists(store.spark, f"{store.root}/journal"):
            raise FileNotFoundError(f"No purge has run in {store.root}")
        return cls(
            store, files.list_entry_names(store.spark, f"{store.root}/journal")[-1]
        )

    def record(
        self, event: str, table: str, row_count: int, message: str | None = None
    ) -> None:
        """Write an entry. Idempotent for retries with the same result; failures always append."""
        unique_id = uuid4().hex
        path = f"{self._folder}/{event}-{table}-{unique_id if event == FAILED else row_count}.json"
        if files.exists(self._spark, path):
            return
        entry = {
            "event": event,
            "table_name": table,
            "row_count": row_count,
            "message": message,
        }
        temp_path = f"{self._folder}/_draft-{unique_id}"
        files.write_text(
            self._spark,
            temp_path,
            json.dumps(entry | {"micros": time.time_ns() // 1000}),
        )
        files.move(self._spark, temp_path, path)

    def history(self) -> DataFrame:
        """Return all entries: ``recorded_at``, ``event``, ``table_name``, ``row_count``, ``message``.

        ``row_count`` counts documents, except for a completed table, where it counts the rows
        deleted from that table in this run.
        """
        entries_df = self._spark.read.json(files.literal(self._folder), _ENTRY_SCHEMA)
        return entries_df.selectExpr(
            "timestamp_micros(micros) AS recorded_at", "* EXCEPT (micros)"
        )

    def entries(self) -> DataFrame:
        """Return the latest entry per event and table.

        A table can have several if it fails again or late-arriving rows are deleted from it.
        """
        history_df = self.history()
        latest_entry = F.max(struct(*history_df.columns)).alias("latest")
        return (
            history_df.groupBy("event", "table_name")
            .agg(latest_entry)
            .select("latest.*")
        )

"""Finalize purges by listing the files that are safe to delete, given only a store's location.

The library only deletes files that it wrote in the same run. Deleting files from earlier runs is
left to the storage operator's own tooling.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import SparkSession

from chartsweep.purge.state import PurgeState
from chartsweep.sources.inventory import find_unused_files
from chartsweep.sources.store import TableStore
from chartsweep.sources.writes import WRITES_ABORTED, find_stale_writes

STALE_WRITE_TIMEOUT = timedelta(days=1)


def release_files(
    spark: SparkSession, location: str, timeout: timedelta = STALE_WRITE_TIMEOUT
) -> list[str]:
    """Return the store's files that no table, running job or unfinished purge will need again.

    Writes that have been inactive for ``timeout`` are aborted first. The result never goes stale,
    so the files can be deleted in any order, at any time and in batches, while other jobs run.
    The store does not track read-only consumers of earlier versions, so they must have finished.
    """
    store = TableStore(spark, location)
    base = store.snapshot()
    aborted_writes = set(base.notes.get(WRITES_ABORTED, ()))
    stale_writes = find_stale_writes(
        spark, store.root, time.time() - timeout.total_seconds()
    )
    if stale_writes - aborted_writes:
        base = store.publish(
            base, [], {WRITES_ABORTED: sorted(aborted_writes | stale_writes)}
        )
    state = PurgeState.of(base)
    unused_files = find_unused_files(
        store, state.judged_on if state and state.deleted else base.version
    )
    return sorted(unused_files.superseded + unused_files.aborted)

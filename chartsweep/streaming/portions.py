"""Write a stream to a store, one micro-batch at a time.

A micro-batch's changes are committed together with its batch ID. When Spark retries a batch after
a crash, the ID shows whether it was already applied, which makes the write idempotent. State is
kept in the stored tables and no watermark is used, so rows may arrive arbitrarily late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartsweep.operators.joins import (
    drop_matching,
    keep_matching,
    distinct_keys,
    make_span,
    filter_to_span,
)
from chartsweep.sources import files
from chartsweep.sources.clustering import in_ranges
from chartsweep.sources.rewrites import find_matching_files
from chartsweep.sources.scratch import pin, pin_and_measure, scratch_scope
from chartsweep.sources.store import (
    Edit,
    Premise,
    PublishConflict,
    Snapshot,
    TableStore,
)

StageMicroBatch = Callable[[DataFrame, Snapshot], Sequence[Edit | Premise]]

# Maximum attempts to stage and commit a micro-batch that conflicts with concurrent writes.
_MAX_ATTEMPTS = 5

# By default Spark skips files a week older than the newest, and moved files keep their mtime.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` or its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files.literal(folder))


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    stage_batch: StageMicroBatch,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits the edits ``stage_batch`` returns for each micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. Its checkpoint is kept in the store, so a restart resumes from there.
    """
    batch_id_key = f"stream {name}"

    def process_batch(portion: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with store.writing() as snapshot, scratch_scope(store.spark):
                    if batch_id > snapshot.notes.get(batch_id_key, -1):
                        store.publish(
                            snapshot,
                            stage_batch(portion, snapshot),
                            {batch_id_key: batch_id},
                        )
                return
            except PublishConflict:
                if not attempts_left:
                    raise

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


class MicroBatchKeys:
    """The distinct ``keys`` in one column of a micro-batch, used to pre-filter stored tables.

    An outer join from a micro-batch would shuffle the entire stored table every time, however
    small the batch. Pre-filtering avoids that shuffle and usually skips most of the table's data.
    """

    def __init__(self, portion: DataFrame, key: str):
        self.keys, bounds = pin_and_measure(
            distinct_keys(portion, key), smallest=F.min(key), largest=F.max(key)
        )
        self._key, self._span = key, make_span(**bounds)

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key occurs in the micro-batch."""
        return keep_matching(filter_to_span(table, self._key, self._span), self.keys)


def stage_upsert(
    store: TableStore,
    snapshot: Snapshot,
    table: str,
    key: Sequence[str],
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Edit:
    """Stage an upsert that merges ``source_df`` with the stored rows that have the same ``key``.

    ``merge_fn`` must accept its own output and be order-independent, so that batch boundaries do
    not affect the result. Key columns must be non-null. The table is range-partitioned by key, and
    only the files containing an affected key are rewritten.
    """
    updates_df = pin(merge_fn(source_df))
    if table not in snapshot:
        return store.stage(table, in_ranges(updates_df, key))
    keys_df = distinct_keys(updates_df, *key)
    paths = find_matching_files(snapshot[table], [keys_df])
    existing_df = snapshot.read(table, paths)
    merged_df = merge_fn(keep_matching(existing_df, keys_df).unionByName(updates_df))
    result_df = drop_matching(existing_df, keys_df).unionByName(merged_df)
    return store.stage(table, in_ranges(result_df, key, len(paths)), replacing=paths)

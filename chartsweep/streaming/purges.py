"""Streaming jobs for purges: apply requests, quarantine late child rows, detect retry loops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from chartsweep.functions.times import to_whole_seconds
from chartsweep.integrity.archive import deleted_ids
from chartsweep.operators.joins import drop_matching, join_lookup, union_all
from chartsweep.purge.failures import BATCH_KEY_COLUMNS
from chartsweep.purge.job import Purge
from chartsweep.purge.options import status_to_mode
from chartsweep.purge.queue import apply_requests
from chartsweep.session import run_concurrently
from chartsweep.sources.scratch import pin
from chartsweep.sources.store import Edit, Premise, Snapshot, TableStore
from chartsweep.sources.tables import Tables
from chartsweep.streaming.portions import MicroBatchKeys, stage_upsert, start_stream

BURSTS_TABLE = "failure_bursts"
BURST_GAP_SECONDS = 600
RETRY_LOOP_THRESHOLD = 5


def stream_purge_requests(
    requests: DataFrame, purge: Purge, every: str | None = None
) -> StreamingQuery:
    """Apply the new purge requests in each micro-batch and record rejected requests separately."""

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> list[Edit]:
        apply_requests(purge, batch_df)
        return []

    return start_stream(requests, purge.store, "purge_requests", stage_batch, every)


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds rows rejected from ``table``, with their ``route``."""
    return f"{table}_quarantine"


def find_blocked_documents(rows: DataFrame, tables: Tables) -> DataFrame:
    """Return the IDs in ``rows`` to block; ``route`` is ``purging``, ``deleted`` or ``unknown``."""
    batch_keys = MicroBatchKeys(rows, "doc_id")
    is_marked = status_to_mode(col("status")).isNotNull()
    documents_df = batch_keys.rows_of(tables["doc_master"]).select(
        "doc_id", is_marked.alias("marked")
    )
    deleted_df = batch_keys.rows_of(deleted_ids(tables["archive_log"])).withColumn(
        "deleted", lit(True)
    )
    route_sql = (
        "CASE WHEN marked THEN 'purging' WHEN deleted THEN 'deleted' ELSE 'unknown' END"
    )
    return (
        union_all([batch_keys.keys, documents_df, deleted_df])
        .groupBy("doc_id")
        .agg(F.max("marked").alias("marked"), F.max("deleted").alias("deleted"))
        .filter("marked IS NOT FALSE")
        .select("doc_id", expr(route_sql).alias("route"))
    )


def stream_late_row_filter(
    rows: DataFrame, store: TableStore, table: str, every: str | None = None
) -> StreamingQuery:
    """Append child rows to ``table``, quarantining those of purged, purging or unknown documents.

    Each micro-batch is checked against the store's current version, and rechecked if a concurrent
    purge commits first. Blocked IDs are computed first, from the ID column alone; there are few of
    them, so the wide rows are written without a shuffle.
    """

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> list[Edit | Premise]:
        blocked_df = pin(find_blocked_documents(batch_df, snapshot))
        has_id = col("doc_id").isNotNull()
        null_id_df = batch_df.filter(~has_id).withColumn("route", lit("unknown"))
        quarantined_df = join_lookup(
            batch_df, blocked_df, "doc_id", how="inner"
        ).unionByName(null_id_df)
        valid_df = drop_matching(batch_df.filter(has_id), blocked_df.select("doc_id"))
        targets = ((table, valid_df), (quarantine_table_name(table), quarantined_df))
        edits = run_concurrently(
            store.spark, [partial(store.stage, *target) for target in targets]
        )
        return [*edits, snapshot.relying_on("doc_master")]

    return start_stream(rows, store, f"{table}_arrivals", stage_batch, every)


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Sessionize each purge batch's bursts, merging those at most ``BURST_GAP_SECONDS`` apart.

    Bursts that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window then holds one row per bucket, however frequently a purge batch fails.
    """
    aggregations = (
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("attempts").alias("attempts"),
    )
    time_bucket = floor(to_whole_seconds(col("first_failed_at")) / BURST_GAP_SECONDS)
    window = Window.partitionBy(*BATCH_KEY_COLUMNS).orderBy("cell")
    previous_end = F.max("last_failed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("first_failed_at") > previous_end + expr(
        f"INTERVAL {BURST_GAP_SECONDS} SECONDS"
    )
    return (
        bursts.groupBy(*BATCH_KEY_COLUMNS, time_bucket.alias("cell"))
        .agg(*aggregations)
        .withColumn("after_gap", is_new_burst)
        .withColumn("burst", count_if("after_gap").over(window))
        .groupBy(*BATCH_KEY_COLUMNS, "burst")
        .agg(*aggregations)
        .drop("burst")
        .withColumn("looping", col("attempts") >= RETRY_LOOP_THRESHOLD)
    )


def stream_failure_bursts(
    failures: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of failure bursts per purge batch; late rows extend or merge stored bursts."""

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> list[Edit]:
        attempts_df = batch_df.selectExpr(
            *BATCH_KEY_COLUMNS,
            "action_date AS first_failed_at",
            "action_date AS last_failed_at",
        ).withColumn("attempts", lit(1))
        return [
            stage_upsert(
                store,
                snapshot,
                BURSTS_TABLE,
                BATCH_KEY_COLUMNS,
                attempts_df,
                merge_bursts,
            )
        ]

    return start_stream(failures, store, BURSTS_TABLE, stage_batch, every)

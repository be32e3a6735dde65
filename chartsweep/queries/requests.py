"""Queries over the queue of purge requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chartsweep.functions.times import format_datetime
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge import requests
from chartsweep.purge.footprint import dry_run
from chartsweep.purge.marks import stage_status_marks
from chartsweep.purge.queue import run_queue
from chartsweep.queries.common import (
    get_document_ids,
    get_resolved_requests,
    create_scratch_purge,
    create_scratch_store,
)
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import pin


def validate_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return each request's validation result and resolved settings."""
    tables = open_database(spark, location)
    resolved_df = get_resolved_requests(tables)
    return resolved_df.select(
        "request_id", "verdict", *requests.SETTING_COLUMNS, "message"
    )


def requests_per_script(spark: SparkSession, location: str) -> DataFrame:
    """Count requests per mode number (``script``), treating null as 0."""
    tables = open_database(spark, location)
    return (
        get_resolved_requests(tables)
        .groupBy("script")
        .agg(count("*").alias("requests"))
    )


def request_start_times(spark: SparkSession, location: str) -> DataFrame:
    """Return each request's timestamp formatted as in its progress messages, for log searches."""
    tables = open_database(spark, location)
    start_time = format_datetime(col("requested_at")).alias("start_time")
    return get_resolved_requests(tables).select("request_id", start_time)


def select_key_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Return each document in a requested range, with its request count and first request ID."""
    tables = open_database(spark, location)
    resolved_df = get_resolved_requests(tables)
    return requests.compute_request_coverage(resolved_df, get_document_ids(tables))


def count_request_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the document count and purge start message for each requested range."""
    tables = open_database(spark, location)
    resolved_df = get_resolved_requests(tables)
    return requests.compute_request_totals(resolved_df, get_document_ids(tables))


def batch_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return each accepted request's batches with bounds, running count and progress message."""
    tables = open_database(spark, location)
    resolved_df = get_resolved_requests(tables)
    return requests.build_request_batches(resolved_df, get_document_ids(tables))


def merge_request_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Merge the accepted requests into the fewest equivalent ranges."""
    tables = open_database(spark, location)
    return requests.merged_requests(get_resolved_requests(tables))


def purge_request_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find documents that would keep audit rows or miss a deletion date due to request order."""
    tables = open_database(spark, location)
    return requests.find_request_conflicts(
        get_resolved_requests(tables), get_document_ids(tables)
    )


def purge_dry_run(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows each accepted request would delete on its own, without modifying data."""
    tables = open_database(spark, location)
    return dry_run(get_resolved_requests(tables), tables)


def mark_status(spark: SparkSession, location: str) -> DataFrame:
    """Set each requested document's status from its first request and return ``doc_master``."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "doc_master")
    base_snapshot = store.snapshot()
    keys_df = base_snapshot["doc_master"].select("doc_id")
    work_list_df = pin(
        requests.get_first_request_per_key(get_resolved_requests(tables), keys_df)
    )
    return store.publish(
        base_snapshot,
        [stage_status_marks(store, base_snapshot, DOCUMENTS, work_list_df)],
    )["doc_master"]


def purge_request_queue(spark: SparkSession, location: str) -> DataFrame:
    """Process the whole queue and return the deleted row counts per request."""
    tables = open_database(spark, location)
    purge = create_scratch_purge(spark, tables, "audit_result", "archive_log")
    return run_queue(purge, tables["purge_requests"]).accounts

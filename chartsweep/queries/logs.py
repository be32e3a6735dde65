"""Queries that read and maintain the archive log and the failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartsweep.functions import messages
from chartsweep.functions.times import elapsed_seconds, run_timestamp_literal
from chartsweep.integrity import archive
from chartsweep.operators.updates import append_rows
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge import failures
from chartsweep.purge.marks import stage_deletion_timestamps
from chartsweep.queries.common import RUN_TIME, get_expired_ids, create_scratch_store
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import scratch_scope

LEFT_MARKED = "Left marked by an earlier purge"


def log_expired_as_archived(spark: SparkSession, location: str) -> DataFrame:
    """Return the archive log with a pending row appended for each unlogged expired document."""
    tables = open_database(spark, location)
    new_entries = get_expired_ids(tables).withColumn(
        "archived_at", run_timestamp_literal(RUN_TIME)
    )
    archive_log = tables["archive_log"]
    return append_rows(archive_log, new_entries, skip_existing_on=["doc_id"])


def stamp_deleted(spark: SparkSession, location: str) -> DataFrame:
    """Set ``deleted_date`` to the run time for expired documents and return the stored log."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "archive_log")
    base = store.snapshot()
    staged_update = stage_deletion_timestamps(
        store, base, DOCUMENTS.archive, get_expired_ids(tables), RUN_TIME
    )
    return store.publish(base, [staged_update])["archive_log"]


def archive_repair_stamps(spark: SparkSession, location: str) -> DataFrame:
    """Backfill missing deletion timestamps and return the stored log with each row's finding."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "archive_log", "doc_master")
    return archive.repair_deletion_timestamps(store, RUN_TIME)


def archive_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily backlog of archived documents and the longest wait among those purged."""
    tables = open_database(spark, location)
    return archive.compute_daily_backlog(tables["archive_log"])


def finished_waits(spark: SparkSession, location: str) -> DataFrame:
    """Return the seconds from archival to deletion for each log row with a deletion timestamp.

    A negative duration may indicate bad data.
    """
    tables = open_database(spark, location)
    deleted_entries = tables["archive_log"].filter("deleted_date IS NOT NULL")
    wait_seconds = elapsed_seconds(col("archived_at"), col("deleted_date"))
    return deleted_entries.withColumn("wait_seconds", wait_seconds)


def open_waits(spark: SparkSession, location: str) -> DataFrame:
    """Return the seconds from archival to the run time for each log row pending deletion."""
    tables = open_database(spark, location)
    pending_entries = tables["archive_log"].filter("deleted_date IS NULL")
    now = run_timestamp_literal(RUN_TIME)
    wait_seconds = elapsed_seconds(col("archived_at"), now)
    return pending_entries.select(
        "doc_id", now.alias("checked_at"), wait_seconds.alias("wait_seconds")
    )


def log_marked_as_failed(spark: SparkSession, location: str) -> DataFrame:
    """Log the batches left marked by interrupted purges and return the stored failure log."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, failures.FAILURE_LOG_TABLE)
    with scratch_scope(spark):
        batches = failures.build_retry_batches(
            tables["doc_master"], DOCUMENTS.key, DOCUMENTS.status
        )
        failures.log_failure(store, batches, RUN_TIME, RUN_TIME, LEFT_MARKED)
    return store.snapshot()[failures.FAILURE_LOG_TABLE]


def failure_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return the timestamp and formatted error message of each failed attempt."""
    tables = open_database(spark, location)
    template_args = map(col, ("min_doc_id", "max_doc_id", "info_message"))
    message = messages.format_message(messages.FAILURE_TEMPLATE, *template_args).alias(
        "message"
    )
    return tables[failures.FAILURE_LOG_TABLE].select("action_date", message)


def failed_batch_status(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per failed batch, indicating whether it still needs a retry."""
    tables = open_database(spark, location)
    failure_log = tables[failures.FAILURE_LOG_TABLE]
    documents = tables["doc_master"]
    return failures.summarize_failed_batches(
        failure_log, documents, DOCUMENTS.key, DOCUMENTS.status
    )


def failure_duration_fit(spark: SparkSession, location: str) -> DataFrame:
    """Fit a linear regression of failed attempt duration on batch size for each mode."""
    tables = open_database(spark, location)
    return failures.fit_duration_model(tables[failures.FAILURE_LOG_TABLE])

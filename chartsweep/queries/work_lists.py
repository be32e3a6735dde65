"""Queries that select, materialize and batch work lists of document IDs."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chartsweep.integrity.archive import deleted_ids, get_pending_purge_ids
from chartsweep.operators import batches, keys
from chartsweep.operators.joins import flag_matching, distinct_keys
from chartsweep.operators.ranges import collapse_runs_to_ranges
from chartsweep.purge.footprint import count_rows_per_document
from chartsweep.purge.options import DEFAULT_BATCH_SIZE
from chartsweep.queries.common import (
    get_ids_discharged_before,
    get_document_ids,
    get_expired_ids,
    create_scratch_store,
)
from chartsweep.sources import files
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import scratch_path
from chartsweep.sources.tables import only

# The large work list contains the documents discharged before this date.
LARGE_LIST_CUTOFF = date(2022, 1, 1)

ROWS_PER_BATCH = 1000
SECOND_QUARTER = (Fraction(1, 4), Fraction(1, 2))


def document_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's ID and workflow status, reading only those columns."""
    tables = open_database(spark, location)
    return tables["doc_master"].select("doc_id", "status")


def select_key_range(spark: SparkSession, location: str) -> DataFrame:
    """Return the work list for a range purge over the second quartile of document IDs."""
    tables = open_database(spark, location)
    doc_ids_df = get_document_ids(tables)
    return keys.select_key_range(
        doc_ids_df, "doc_id", *keys.compute_key_quantiles(doc_ids_df, SECOND_QUARTER)
    )


def count_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the expired documents."""
    tables = open_database(spark, location)
    return keys.count_keys(get_expired_ids(tables))


def materialize_keys(spark: SparkSession, location: str) -> DataFrame:
    """Materialize the archive log's pending IDs and read them back after deleting their log rows."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "archive_log")
    base_snapshot = store.snapshot()
    log_df = base_snapshot["archive_log"]
    path = scratch_path(spark, "work-list")
    schema = keys.materialize_keys(get_pending_purge_ids(log_df), path).schema
    store.replace(
        base_snapshot, {"archive_log": log_df.filter("deleted_date IS NOT NULL")}
    )
    return spark.read.schema(schema).parquet(files.literal(path))


def drain_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the expired documents not yet recorded as deleted in the archive log."""
    tables = open_database(spark, location)
    deleted_df = deleted_ids(tables["archive_log"])
    return keys.drain_keys(get_expired_ids(tables), deleted_df)


def next_batch(spark: SparkSession, location: str) -> DataFrame:
    """Return the next batch of pending expired documents, with the total pending count."""
    pending_df = drain_keys(spark, location)
    pending_count = keys.count_keys(pending_df).scalar()
    return keys.next_batch(pending_df, DEFAULT_BATCH_SIZE).withColumn(
        "pending", pending_count
    )


def assign_batches(spark: SparkSession, location: str) -> DataFrame:
    """Assign a batch number to each document in the large work list."""
    tables = open_database(spark, location)
    work_list_df = get_ids_discharged_before(tables["doc_master"], LARGE_LIST_CUTOFF)
    return batches.assign_batches(work_list_df, DEFAULT_BATCH_SIZE)


def batch_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Return the size and ID range of each batch in the large work list."""
    return batches.compute_batch_bounds(assign_batches(spark, location), "doc_id")


def balanced_batches(spark: SparkSession, location: str) -> DataFrame:
    """Split the large work list into ID ranges with roughly equal row counts."""
    tables = open_database(spark, location)
    work_list_df = get_ids_discharged_before(tables["doc_master"], LARGE_LIST_CUTOFF)
    count_columns = {"doc_icd": "icd_rows", "doc_cpt": "cpt_rows"}
    row_counts_df = count_rows_per_document(
        {"doc_master": work_list_df, **only(tables, count_columns)}, count_columns
    )
    weighted_df = row_counts_df.select(
        "doc_id", expr("documents + icd_rows + cpt_rows AS row_count")
    )
    return batches.build_balanced_batches(
        weighted_df, "doc_id", "row_count", ROWS_PER_BATCH
    )


def keys_to_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Return the fewest ID ranges that cover exactly the documents pending in the archive log."""
    tables = open_database(spark, location)
    pending_df = distinct_keys(get_pending_purge_ids(tables["archive_log"]), "doc_id")
    flagged_df = flag_matching(get_document_ids(tables), pending_df, "waits")
    ranges_df = collapse_runs_to_ranges(flagged_df, "doc_id", "waits")
    return ranges_df.toDF("min_doc_id", "max_doc_id", "documents")

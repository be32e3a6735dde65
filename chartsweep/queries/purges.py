"""End-to-end purges that read the stored tables and write the retained rows.

Unless noted otherwise, each query returns one row per table as stored after the purge, with the
deleted row count, the remaining row count and the sum of the remaining IDs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, trim

from chartsweep.functions.text import ascii_upper
from chartsweep.integrity.archive import get_pending_purge_ids
from chartsweep.operators.keys import compute_key_quantiles
from chartsweep.plans.declared import load_cascade
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge.footprint import count_rows_per_document
from chartsweep.purge.job import Purge
from chartsweep.purge.options import ARCHIVE, NORMAL, PurgeOptions
from chartsweep.purge.requests import get_first_request_per_key
from chartsweep.purge.retention import DOCUMENTS_BY_MONTH
from chartsweep.purge.summary import summarize_changes, compute_table_totals
from chartsweep.queries.common import (
    CORE_TABLES,
    get_document_ids,
    get_expired_ids,
    get_resolved_requests,
    create_scratch_purge,
    create_scratch_store,
)
from chartsweep.queries.work_lists import SECOND_QUARTER
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import pin, scratch_path
from chartsweep.sources.store import TableStore
from chartsweep.sources.tables import write_tables

RETENTION_CUTOFF = datetime(2020, 2, 15)
EXTRACTED_CASE_SET = "urgent-2021"

_CORE = DOCUMENTS.restricted_to(CORE_TABLES)


def purge_range(spark: SparkSession, location: str) -> DataFrame:
    """Purge the second quartile of the document IDs as a range."""
    tables = open_database(spark, location)
    min_id, max_id = compute_key_quantiles(get_document_ids(tables), SECOND_QUARTER)
    return create_scratch_purge(spark, tables).purge_range(min_id, max_id).summary()


def purge_one(spark: SparkSession, location: str) -> DataFrame:
    """Purge the single document with the most diagnoses."""
    tables = open_database(spark, location)
    diagnosis_counts = count_rows_per_document(tables, {"doc_icd": "icd_rows"})
    top_document = diagnosis_counts.orderBy(desc("icd_rows"), "doc_id").first()
    purge = create_scratch_purge(spark, tables)
    result = (
        purge.purge_one(top_document["doc_id"])
        if top_document
        else purge.purge_range(None, None)
    )
    return result.summary()


def purge_keys(spark: SparkSession, location: str) -> DataFrame:
    """Purge the document IDs that the archive log lists as pending deletion."""
    tables = open_database(spark, location)
    pending_ids = get_pending_purge_ids(tables["archive_log"])
    return create_scratch_purge(spark, tables).purge_keys(pending_ids).summary()


def purge_with_audit(spark: SparkSession, location: str) -> DataFrame:
    """Purge documents and their audit results for normal requests with audit deletion enabled."""
    tables = open_database(spark, location)
    resolved_requests = get_resolved_requests(tables)
    audit_requests = resolved_requests.filter(
        (col("mode") == NORMAL.name) & col("with_audit")
    )
    keys = get_first_request_per_key(audit_requests, get_document_ids(tables)).select(
        "doc_id"
    )
    purge = create_scratch_purge(spark, tables, "audit_result", "audit_batch")
    return purge.run(keys, PurgeOptions(delete_audit=True)).summary()


def purge_archive(spark: SparkSession, location: str) -> DataFrame:
    """Purge documents covered by archive requests and set ``deleted_date`` in the archive log."""
    tables = open_database(spark, location)
    archive_requests = get_resolved_requests(tables).filter(col("mode") == ARCHIVE.name)
    keys = get_first_request_per_key(archive_requests, get_document_ids(tables)).select(
        "doc_id"
    )
    purge = create_scratch_purge(spark, tables, "archive_log")
    return purge.run(keys, PurgeOptions(mode=ARCHIVE.name)).summary()


def purge_declared_rules(spark: SparkSession, location: str) -> DataFrame:
    """Purge the expired documents using a JSON cascade with guarded, pair and owner rules."""
    tables = open_database(spark, location)
    cascade = load_cascade("strict_documents")
    store = create_scratch_store(spark, tables, *cascade.tables)
    return Purge(store, cascade).run(get_expired_ids(tables)).summary()


def purge_customers(spark: SparkSession, location: str) -> DataFrame:
    """Purge customers with a negative balance, cascading to their orders and events.

    This runs the same purge job against a different schema.
    """
    tables = open_database(spark, location)
    cascade = load_cascade("customers")
    store = create_scratch_store(spark, tables, *cascade.tables)
    negative_balance_keys = (
        store.snapshot()["customer"].filter("c_acctbal < 0").select("c_custkey")
    )
    return (
        Purge(store, cascade)
        .run(negative_balance_keys, PurgeOptions(delete_audit=True))
        .summary()
    )


def purge_retention_months(spark: SparkSession, location: str) -> DataFrame:
    """Partition documents by month, apply the retention cutoff and report changes per partition."""
    tables = open_database(spark, location)
    store = TableStore.create(spark, scratch_path(spark, "store"))
    before = DOCUMENTS_BY_MONTH.load(store, tables)
    after = DOCUMENTS_BY_MONTH.expire(store, RETENTION_CUTOFF)
    changes = pin(DOCUMENTS_BY_MONTH.changes(before, after))
    store.discard_own_unused()
    return changes


def write_survivors(spark: SparkSession, location: str) -> DataFrame:
    """Write an unversioned copy of the core tables without the expired documents."""
    tables = open_database(spark, location)
    output_path = scratch_path(spark, "survivors")
    write_tables(_CORE.survivors(tables, pin(get_expired_ids(tables))), output_path)
    return summarize_changes(tables, open_database(spark, output_path), CORE_TABLES)


def extract_case_set(spark: SparkSession, location: str) -> DataFrame:
    """Export the rows that purging one regression set would delete, and return their totals."""
    tables = open_database(spark, location)
    output_path = scratch_path(spark, "case-set")
    in_case_set = ascii_upper(trim("case_set")) == EXTRACTED_CASE_SET.upper()
    case_set_ids = pin(tables["doc_master"].filter(in_case_set).select("doc_id"))
    write_tables(_CORE.removed(tables, case_set_ids), output_path)
    totals = compute_table_totals(open_database(spark, output_path), CORE_TABLES)
    return totals.withColumnRenamed("row_count", "rows_copied")

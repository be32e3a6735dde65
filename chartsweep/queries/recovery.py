"""Queries that recover from failed or incorrect purges, including fault injection scenarios.

These scenarios trigger a real failure by write-protecting tables in their scratch store.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartsweep.operators.joins import union_all
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge.failures import FAILURE_LOG_TABLE
from chartsweep.purge.job import Purge
from chartsweep.purge.journal import Journal
from chartsweep.purge.options import PurgeOptions
from chartsweep.purge.restore import restore
from chartsweep.purge.state import backup_table_name
from chartsweep.purge.summary import summarize_changes, compute_table_totals
from chartsweep.queries.common import (
    CORE_TABLES,
    EXPIRY_CUTOFF,
    get_ids_discharged_before,
    get_expired_ids,
    create_scratch_purge,
    create_scratch_store,
)
from chartsweep.sources.database import open_database
from chartsweep.sources.inventory import find_unused_files
from chartsweep.sources.scratch import SharedCheckpoints
from chartsweep.sources.store import TableStore, WriteRefused

log = logging.getLogger(__name__)

# Start and end times of a failed attempt. They are 200 ms apart but cross a second boundary.
ATTEMPT_STARTED = datetime(2023, 1, 1, 2, 44, 14, 900_000)
ATTEMPT_FAILED = datetime(2023, 1, 1, 2, 44, 15, 100_000)

RESTORED_CASE_SET = "imaging-2019"
VERSION_CUTOFFS = (EXPIRY_CUTOFF, date(2021, 1, 1))


def purge_finish_marked(spark: SparkSession, location: str) -> DataFrame:
    """Purge documents left marked by failed runs, setting deletion timestamps for archive runs."""
    tables = open_database(spark, location)
    return create_scratch_purge(spark, tables, "archive_log").purge_marked().summary()


def purge_restore(spark: SparkSession, location: str) -> DataFrame:
    """Purge the expired documents with backups enabled, then restore one regression set."""
    tables = open_database(spark, location)
    purge = create_scratch_purge(spark, tables)
    result = purge.run(get_expired_ids(tables), PurgeOptions(keep_removed=True))
    docs_to_restore = result.after[backup_table_name("doc_master")].filter(
        col("case_set") == RESTORED_CASE_SET
    )
    restored = restore(purge.store, purge.cascade, docs_to_restore.select("doc_id"))
    totals = compute_table_totals(
        restored, CORE_TABLES, at_first=result.before, purged=result.after
    )
    return totals.selectExpr(
        "table_name",
        "at_first - purged AS rows_deleted",
        "row_count - purged AS rows_restored",
        "row_count AS rows_after",
        "id_sum",
    )


def purge_resume(spark: SparkSession, location: str) -> DataFrame:
    """Purge half of the expired documents, inject a failure during the rest, then resume."""
    tables = open_database(spark, location)
    initial_purge = create_scratch_purge(spark, tables)
    root = initial_purge.store.root
    cascade = initial_purge.cascade
    before = initial_purge.store.snapshot()
    initial_purge.resume(limit=initial_purge.submit(get_expired_ids(tables)) // 2)
    with suppress(WriteRefused):
        Purge(
            TableStore(spark, root, protected={"doc_cpt", "doc_gsp"}), cascade
        ).resume()
    resume_result = Purge(TableStore(spark, root), cascade).resume()
    summary = summarize_changes(before, resume_result.after, CORE_TABLES)
    return summary.withColumn(
        "resumed_documents", lit(resume_result.found).cast("bigint")
    )


def purge_log_failure(spark: SparkSession, location: str) -> DataFrame:
    """Inject a failure at a purge's first write and return the stored failure log."""
    tables = open_database(spark, location)
    table_names = ("doc_master", FAILURE_LOG_TABLE)
    root = create_scratch_store(spark, tables, *table_names).root
    store = TableStore(spark, root, protected={"doc_master"})
    timestamps = iter((ATTEMPT_STARTED, ATTEMPT_FAILED))
    purge = Purge(
        store, DOCUMENTS.restricted_to(table_names), clock=lambda: next(timestamps)
    )
    with suppress(WriteRefused):
        purge.run(get_expired_ids(tables))
    return store.snapshot()[FAILURE_LOG_TABLE]


def purge_run_journal(spark: SparkSession, location: str) -> DataFrame:
    """Inject a table write failure into a single-batch purge, resume it and return its journal."""
    tables = open_database(spark, location)
    retry_purge = create_scratch_purge(spark, tables)
    keys = get_expired_ids(tables)
    failing_purge = Purge(
        TableStore(spark, retry_purge.store.root, protected={"doc_gsp"}),
        retry_purge.cascade,
    )
    with suppress(WriteRefused):
        failing_purge.run(keys, PurgeOptions(batch_size=max(1, keys.count())))
    retry_purge.resume()
    return Journal.latest(retry_purge.store).entries().drop("recorded_at")


def write_table_versions(spark: SparkSession, location: str) -> DataFrame:
    """Publish two purges as versions, fail a third mid-write and return totals per version."""
    tables = open_database(spark, location)
    cascade = DOCUMENTS.restricted_to(("doc_master", "doc_icd", "doc_cpt"))
    store = create_scratch_store(spark, tables, *cascade.tables)
    current = store.snapshot()
    checkpoints = SharedCheckpoints()
    for cutoff in VERSION_CUTOFFS:
        keys = checkpoints.for_joins(
            get_ids_discharged_before(current["doc_master"], cutoff)
        )
        current = store.replace(current, cascade.survivors(current, keys))
    fully_purged = cascade.survivors(
        current, checkpoints.for_joins(current["doc_master"].select("doc_id"))
    )
    with suppress(WriteRefused):
        TableStore(spark, store.root, protected=cascade.tables[1:]).replace(
            current, fully_purged
        )
    unused_files = find_unused_files(store)
    for path in unused_files.outside + unused_files.superseded:
        log.info("Superseded, but still holding purged rows: %s", path)
    versions = list(store.history())
    return union_all(
        compute_table_totals(snapshot, cascade.tables).select(
            lit(snapshot.version).alias("version_no"),
            "*",
            lit(snapshot is versions[-1]).alias("is_current"),
        )
        for snapshot in versions
    )

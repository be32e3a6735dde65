"""Queries that check and repair referential integrity after earlier purges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chartsweep.integrity import archive, discovery, orphans
from chartsweep.operators import bloom
from chartsweep.plans.documents import FOREIGN_KEYS, PRIMARY_KEYS
from chartsweep.purge.summary import summarize_changes
from chartsweep.queries.common import CORE_TABLES, create_scratch_store
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import scratch_path, write_and_read
from chartsweep.sources.tables import only

SEARCHED_TABLES = (*CORE_TABLES, "audit_result", "audit_batch", "archive_log")

# Audits and parameter sets created on or after this date may still be in progress.
AUDIT_CUTOFF = datetime(2022, 12, 1)


def orphan_report(spark: SparkSession, location: str) -> DataFrame:
    """Count the null and orphaned values of every declared foreign key."""
    tables = open_database(spark, location)
    return orphans.count_orphans(tables, FOREIGN_KEYS)


def orphan_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Delete orphaned rows and their dependents, and return per-table totals."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, *CORE_TABLES)
    before = store.snapshot()
    return summarize_changes(
        before, orphans.sweep_orphans(store), orphans.ORPHAN_SWEEP_TABLES
    )


def sweep_unused_audits(spark: SparkSession, location: str) -> DataFrame:
    """Delete audit rows no longer used by any document, and return per-table totals."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "doc_master", *orphans.AUDIT_TABLES)
    before = store.snapshot()
    after = orphans.sweep_unused_audits(store, AUDIT_CUTOFF)
    return summarize_changes(before, after, orphans.AUDIT_TABLES)


def discover_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Measure how well each ID column matches each primary key to propose cascade rules."""
    tables = open_database(spark, location)
    return discovery.discover_relationships(only(tables, SEARCHED_TABLES), PRIMARY_KEYS)


def purge_verify(spark: SparkSession, location: str) -> DataFrame:
    """Count the residual rows of documents that the archive log records as deleted."""
    tables = open_database(spark, location)
    return archive.count_residual_rows(tables)


def screen_deleted_ids(spark: SparkSession, location: str) -> DataFrame:
    """Persist a Bloom filter of deleted IDs and probe it with the diagnoses' document IDs."""
    tables = open_database(spark, location)
    archive_log = tables["archive_log"]
    diagnoses = tables["doc_icd"]
    bloom_filter = bloom.build_bloom_filter(archive.deleted_ids(archive_log))
    stored_filter = write_and_read(bloom_filter, scratch_path(spark, "deleted-ids"))
    diagnosis_counts = (
        diagnoses.groupBy("doc_id").agg(count("*").alias("icd_rows")).dropna()
    )
    return bloom.probe_bloom_filter(
        diagnosis_counts, "doc_id", stored_filter, "maybe_deleted"
    )

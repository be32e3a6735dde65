"""Queries that replay a stored table through a streaming job, restarting it between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartsweep.purge.summary import summarize_changes
from chartsweep.queries.common import (
    CORE_TABLES,
    create_scratch_purge,
    create_scratch_store,
)
from chartsweep.sources.database import open_database
from chartsweep.streaming import codes, purges
from chartsweep.streaming.replay import replay


def stream_purge_requests(spark: SparkSession, location: str) -> DataFrame:
    """Apply purge requests as they arrive and return the final table totals."""
    tables = open_database(spark, location)
    purge = create_scratch_purge(spark, tables)
    before = purge.store.snapshot()
    replay(tables["purge_requests"], partial(purges.stream_purge_requests, purge=purge))
    return summarize_changes(before, purge.store.snapshot(), CORE_TABLES)


def stream_late_row_filter(spark: SparkSession, location: str) -> DataFrame:
    """Load incoming diagnoses and return the route of each row.

    Rows whose document is missing or marked for purge are quarantined.
    """
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "doc_master", "archive_log")
    job = partial(purges.stream_late_row_filter, store=store, table="doc_icd")
    replay(tables["doc_icd"], job)
    snapshot = store.snapshot()
    loaded_df = snapshot["doc_icd"].withColumn("route", lit("loaded"))
    routed_df = loaded_df.unionByName(snapshot[purges.quarantine_table_name("doc_icd")])
    return routed_df.select("icd_code_id", "doc_id", "route")


def stream_failure_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Monitor the failure log for repeatedly failing batches and return the stored bursts."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables)
    replay(tables["failure_log"], partial(purges.stream_failure_bursts, store=store))
    return store.snapshot()[purges.BURSTS_TABLE]


def stream_code_notices(spark: SparkSession, location: str) -> DataFrame:
    """Process incoming notice lines and return the stored table of announced codes."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "diagnosis_codes")
    replay(tables["code_file_lines"], partial(codes.stream_code_notices, store=store))
    return store.snapshot()[codes.ANNOUNCED_CODES_TABLE]


def stream_claim_validation(spark: SparkSession, location: str) -> DataFrame:
    """Validate diagnoses as they are coded and return the stored counts per day and verdict."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, "doc_master", "diagnosis_codes")
    replay(tables["doc_icd"], partial(codes.stream_claim_validation, store=store))
    return store.snapshot()[codes.VERDICT_COUNTS_TABLE]

"""Audit the archive log: purge backlog, missing deletion timestamps and residual rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from chartsweep.functions.times import elapsed_seconds, run_timestamp_literal
from chartsweep.operators.joins import (
    flag_matching,
    keep_matching,
    join_lookup,
    shuffle_if_large,
    union_all,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.scratch import SharedCheckpoints, pin, checkpoint_result
from chartsweep.sources.store import TableStore
from chartsweep.sources.tables import Tables, only


def get_pending_purge_ids(archive_log: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every log row without a deletion timestamp."""
    return archive_log.filter("deleted_date IS NULL").select("doc_id")


def deleted_ids(archive_log: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every log row with a deletion timestamp."""
    return archive_log.filter("deleted_date IS NOT NULL").select("doc_id")


def compute_daily_backlog(archive_log: DataFrame) -> DataFrame:
    """Count the documents entering, leaving and remaining in the purge backlog each day."""
    first_archived = F.min("archived_at")
    last_deleted = F.max("deleted_date")
    documents = (
        archive_log.dropna(subset=["doc_id", "archived_at"])
        .groupBy("doc_id")
        .agg(
            first_archived.alias("entry"),
            when(last_deleted < first_archived, first_archived)
            .otherwise(last_deleted)
            .alias("exit"),
        )
        .withColumn("wait", elapsed_seconds(col("entry"), col("exit")))
    )
    daily_counts = (
        documents.selectExpr(
            "stack(2, date(entry), NULL, date(exit), wait) AS (log_day, wait)"
        )
        .filter("log_day IS NOT NULL")
        .groupBy("log_day")
        .agg(
            count_if(isnull("wait")).alias("entered"),
            count("wait").alias("exited"),
            F.max("wait").alias("longest_wait_seconds"),
        )
    )
    # An unpartitioned window is safe: there is one row per day regardless of the log's size.
    backlog = F.sum(col("entered") - col("exited")).over(Window.orderBy("log_day"))
    return daily_counts.select(
        "log_day", "entered", "exited", backlog.alias("backlog"), "longest_wait_seconds"
    )


def backfill_deletion_timestamps(
    archive_log: DataFrame, existing_ids: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Fill null ``deleted_date`` for documents not in ``existing_ids``, and add a ``finding``."""
    missing_timestamp = col("deleted_date").isNull()
    finding = (
        when(col("doc_id").isNull(), "no_id")
        .when(
            col("present"),
            when(missing_timestamp, "waiting").otherwise("still_present"),
        )
        .when(missing_timestamp, "repaired")
        .otherwise("deleted")
    )
    deleted_date = when(
        col("finding") == "repaired", run_timestamp_literal(now)
    ).otherwise(col("deleted_date"))
    classified = flag_matching(archive_log, existing_ids, "present").withColumn(
        "finding", finding
    )
    return classified.withColumn("deleted_date", deleted_date).drop("present")


def repair_deletion_timestamps(
    store: TableStore, now: datetime | None = None
) -> DataFrame:
    """Publish the repaired archive log, and return it as stored with each row's ``finding``."""
    base = store.snapshot()
    repaired_log = backfill_deletion_timestamps(
        base["archive_log"], base["doc_master"].select("doc_id"), now
    )
    return store.replace_labelled(base, "archive_log", repaired_log, "finding")


def count_residual_rows(tables: Tables) -> DataFrame:
    """Count the residual rows (``rows_left``) in each table for each document logged as deleted.

    Each table is filtered to those documents and counted in a separate job, so no task holds the
    ids of multiple tables. Only the aggregated counts are joined to the deletion dates.
    """
    return checkpoint_result(
        tables["archive_log"].sparkSession, lambda: _count_residual_rows(tables)
    )


def _count_residual_rows(tables: Tables) -> DataFrame:
    checkpoints = SharedCheckpoints()
    deleted_docs = checkpoints.pin(
        tables["archive_log"]
        .dropna(subset=["doc_id", "deleted_date"])
        .groupBy("doc_id")
        .agg(F.max("deleted_date").alias("deleted_date"))
    )
    doc_ids = checkpoints.for_joins(
        deleted_docs.select("doc_id"), checkpoints.sizes[deleted_docs]
    )

    def sum_by_document(table_name: str, df: DataFrame) -> DataFrame:
        totals = df.groupBy("doc_id").agg(F.sum("count").alias("rows_left"))
        return pin(
            totals.select("doc_id", lit(table_name).alias("table_name"), "rows_left")
        )

    def count_table_rows(table_name: str, df: DataFrame) -> DataFrame:
        return sum_by_document(
            table_name, keep_matching(df, doc_ids).withColumn("count", lit(1))
        )

    def count_code_map_rows() -> DataFrame:
        parents = checkpoints.pin(
            keep_matching(tables["doc_cpt"], doc_ids)[["cpt_code_id", "doc_id"]]
        )
        parent_count = checkpoints.sizes[parents]
        cpt_code_ids = checkpoints.for_joins(
            parents.select("cpt_code_id"), parent_count
        )
        link_counts = (
            keep_matching(tables["doc_code_map"], cpt_code_ids)
            .groupBy("cpt_code_id")
            .count()
        )
        return sum_by_document(
            "doc_code_map",
            link_counts.join(shuffle_if_large(parents, parent_count), "cpt_code_id"),
        )

    referenced_ids_sql = (
        "explode(array(doc_id, nullif(gsp_group_id, doc_id))) AS doc_id"
    )
    doc_tables = {
        **only(tables, ("doc_master", "doc_icd", "doc_cpt", "audit_result")),
        "doc_gsp": tables["doc_gsp"].selectExpr(referenced_ids_sql),
    }
    count_jobs = [
        count_code_map_rows,
        *(partial(count_table_rows, *item) for item in doc_tables.items()),
    ]
    residual_counts = union_all(run_concurrently(deleted_docs.sparkSession, count_jobs))
    return join_lookup(
        residual_counts,
        shuffle_if_large(deleted_docs, checkpoints.sizes[deleted_docs]),
        "doc_id",
    )

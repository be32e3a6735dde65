"""Process a queue of purge requests in a single pass over the tables.

Requests apply in ``request_id`` order, so a document is assigned to the first accepted request that
covers it and is purged with that request's mode and audit flag.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from chartsweep.operators.joins import (
    Span,
    drop_matching,
    keep_matching,
    distinct_keys,
    join_lookup,
    make_span,
    union_all,
    filter_to_span,
)
from chartsweep.operators.ranges import HI, LO
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.plans.rules import Child
from chartsweep.purge.footprint import (
    ROW_COUNT_COLUMNS,
    count_rows_per_document,
    get_membership_documents,
    count_membership_rows,
)
from chartsweep.purge.id_folders import PartitionPruner
from chartsweep.purge.job import Purge, PurgeResult
from chartsweep.purge.options import ARCHIVE, PurgeOptions
from chartsweep.purge.requests import (
    ACCEPTED_VERDICT,
    accepted,
    get_first_request_per_key,
    filter_rejected_requests,
    resolve_requests,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.scratch import SharedCheckpoints, pin_and_measure, scratch_scope
from chartsweep.sources.store import Snapshot
from chartsweep.sources.tables import Tables

ACCOUNTS_TABLE = "request_accounts"
ACCEPTED_REQUESTS_TABLE = "accepted_requests"
REJECTED_REQUESTS_TABLE = "refused_requests"

# Batches are defined per request, so a pass over many requests writes no progress rows.
QUEUE_OPTIONS = PurgeOptions(messages=False)

_DOCUMENT_COUNT_COLUMNS = {**ROW_COUNT_COLUMNS, "archive_log": "stamped_rows"}
_COUNT_COLUMNS = (
    "documents",
    "icd_rows",
    "cpt_rows",
    "link_rows",
    "group_rows",
    "audit_rows",
    "stamped_rows",
)


@dataclass(frozen=True)
class QueueResult:
    """The result of a queue's purge, with the stored per-request row counts in ``accounts``."""

    purge: PurgeResult
    accounts: DataFrame


def run_queue(purge: Purge, requests_df: DataFrame) -> QueueResult:
    """Purge the keys covered by new, accepted requests, and store their row counts and verdicts.

    Safe to retry: a rerun after any failure completes the pending work and returns the same counts.
    """
    result = apply_requests(purge, requests_df, with_accounts=True)
    accounts_df = keep_matching(
        result.after[ACCOUNTS_TABLE],
        distinct_keys(requests_df, "request_id"),
        even=True,
    )
    return QueueResult(result, accounts_df)


def apply_requests(
    purge: Purge, requests_df: DataFrame, with_accounts: bool = False
) -> PurgeResult:
    """Finish any pending purge, then purge the keys covered by unprocessed requests.

    The work list, verdicts and row counts are published atomically. So either a request is not
    recorded at all, or its set of documents is fixed and it is never processed again.
    """
    store, cascade = purge.store, purge.cascade
    purge.resume()
    with store.writing() as base, scratch_scope(store.spark):
        new_requests_df = resolve_new_requests(requests_df, base)
        checkpoints = SharedCheckpoints()
        resolved_df, bounds = pin_and_measure(
            new_requests_df, smallest=F.min(LO), largest=F.max(HI)
        )
        span = make_span(**bounds)
        root_df = filter_to_span(
            PartitionPruner(None, span).rows(base, cascade.root, cascade.key),
            cascade.key,
            span,
        )
        assignments_df = checkpoints.pin(
            get_first_request_per_key(resolved_df, root_df.select(cascade.key))
        )
        outputs = {
            ACCEPTED_REQUESTS_TABLE: accepted(resolved_df),
            REJECTED_REQUESTS_TABLE: filter_rejected_requests(resolved_df),
        }
        if with_accounts:
            filtered_tables = owned_rows(
                assignments_df.select(cascade.key),
                checkpoints.spans[assignments_df],
                base,
            )
            outputs[ACCOUNTS_TABLE] = request_accounts(
                resolved_df, assignments_df, filtered_tables
            )
        edits = run_concurrently(
            store.spark, [partial(store.stage, *output) for output in outputs.items()]
        )
        purge.submit(
            assignments_df,
            QUEUE_OPTIONS,
            [*edits, base.relying_on(ACCEPTED_REQUESTS_TABLE, may_grow=False)],
        )
    return purge.resume()


def resolve_new_requests(requests_df: DataFrame, base: Snapshot) -> DataFrame:
    """Resolve the requests that have no stored verdict yet.

    Reprocessing a request would purge documents added to its range since it first ran.
    """
    resolved_df = resolve_requests(requests_df)
    if processed_dfs := [
        base[name].select("request_id")
        for name in (ACCEPTED_REQUESTS_TABLE, REJECTED_REQUESTS_TABLE)
        if name in base
    ]:
        duplicate_ids_df = keep_matching(
            union_all(processed_dfs),
            distinct_keys(requests_df, "request_id"),
            even=True,
        )
        resolved_df = drop_matching(resolved_df, duplicate_ids_df, even=True)
    return resolved_df


def owned_rows(documents_df: DataFrame, span: Span, base: Snapshot) -> Tables:
    """Filter each table used for per-request counts to the rows that belong to ``documents_df``.

    This way a short queue reads few row groups and does not aggregate other documents' rows.
    """
    pruner = PartitionPruner(documents_df, span)
    checkpoints = SharedCheckpoints()

    def filter_table(name: str) -> DataFrame:
        (rule,) = DOCUMENTS.rules_of(name) or [Child(name, DOCUMENTS.key)]
        tables = pruner.tables_for([rule], base)
        keys_df = (
            documents_df
            if rule.is_direct
            else checkpoints.pin(rule.doomed(tables, documents_df, span))
        )
        return keep_matching(
            filter_to_span(
                tables[name], *keys_df.columns, checkpoints.spans.get(keys_df, span)
            ),
            keys_df,
        )

    table_names = [*_DOCUMENT_COUNT_COLUMNS, "doc_gsp"]
    filtered_dfs = run_concurrently(
        base.spark, [partial(filter_table, name) for name in table_names]
    )
    return {DOCUMENTS.root: documents_df, **dict(zip(table_names, filtered_dfs))}


def request_accounts(
    resolved_df: DataFrame, assignments_df: DataFrame, tables: Tables
) -> DataFrame:
    """Count the rows of the documents assigned to each request. No row is counted twice."""
    row_counts_df = count_rows_per_document(tables, _DOCUMENT_COUNT_COLUMNS)
    document_counts_df = row_counts_df.join(assignments_df, "doc_id").withColumns(
        {
            "audit_rows": when(col("with_audit"), col("audit_rows")),
            "stamped_rows": when(col("mode") == ARCHIVE.name, col("stamped_rows")),
        }
    )
    membership_counts_df = (
        join_lookup(
            get_membership_documents(tables["doc_gsp"]),
            assignments_df,
            "doc_id",
            how="inner",
        )
        .groupBy("gsp_id")
        .agg(F.min("request_id").alias("request_id"))
        .join(count_membership_rows(tables["doc_gsp"]), "gsp_id")
    )
    verdicts_df = resolved_df.select(
        "request_id", (col("verdict") == ACCEPTED_VERDICT).alias("accepted")
    )
    sums = (coalesce(F.sum(column), lit(0)).alias(column) for column in _COUNT_COLUMNS)
    return (
        union_all([verdicts_df, document_counts_df, membership_counts_df])
        .groupBy("request_id")
        .agg(F.max("accepted").alias("accepted"), *sums)
    )

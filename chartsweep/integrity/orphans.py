"""Find and delete orphaned rows, whose parent row no longer exists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode_outer, expr, lit, when

from chartsweep.functions.times import timestamp_ntz_literal
from chartsweep.operators.joins import (
    drop_matching,
    flag_matching,
    distinct_keys,
    union_all,
)
from chartsweep.plans.documents import GROUP_COLUMNS, PRIMARY_KEYS, ForeignKey
from chartsweep.session import run_concurrently
from chartsweep.sources.rewrites import stage_delete
from chartsweep.sources.scratch import pin, scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore
from chartsweep.sources.tables import Tables

_CODED_TABLES = ("doc_icd", "doc_cpt")
ORPHAN_SWEEP_TABLES = (*_CODED_TABLES, "doc_code_map", "doc_gsp")
AUDIT_TABLES = ("audit_result", "audit_batch", "audit_params")


def count_orphans(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan ids for each foreign key."""

    def count_for_key(foreign_key: ForeignKey) -> DataFrame:
        value_counts = (
            tables[foreign_key.table]
            .groupBy(col(foreign_key.column).alias("id"))
            .count()
        )
        parent_ids = tables[foreign_key.parent].select(
            col(foreign_key.parent_key).alias("id")
        )
        is_orphan_sql = "id IS NOT NULL AND NOT found"
        return flag_matching(value_counts, parent_ids, "found").select(
            lit(foreign_key.name).alias("child_column"),
            expr("coalesce(sum(count), 0) AS total_rows"),
            expr("coalesce(sum(count) FILTER (WHERE id IS NULL), 0) AS null_rows"),
            expr(
                f"coalesce(sum(count) FILTER (WHERE {is_orphan_sql}), 0) AS orphan_rows"
            ),
            expr(f"count_if({is_orphan_sql}) AS orphan_ids"),
        )

    return union_all(map(count_for_key, foreign_keys))


def sweep_orphans(store: TableStore) -> Snapshot:
    """Delete orphans and their dependent rows from the document tables, and publish the result.

    A null foreign key does not make a row an orphan. Each table is joined to its small set of
    orphan ids rather than to all of its parent's ids, which avoids shuffling its wide rows.
    """
    spark = store.spark

    def find_orphan_ids(table: str, parent_ids: DataFrame) -> DataFrame:
        return pin(
            distinct_keys(drop_matching(base[table], parent_ids), *parent_ids.columns)
        )

    def stage_code_map_delete(orphan_ids: Mapping[str, DataFrame]) -> Edit:
        remaining_ids = (
            drop_matching(base[name], orphan_ids[name]).select(PRIMARY_KEYS[name])
            for name in orphan_ids
        )
        key_sets = run_concurrently(
            spark,
            [partial(find_orphan_ids, "doc_code_map", ids) for ids in remaining_ids],
        )
        return stage_delete(store, base, "doc_code_map", key_sets)

    def stage_membership_delete() -> Edit:
        orphaned_memberships = pin(_find_orphaned_memberships(base["doc_gsp"], doc_ids))
        return stage_delete(store, base, "doc_gsp", [orphaned_memberships])

    with store.writing() as base, scratch_scope(spark):
        doc_ids = base["doc_master"].select("doc_id")
        search_jobs = [
            partial(find_orphan_ids, name, doc_ids) for name in _CODED_TABLES
        ]
        orphan_ids = dict(zip(_CODED_TABLES, run_concurrently(spark, search_jobs)))
        delete_jobs = [
            partial(stage_delete, store, base, name, [orphan_ids[name]])
            for name in orphan_ids
        ]
        edits = run_concurrently(
            spark,
            [
                *delete_jobs,
                partial(stage_code_map_delete, orphan_ids),
                stage_membership_delete,
            ],
        )
        return store.publish(base, edits)


def sweep_unused_audits(store: TableStore, cutoff: datetime) -> Snapshot:
    """Delete the audit rows left behind by purges, and publish the result.

    Deletes the results of missing documents, then audits without results, then parameter sets
    without audits. Parent rows not created before ``cutoff`` are kept, as their children may still
    be being written. If another job modifies a table these decisions depend on, the sweep fails
    with ``PublishConflict`` and can be retried, so a referenced parent row is never deleted.
    """
    spark = store.spark

    def find_unreferenced_ids(
        parent_table: str, key: str, children: DataFrame
    ) -> DataFrame:
        expired_ids = (
            base[parent_table]
            .filter(col("created_at") < timestamp_ntz_literal(cutoff))
            .select(key)
        )
        return pin(drop_matching(expired_ids, distinct_keys(children, key), even=True))

    with store.writing() as base, scratch_scope(spark):
        results = base["audit_result"]
        audits = base["audit_batch"]
        missing_doc_ids = pin(
            drop_matching(
                distinct_keys(results, "doc_id"), base["doc_master"][["doc_id"]]
            )
        )
        empty_audit_ids = find_unreferenced_ids(
            "audit_batch", "audit_id", drop_matching(results, missing_doc_ids)
        )
        unused_param_ids = find_unreferenced_ids(
            "audit_params", "batch_params_id", drop_matching(audits, empty_audit_ids)
        )
        delete_keys = zip(
            AUDIT_TABLES, (missing_doc_ids, empty_audit_ids, unused_param_ids)
        )
        edits = run_concurrently(
            spark,
            [
                partial(stage_delete, store, base, table, [keys])
                for table, keys in delete_keys
            ],
        )
        read_tables = ("doc_master", "audit_result", "audit_batch")
        read_dependencies = (
            base.relying_on(name, may_grow=False) for name in read_tables
        )
        return store.publish(base, [*edits, *read_dependencies])


def _find_orphaned_memberships(doc_gsp: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return memberships that have no current row, or one that references a missing document."""
    is_current = col("replaced_at").isNull()
    references = doc_gsp.select(
        "gsp_id",
        is_current.alias("is_current"),
        explode_outer(when(is_current, array(*GROUP_COLUMNS))).alias("doc_id"),
    )
    return (
        flag_matching(references, doc_ids, "found")
        .groupBy("gsp_id")
        .agg(expr("bool_or(is_current) AND bool_and(doc_id IS NULL OR found) AS sound"))
        .filter("NOT sound")
        .select("gsp_id")
    )

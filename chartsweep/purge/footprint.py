"""Count the dependent rows of each document and the rows that a purge would remove.

Rows are aggregated per id before any join to avoid skew: even a document that owns a third of all
rows is reduced to a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from chartsweep.operators.joins import (
    keep_matching,
    distinct_keys,
    join_lookup,
    union_all,
)
from chartsweep.operators.ordering import rank_rows, take_top_rows
from chartsweep.operators.ranges import HI, LO, add_range_totals, add_span_totals
from chartsweep.plans.documents import GROUP_COLUMNS, filter_current_memberships
from chartsweep.purge.requests import accepted
from chartsweep.session import run_concurrently
from chartsweep.sources.scratch import pin, checkpoint_result
from chartsweep.sources.tables import Tables

# Maps each dependent table to the output column for its per-document row count.
ROW_COUNT_COLUMNS = {
    "doc_icd": "icd_rows",
    "doc_cpt": "cpt_rows",
    "doc_code_map": "link_rows",
    "audit_result": "audit_rows",
}


def count_rows_per_document(
    tables: Tables, count_columns: Mapping[str, str] = ROW_COUNT_COLUMNS
) -> DataFrame:
    """Return one row per document with its row count in each table of ``count_columns``.

    ``count_columns`` maps each table to its output column; ``documents`` is 1. Links are attributed
    to the document of their procedure. Rows with null keys and orphaned rows are not counted.
    """
    columns = {"doc_master": "documents", **count_columns}
    return (
        union_all(
            _rows_by_document(tables, name, column) for name, column in columns.items()
        )
        .groupBy("doc_id")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in columns.values()
            )
        )
        .filter("documents > 0")
    )


def _rows_by_document(tables: Tables, name: str, column: str) -> DataFrame:
    if name != "doc_code_map":
        return tables[name].selectExpr("doc_id", f"1L AS {column}")
    link_counts = tables[name].groupBy("cpt_code_id").agg(count("*").alias(column))
    return link_counts.join(tables["doc_cpt"], "cpt_code_id").select("doc_id", column)


def get_membership_documents(doc_gsp: DataFrame) -> DataFrame:
    """Return distinct pairs of a membership's ``gsp_id`` and a ``doc_id`` whose purge removes it."""
    doc_id_column = explode(array(*GROUP_COLUMNS)).alias("doc_id")
    return distinct_keys(filter_current_memberships(doc_gsp), "gsp_id", doc_id_column)


def count_membership_rows(doc_gsp: DataFrame) -> DataFrame:
    """Count the rows per ``gsp_id`` as ``group_rows``, including history rows."""
    return doc_gsp.groupBy("gsp_id").agg(count("*").alias("group_rows"))


def find_heaviest_documents(tables: Tables, limit: int) -> DataFrame:
    """Return the top ``limit`` documents by dependent row count, breaking ties by lower id."""
    count_columns = list(ROW_COUNT_COLUMNS.values())
    row_counts = count_rows_per_document(tables).withColumn(
        "total_rows", expr(" + ".join(count_columns))
    )
    top_documents = take_top_rows(row_counts, [desc("total_rows"), "doc_id"], limit)
    return top_documents.select("doc_id", "place", *count_columns, "total_rows")


def compute_fanout_quantiles(
    tables: Tables, table_names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the rows per document for each table and percentile ``pct``, within 0.01% in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = count_rows_per_document(
        tables, {name: name for name in table_names}
    ).agg(
        count("*").alias("documents"),
        *(percentile_approx(name, fractions).alias(name) for name in table_names),
        *(F.max(name).alias(f"{name}_max") for name in table_names),
    )
    row_structs = (
        struct(
            lit(name).alias("table_name"),
            lit(percentile).alias("pct"),
            (col(f"{name}_max") if percentile == 100 else col(name)[index]).alias(
                "fanout"
            ),
        )
        for name in table_names
        for index, percentile in enumerate(percentiles)
    )
    return quantiles.filter("documents > 0").select(
        inline(array(*row_structs)), "documents"
    )


def dry_run(resolved_requests: DataFrame, tables: Tables) -> DataFrame:
    """Count the rows that each accepted request would remove from each table if it ran alone.

    Range counts are differences of running totals, so overlapping requests add no extra cost.
    A membership is first counted once for each of its documents in the range, then subtracted
    once for each pair of them that is adjacent in id order, which removes the double counting.
    """
    return checkpoint_result(
        resolved_requests.sparkSession, lambda: _dry_run(resolved_requests, tables)
    )


def _dry_run(resolved_requests: DataFrame, tables: Tables) -> DataFrame:
    requests = accepted(resolved_requests).select("request_id", "with_audit", LO, HI)
    doc_gsp = tables["doc_gsp"]
    existing_members = keep_matching(
        get_membership_documents(doc_gsp), tables["doc_master"].select("doc_id")
    )
    members = pin(
        join_lookup(existing_members, count_membership_rows(doc_gsp), "gsp_id")
    )

    def count_with_duplicates() -> DataFrame:
        group_rows = members.groupBy("doc_id").agg(
            F.sum("group_rows").alias("group_rows")
        )
        documents = count_rows_per_document(tables).join(group_rows, "doc_id", "left")
        count_columns = ["documents", *ROW_COUNT_COLUMNS.values(), "group_rows"]
        return add_range_totals(requests, documents, "doc_id", count_columns)

    def count_duplicates() -> DataFrame:
        ranked = rank_rows(members, ["gsp_id", "doc_id"])
        previous = ranked.selectExpr(
            "gsp_id", "rank + 1 AS rank", "doc_id AS previous_id"
        )
        adjacent_pairs = ranked.join(previous, ["gsp_id", "rank"])
        pair_totals = add_span_totals(
            requests, adjacent_pairs, "previous_id", "doc_id", "group_rows"
        )
        return pair_totals.selectExpr("request_id", "group_rows AS repeats")

    totals, duplicates = run_concurrently(
        resolved_requests.sparkSession, [count_with_duplicates, count_duplicates]
    )
    return totals.join(duplicates, "request_id").selectExpr(
        "request_id",
        "documents",
        "icd_rows",
        "cpt_rows",
        "link_rows",
        "group_rows - repeats AS group_rows",
        "if(with_audit, audit_rows, 0) AS audit_rows",
    )

"""Analyze the graph of documents linked by group memberships and its effect on a purge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from chartsweep.operators.graph import connected_components, find_reachable_nodes
from chartsweep.operators.joins import (
    drop_matching,
    flag_matching,
    keep_matching,
    distinct_keys,
    join_lookup,
)
from chartsweep.operators.paths import expand_group_keys
from chartsweep.plans.documents import GROUP_COLUMNS, filter_current_memberships
from chartsweep.sources.tables import Tables


def build_group_edges(tables: Tables) -> DataFrame:
    """Return a lead-to-member edge for each current membership whose documents both exist."""
    edges = filter_current_memberships(tables["doc_gsp"]).select(
        "gsp_group_id", "doc_id"
    )
    for column in GROUP_COLUMNS:
        edges = keep_matching(
            edges, tables["doc_master"].select(col("doc_id").alias(column))
        )
    return edges


def find_group_clusters(tables: Tables) -> DataFrame:
    """Return the smallest id and the size of each document's cluster.

    A cluster is a connected component, so it can be purged independently.
    """
    components = connected_components(build_group_edges(tables)).withColumnRenamed(
        "node", "doc_id"
    )
    return join_lookup(tables["doc_master"], components, "doc_id").selectExpr(
        "doc_id",
        "coalesce(smallest, doc_id) AS cluster_id",
        "coalesce(size, 1L) AS cluster_size",
    )


def compute_group_closure(tables: Tables, keys: DataFrame) -> DataFrame:
    """Return ``keys`` and all documents they transitively lead, each with its nearest origin."""
    return find_reachable_nodes(keys, build_group_edges(tables)).selectExpr(
        "node AS doc_id", "int(depth) AS depth", "origin AS origin_doc_id"
    )


def find_affected_survivors(tables: Tables, keys: DataFrame) -> DataFrame:
    """Return the retained documents that lose a membership when ``keys`` are purged."""
    memberships = filter_current_memberships(tables["doc_gsp"])
    purged_membership_ids = expand_group_keys(
        memberships, keys, "gsp_id", GROUP_COLUMNS
    )
    affected_documents = (
        flag_matching(
            distinct_keys(memberships, "doc_id", "gsp_id"),
            purged_membership_ids,
            "lost",
        )
        .groupBy("doc_id")
        .agg(
            count_if("lost").alias("memberships_lost"),
            count_if(~col("lost")).alias("memberships_kept"),
        )
        .filter("memberships_lost > 0")
    )
    return drop_matching(
        keep_matching(affected_documents, tables["doc_master"].select("doc_id")), keys
    )

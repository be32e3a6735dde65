"""Queries that estimate the size and side effects of purging the expired documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartsweep.plans.documents import DOCUMENTS, FOREIGN_KEYS, PRIMARY_KEYS
from chartsweep.purge import footprint, groups, side_effects
from chartsweep.purge.estimate import estimate_removed_rows
from chartsweep.queries.common import get_expired_ids
from chartsweep.sources.database import open_database

HEAVIEST = 100
FANOUT_PERCENTS = (50, 90, 99, 100)
COMPARED_BATCH_SIZES = (1, 100, 1000)

# Foreign keys not covered by any cascade rule when audit deletion is disabled.
UNFOLLOWED = ("doc_icd.cpt_code_id", "doc_code_map.icd_code_id", "audit_result.doc_id")


def heaviest_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the documents with the most dependent rows, which slow down their batches."""
    tables = open_database(spark, location)
    return footprint.find_heaviest_documents(tables, HEAVIEST)


def approx_fanout_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate percentiles of the row count per document in each child table."""
    tables = open_database(spark, location)
    child_tables = ("doc_icd", "doc_cpt", "audit_result")
    return footprint.compute_fanout_quantiles(tables, child_tables, FANOUT_PERCENTS)


def estimate_purge_size(spark: SparkSession, location: str) -> DataFrame:
    """Use sampling to estimate how many rows would be deleted from each table."""
    tables = open_database(spark, location)
    cascade = DOCUMENTS.restricted_to(("doc_icd", "doc_cpt", "doc_code_map"))
    return estimate_removed_rows(tables, cascade, get_expired_ids(tables), PRIMARY_KEYS)


def purge_new_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find the deleted parent rows that retained rows would still reference."""
    tables = open_database(spark, location)
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.name in UNFOLLOWED]
    cascade = DOCUMENTS.restricted_to(footprint.ROW_COUNT_COLUMNS)
    return side_effects.find_new_orphans(
        tables, cascade, get_expired_ids(tables), foreign_keys
    )


def guard_batch_leftovers(spark: SparkSession, location: str) -> DataFrame:
    """Find the diagnoses that a batched guarded delete would miss, for three batch sizes."""
    tables = open_database(spark, location)
    diagnoses = tables["doc_icd"]
    procedures = tables["doc_cpt"]
    missed_diagnoses = side_effects.find_guard_leftovers(
        diagnoses,
        procedures,
        "cpt_code_id",
        get_expired_ids(tables),
        COMPARED_BATCH_SIZES,
    )
    return missed_diagnoses.select(
        "batch_size", "icd_code_id", "doc_id", "batch_no", "guard_batch_no"
    )


def purge_group_collateral(spark: SparkSession, location: str) -> DataFrame:
    """Find the retained documents that would lose a group membership."""
    tables = open_database(spark, location)
    return groups.find_affected_survivors(tables, get_expired_ids(tables))


def purge_group_closure(spark: SparkSession, location: str) -> DataFrame:
    """Expand the purge keys transitively until no retained document has a purged group leader."""
    tables = open_database(spark, location)
    return groups.compute_group_closure(tables, get_expired_ids(tables))


def group_components(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to its connected component in the group membership graph."""
    tables = open_database(spark, location)
    return groups.find_group_clusters(tables)

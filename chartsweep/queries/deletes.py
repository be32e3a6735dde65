"""Queries that apply each delete pattern in isolation to purge the expired documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartsweep.operators import deletes, paths
from chartsweep.operators.joins import distinct_keys, union_all
from chartsweep.operators.paths import JoinStep
from chartsweep.plans.documents import (
    AUDIT_RESULTS_LINK,
    DIAGNOSIS_LINK,
    GROUP_COLUMNS,
    PROCEDURE_LINK,
    filter_current_memberships,
)
from chartsweep.queries.common import get_expired_ids
from chartsweep.sources.database import open_database
from chartsweep.sources.tables import Tables


def delete_by_key(spark: SparkSession, location: str) -> DataFrame:
    """Return the diagnoses remaining after a delete by document ID."""
    tables = open_database(spark, location)
    return deletes.delete_by_key(tables["doc_icd"], get_expired_ids(tables), "doc_id")


def delete_via_parent(spark: SparkSession, location: str) -> DataFrame:
    """Return the code mappings remaining after a cascading delete from their procedures."""
    tables = open_database(spark, location)
    path = [PROCEDURE_LINK.hop(tables)]
    return deletes.delete_via_parent(
        tables["doc_code_map"], path, get_expired_ids(tables)
    )


def delete_via_pair(spark: SparkSession, location: str) -> DataFrame:
    """Filter out code mappings whose procedure and diagnosis share the same purged document."""
    tables = open_database(spark, location)
    parents = PROCEDURE_LINK.hop(tables), DIAGNOSIS_LINK.hop(tables)
    return deletes.delete_via_pair(
        tables["doc_code_map"], *parents, get_expired_ids(tables)
    )


def delete_via_any(spark: SparkSession, location: str) -> DataFrame:
    """Filter out code mappings whose procedure or diagnosis belongs to a purged document."""
    tables = open_database(spark, location)
    join_paths = [[PROCEDURE_LINK.hop(tables)], [DIAGNOSIS_LINK.hop(tables)]]
    return deletes.delete_via_any(
        tables["doc_code_map"], join_paths, get_expired_ids(tables)
    )


def delete_guarded(spark: SparkSession, location: str) -> DataFrame:
    """Filter out diagnoses of purged documents only if their reconciled procedure exists."""
    tables = open_database(spark, location)
    guards = [PROCEDURE_LINK.hop(tables)]
    return deletes.delete_guarded(
        tables["doc_icd"], get_expired_ids(tables), "doc_id", guards
    )


def delete_guarded_twice(spark: SparkSession, location: str) -> DataFrame:
    """Filter out charges of purged documents that have both a diagnosis and an archive copy."""
    tables = open_database(spark, location)
    guards = [
        JoinStep(tables["archive_log"], "doc_id"),
        JoinStep(tables["doc_icd"], "doc_id"),
    ]
    return deletes.delete_guarded(
        tables["doc_cpt"], get_expired_ids(tables), "doc_id", guards
    )


def delete_via_composite(spark: SparkSession, location: str) -> DataFrame:
    """Filter out diagnoses that reference a procedure of the same purged document."""
    tables = open_database(spark, location)
    diagnoses = tables["doc_icd"]
    procedures = tables["doc_cpt"]
    join_keys = ["doc_id", "cpt_code_id"]
    return deletes.delete_via_composite(
        diagnoses, procedures, join_keys, get_expired_ids(tables)
    )


def delete_owner(spark: SparkSession, location: str) -> DataFrame:
    """Return the audits remaining under each owner policy."""
    tables = open_database(spark, location)
    path = [AUDIT_RESULTS_LINK.hop(tables)]
    return _delete_owner_per_policy(
        tables["audit_batch"], path, get_expired_ids(tables)
    )


def delete_owner_params(spark: SparkSession, location: str) -> DataFrame:
    """Return the audit parameter sets remaining under each owner policy.

    Parameter sets are three joins away from the documents.
    """
    tables = open_database(spark, location)
    path = [
        JoinStep(tables["audit_batch"], "batch_params_id"),
        AUDIT_RESULTS_LINK.hop(tables),
    ]
    parameter_sets = distinct_keys(tables["audit_batch"], "batch_params_id")
    return _delete_owner_per_policy(parameter_sets, path, get_expired_ids(tables))


def expand_group_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the keys of memberships whose current member or group leader is purged."""
    tables = open_database(spark, location)
    return _get_purged_membership_keys(tables)


def delete_group_members(spark: SparkSession, location: str) -> DataFrame:
    """Filter out memberships of a purged current member or leader, including their history."""
    tables = open_database(spark, location)
    return deletes.delete_group_members(
        tables["doc_gsp"], _get_purged_membership_keys(tables), "gsp_id"
    )


def _get_purged_membership_keys(tables: Tables) -> DataFrame:
    current_memberships = filter_current_memberships(tables["doc_gsp"])
    return paths.expand_group_keys(
        current_memberships, get_expired_ids(tables), "gsp_id", GROUP_COLUMNS
    )


def _delete_owner_per_policy(
    owner: DataFrame, path: Sequence[JoinStep], keys: DataFrame
) -> DataFrame:
    return union_all(
        deletes.delete_owner(owner, path, keys, policy).select(
            lit(policy).alias("policy"), "*"
        )
        for policy in paths.OWNER_POLICIES
    )

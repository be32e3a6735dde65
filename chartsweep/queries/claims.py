"""Queries that validate coded diagnoses against the code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartsweep.codes import claims
from chartsweep.codes.changes import filter_new_codes
from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.codes.notices import parse_code_notice
from chartsweep.codes.suggestions import suggest_codes
from chartsweep.operators.joins import distinct_keys
from chartsweep.queries.code_sets import (
    LOOKUP,
    RELEASE_EFFECTIVE,
    RELEASE_START,
    get_file_lines,
)
from chartsweep.sources.database import open_database


def validate_codes_asof(spark: SparkSession, location: str) -> DataFrame:
    """Validate each diagnosis against the code set in effect on its discharge date."""
    tables = open_database(spark, location)
    diagnoses_df = claims.add_discharge_date(tables["doc_icd"], tables["doc_master"])
    validated_df = claims.validate_codes_asof(
        diagnoses_df, tables[LOOKUP], "discharge_date"
    )
    return validated_df.select("icd_code_id", CODE_COLUMN, "discharge_date", "verdict")


def describe_diagnoses(spark: SparkSession, location: str) -> DataFrame:
    """Return each diagnosis with its code's description as of the discharge date."""
    tables = open_database(spark, location)
    diagnoses_df = claims.add_discharge_date(tables["doc_icd"], tables["doc_master"])
    described_df = claims.describe_codes_asof(
        diagnoses_df, tables[LOOKUP], "discharge_date"
    )
    return described_df.select("icd_code_id", CODE_COLUMN, "start_date", "description")


def claim_edits(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each claim is accepted or returned based on its diagnosis codes."""
    tables = open_database(spark, location)
    return claims.compute_claim_edits(
        tables["doc_master"], tables["doc_icd"], tables[LOOKUP]
    )


def release_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count the claim lines that the pending release would make valid or accept too early."""
    tables = open_database(spark, location)
    announced_codes = distinct_keys(
        parse_code_notice(get_file_lines(tables, "notice")), CODE_COLUMN
    )
    new_codes = filter_new_codes(announced_codes, tables[LOOKUP])
    claim_lines = tables["doc_icd"]
    documents = tables["doc_master"]
    return claims.compute_release_impact(
        new_codes, claim_lines, documents, RELEASE_START, RELEASE_EFFECTIVE
    )


def code_usage_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up the usage of active codes on claims by category, by chapter and overall."""
    tables = open_database(spark, location)
    return claims.rollup_code_usage(tables[LOOKUP], tables["doc_icd"])


def unknown_code_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Suggest the closest active code for each claim code missing from the lookup table."""
    tables = open_database(spark, location)
    return suggest_codes(tables["doc_icd"], tables[LOOKUP])


def approx_documents_per_code(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate number of documents that use each code."""
    tables = open_database(spark, location)
    return claims.count_documents_per_code(tables["doc_icd"])

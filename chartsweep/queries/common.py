"""Dates, work lists and scratch stores shared by the queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge.job import Purge
from chartsweep.purge.requests import resolve_requests
from chartsweep.sources.catalog import CatalogDatabase
from chartsweep.sources.scratch import pin, scratch_path
from chartsweep.sources.store import TableStore
from chartsweep.sources.tables import Tables, only

# Documents discharged before this date are "expired", and are what most queries purge.
EXPIRY_CUTOFF = date(2020, 1, 1)

# The timestamp that the queries write and log, fixed so that results are reproducible.
RUN_TIME = datetime(2023, 1, 1)

# The tables that a purge modifies when the audit option is disabled.
CORE_TABLES = ("doc_master", "doc_icd", "doc_cpt", "doc_code_map", "doc_gsp")


def get_ids_discharged_before(documents_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the ids of the documents with a discharge date before ``cutoff``."""
    return documents_df.filter(col("discharge_date") < cutoff).select("doc_id")


def get_expired_ids(tables: Tables) -> DataFrame:
    """Return the ids of the expired documents."""
    return get_ids_discharged_before(tables["doc_master"], EXPIRY_CUTOFF)


def get_document_ids(tables: Tables) -> DataFrame:
    """Return the ids of all documents."""
    return tables["doc_master"].select("doc_id")


def get_resolved_requests(tables: Tables) -> DataFrame:
    """Return the deduplicated purge requests with their verdicts and settings."""
    return resolve_requests(tables["purge_requests"])


def create_scratch_store(
    spark: SparkSession, tables: Tables, *table_names: str
) -> TableStore:
    """Create a store in the scratch directory with the named tables as version 0."""
    source_dfs = only(tables, table_names)
    # Catalog tables can use any file format, so their rows are copied.
    if isinstance(tables, CatalogDatabase):
        source_dfs = {name: pin(df) for name, df in source_dfs.items()}
    return TableStore.create(spark, scratch_path(spark, "store"), source_dfs)


def create_scratch_purge(
    spark: SparkSession, tables: Tables, *extra_table_names: str
) -> Purge:
    """Create a document purge on a scratch store of the core tables and ``extra_table_names``."""
    table_names = (*CORE_TABLES, *extra_table_names)
    store = create_scratch_store(spark, tables, *table_names)
    return Purge(store, DOCUMENTS.restricted_to(table_names), clock=lambda: RUN_TIME)

"""Storage queries: compaction, ID-range partitioning, catalog tables and purged file cleanup."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge.catalog import purge_database
from chartsweep.purge.id_folders import (
    IdPartitionLayout,
    compute_partition_totals,
    sort_into_folders,
)
from chartsweep.purge.job import Purge
from chartsweep.purge.retirement import release_files
from chartsweep.purge.summary import summarize_changes, compute_table_totals
from chartsweep.queries.common import (
    CORE_TABLES,
    get_expired_ids,
    create_scratch_purge,
    create_scratch_store,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.catalog import CatalogDatabase, quote_literal
from chartsweep.sources.clustering import compact, get_file_ranges
from chartsweep.sources.database import open_database
from chartsweep.sources.inventory import rows_on_storage
from chartsweep.sources.schemas import ID_COLUMNS
from chartsweep.sources.scratch import pin, scratch_path
from chartsweep.sources.store import TableStore, WriteRefused
from chartsweep.sources.tables import only

COMPACTED_TABLES = ("doc_icd", "doc_cpt", "doc_code_map")
SMALL_FILES, LARGE_FILES = 100, 16
ID_RANGES = 16


def compact_tables(spark: SparkSession, location: str) -> DataFrame:
    """Simulate small files in the largest tables, compact them, and return per-file statistics."""
    tables = only(open_database(spark, location), COMPACTED_TABLES)
    store = create_scratch_store(spark, tables)
    fragmented_tables = {
        name: df.repartition(SMALL_FILES) for name, df in tables.items()
    }
    store.replace(store.snapshot(), fragmented_tables)
    id_columns = {name: ID_COLUMNS[name] for name in tables}
    rows_per_file = {
        name: max(1, ceil(tables[name].count() / LARGE_FILES)) for name in tables
    }
    return get_file_ranges(compact(store, id_columns, rows_per_file), id_columns)


def purge_id_folders(spark: SparkSession, location: str) -> DataFrame:
    """Partition the tables by ID range, then purge the median document and IDs divisible by 100.

    Returns one row per table and partition, with the rows each purge deleted and the rows left.
    """
    purge = create_scratch_purge(spark, open_database(spark, location))
    partitioned = sort_into_folders(purge.store, purge.cascade, ID_RANGES)
    boundaries = IdPartitionLayout.of(partitioned).ranges.cuts
    after_first = (
        purge.purge_one(boundaries[len(boundaries) // 2]).after
        if boundaries
        else partitioned
    )
    after_second = purge.purge_keys(
        after_first["doc_master"].filter("doc_id % 100 = 0").select("doc_id")
    ).after
    return compute_partition_totals(
        CORE_TABLES, at_first=partitioned, midway=after_first, rows_after=after_second
    ).selectExpr(
        "table_name",
        "range_no",
        "at_first - midway AS deleted_first",
        "midway - rows_after AS deleted_second",
        "rows_after",
        "id_sum",
    )


def purge_catalog_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copy the tables into a temporary catalog database and purge that database by name.

    Returns each table's totals and the row count of a view on it before and after the purge. The
    database is created in the scratch directory and dropped at the end.
    """
    tables = only(open_database(spark, location), CORE_TABLES)
    db_name = f"drill_{uuid4().hex}"

    def create_table_and_view(table: str) -> None:
        tables[table].write.saveAsTable(f"{db_name}.{table}", format="parquet")
        spark.sql(
            f"CREATE VIEW {db_name}.{table}_view AS SELECT * FROM {db_name}.{table}"
        )

    def read_views() -> dict[str, DataFrame]:
        return {table: spark.table(f"{db_name}.{table}_view") for table in tables}

    spark.sql(
        f"CREATE DATABASE {db_name} LOCATION {quote_literal(scratch_path(spark, 'database'))}"
    )
    try:
        run_concurrently(
            spark, [partial(create_table_and_view, table) for table in tables]
        )
        counts_before_df = pin(
            compute_table_totals(read_views(), tables).select("table_name", "row_count")
        )
        purge_database(
            spark, db_name, DOCUMENTS.restricted_to(tables), get_expired_ids(tables)
        )
        totals_df = summarize_changes(
            tables, CatalogDatabase(spark, db_name), tables, in_view=read_views()
        )
        view_count_exprs = "row_count AS view_rows_before", "in_view AS view_rows_after"
        return pin(
            totals_df.join(counts_before_df, "table_name").selectExpr(
                *totals_df.columns[:-1], *view_count_exprs
            )
        )
    finally:
        spark.sql(f"DROP DATABASE {db_name} CASCADE")


def retire_purged_files(spark: SparkSession, location: str) -> DataFrame:
    """Fail and resume a purge on a copy, delete unused files, and count the rows left on storage.

    This run wrote those files, so it is allowed to delete them. A scan based only on the location,
    as a later run would perform, must then find no more files to release.
    """
    tables = only(open_database(spark, location), CORE_TABLES)
    store = create_scratch_store(spark, tables)
    cascade = DOCUMENTS.restricted_to(tables)
    store.replace(store.snapshot(), tables)
    failing_store = TableStore(spark, store.root, protected={"doc_icd"})
    with suppress(WriteRefused):
        Purge(failing_store, cascade).run(get_expired_ids(tables))
    after = Purge(store, cascade).resume().after
    for writer in (failing_store, store):
        writer.discard_own_unused()
    if unused_files := release_files(spark, store.root):
        raise OSError(
            f"{len(unused_files)} unused file(s) are left, such as {unused_files[0]}"
        )
    stored_rows = {name: rows_on_storage(store, name) for name in tables}
    return summarize_changes(tables, after, CORE_TABLES, rows_on_storage=stored_rows)

"""Open a plain database, a table store or a catalog database for reading."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chartsweep.sources.catalog import CATALOG_PREFIX, CatalogDatabase
from chartsweep.sources.store import TableStore
from chartsweep.sources.tables import PlainDatabase, Tables


def open_database(
    spark: SparkSession, location: str, version: int | None = None
) -> Tables:
    """Return the tables at ``location``, which is a folder or ``catalog:<database>``.

    For a table store, return the snapshot at ``version``, which defaults to the current version.
    """
    if version is not None:
        return TableStore(spark, location).snapshot(version)
    if location.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))
    store = TableStore(spark, location)
    return store.snapshot() if store.exists() else PlainDatabase(spark, location)

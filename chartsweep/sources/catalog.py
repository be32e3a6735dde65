"""Access to databases in the session catalog, where tables are addressed by name, not by path."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chartsweep.sources import files

# A location with this prefix refers to a catalog database, e.g. ``catalog:coding``.
CATALOG_PREFIX = "catalog:"


class UnknownDatabase(ValueError):
    """Raised when the database does not exist in the current catalog."""


class CatalogDatabase(Mapping[str, DataFrame]):
    """Mapping of a database's tables by name, excluding temporary and permanent views."""

    def __init__(self, spark: SparkSession, name: str):
        if not spark.catalog.databaseExists(name):
            raise UnknownDatabase(f"The catalog has no database {name}")
        database = spark.catalog.getDatabase(name)
        if database.catalog != spark.catalog.currentCatalog():
            raise UnknownDatabase(f"The database {name} is not in the current catalog")
        self.spark = spark
        self.name = quote_identifier(database.name)
        self.location = files.from_uri(database.locationUri)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def __contains__(self, table: object) -> bool:
        return str(table).lower() in map(str.lower, self._names)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified SQL name of ``table``."""
        return f"{self.name}.{quote_identifier(table)}"

    def describe(self, table: str) -> dict[str, Any]:
        """Return catalog metadata for ``table``, such as ``provider`` and ``partition_columns``."""
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def unused_among(self, paths: Iterable[str]) -> list[str]:
        """Return the files in ``paths`` that no table in the database currently references."""
        unreferenced = set(paths)
        for table in self if unreferenced else ():
            self.spark.catalog.refreshTable(self.full_name(table))
            unreferenced.difference_update(files.input_files(self[table]))
        return sorted(unreferenced)

    @cached_property
    def _names(self) -> list[str]:
        def list_names(object_type: str) -> set[str]:
            rows = self.spark.sql(f"SHOW {object_type} IN {self.name}").collect()
            return {name for _, name, is_temporary in rows if not is_temporary}

        return sorted(list_names("TABLES") - list_names("VIEWS"))


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def quote_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

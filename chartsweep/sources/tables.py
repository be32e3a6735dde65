"""Plain Parquet databases: directories with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chartsweep.session import run_concurrently
from chartsweep.sources import files
from chartsweep.sources.catalog import CATALOG_PREFIX, CatalogDatabase
from chartsweep.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"


def table_path(location: str, name: str) -> str:
    """Return the path of table ``name`` in the database at ``location``."""
    return f"{location.rstrip('/')}/{name}{_SUFFIX}"


def scan_table(
    spark: SparkSession, location: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    If ``location`` is ``catalog:<database>``, read the table by name using the catalog's schema.
    """
    if location.startswith(CATALOG_PREFIX):
        df = CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))[name]
    else:
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        df = reader.parquet(files.literal(table_path(location, name)))
    return df.select(*columns) if columns else df


class PlainDatabase(Mapping[str, DataFrame]):
    """A mapping of the tables in a directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._scan = cache(partial(scan_table, spark, location))

    @cached_property
    def _names(self) -> list[str]:
        entries = files.list_entry_names(self._spark, self._location)
        return [
            name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)
        ]

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its files, ignoring any declared schema."""
        path = files.literal(table_path(self._location, name))
        return self._spark.read.parquet(path, mergeSchema=True)


def only(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the subset of ``tables`` with the given names."""
    return {name: tables[name] for name in names}


def write_tables(tables: Tables, location: str) -> dict[str, str]:
    """Write ``tables`` as a new plain database and return the path of each table.

    The location must be new and outside every input table. A ``_SUCCESS`` marker is written
    once all tables are complete.
    """
    spark = next(iter(tables.values())).sparkSession
    files.validate_output_path(spark, location, files.input_locations(tables.values()))
    paths = {name: table_path(location, name) for name in tables}
    run_concurrently(
        spark,
        [partial(tables[name].write.parquet, path) for name, path in paths.items()],
    )
    files.write_text(spark, f"{location}/_SUCCESS", "")
    return paths

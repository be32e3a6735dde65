"""Copy-on-write rewrites of catalog tables that never modify existing files.

Overwriting a table deletes its data first. Instead, the new rows are written to a new directory
in the database through a short-lived staging table with the same format, partitioning and
bucketing, and the catalog location is then updated. The table keeps its name, schema, properties
and views. For a partitioned table, only partitions with affected rows are fully read and relocated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    nullif,
    replace,
    split,
    substring_index,
    to_json,
    url_decode,
)

from chartsweep.operators.joins import Span
from chartsweep.session import get_file_per_task_session
from chartsweep.sources import files
from chartsweep.sources.catalog import CatalogDatabase, quote_identifier, quote_literal
from chartsweep.sources.clustering import Transform, transform_preserving_files
from chartsweep.sources.rewrites import count_matches
from chartsweep.sources.store import PublishConflict

# Providers whose tables consist only of the files at their location.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "hive")

# Spark's placeholder for a null value in a partition name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedReplacement:
    """Uncommitted replacement files for the rows of ``table`` that match the filter ``chosen``.

    ``moves`` maps each ``PARTITION`` clause to its new location under ``folder``; an empty clause
    means the whole table. ``matched`` is the number of changed rows, and ``old_files`` lists the
    files that were read.
    """

    spark: SparkSession
    table: str
    chosen: Column
    folder: str
    moves: Mapping[str, str]
    matched: int
    old_files: tuple[str, ...]

    def require_current(self) -> None:
        """Raise ``PublishConflict`` if another job has modified the data being replaced."""
        self.spark.catalog.refreshTable(self.table)
        if (
            files.input_files(self.spark.table(self.table).filter(self.chosen))
            != self.old_files
        ):
            raise PublishConflict(f"Another job has changed {self.table}")

    def switch(self, check: Callable[[], None]) -> None:
        """Point the catalog at the new files. ``check`` can raise to abort before each partition."""
        for clause, folder in self.moves.items():
            check()
            self.spark.sql(
                f"ALTER TABLE {self.table} {clause} SET LOCATION {quote_literal(folder)}"
            )
        self.spark.catalog.refreshTable(self.table)


def require_file_based_table(database: CatalogDatabase, table: str) -> None:
    """Raise ``ValueError`` if the table is not file-based and therefore cannot be relocated."""
    provider = database.describe(table).get("provider", "")
    if provider.lower() not in FILE_FORMATS:
        raise ValueError(
            f"The table {table} is of the kind {provider!r}, not one of plain files"
        )


def stage_replacement(
    database: CatalogDatabase,
    table: str,
    new_folder: Callable[[str], str],
    key_sets: Sequence[DataFrame],
    change: Transform,
    spans: Sequence[Span] = (),
    key_rows: int | None = None,
) -> StagedReplacement | None:
    """Apply ``change`` to a table and stage the output; return ``None`` if no row matches a key set.

    ``new_folder`` must return a uniquely named directory for the table's new files.
    """
    spark = database.spark
    qualified_name = database.full_name(table)
    columns = database.describe(table).get("partition_columns", [])
    partition_key = _partition_key(columns)
    match_counts = count_matches(database[table], partition_key, key_sets, spans)
    if not match_counts:
        return None
    scan_session = get_file_per_task_session(spark)
    partition_filter = partition_key.isin(*match_counts)
    scan_session.catalog.refreshTable(qualified_name)
    source_df = scan_session.table(qualified_name).filter(partition_filter)
    old_files = files.input_files(source_df)
    folder = new_folder(table)
    staging_table = database.full_name(folder.rpartition("/")[2].replace("-", "_"))
    files.make_folder(spark, folder)
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {qualified_name} LOCATION {quote_literal(folder)}"
    )
    try:
        transform_preserving_files(
            source_df, change, key_sets, key_rows, columns
        ).write.insertInto(staging_table)
        staged_folders = _get_partition_folders(spark, staging_table, columns)
    finally:
        # A table created with an explicit location is external, so dropping it keeps its files.
        spark.sql(f"DROP TABLE {staging_table}")
    old_folders = _get_partition_folders(
        spark, qualified_name, columns, partition_filter
    )
    new_locations = {
        _partition_clause(old_folder): f"{folder}/{staged_folders.get(key, old_folder)}"
        for key, old_folder in old_folders.items()
    }
    for emptied_key in old_folders.keys() - staged_folders.keys():
        files.make_folder(spark, f"{folder}/{old_folders[emptied_key]}")
    return StagedReplacement(
        spark,
        qualified_name,
        partition_filter,
        folder,
        new_locations,
        sum(match_counts.values()),
        old_files,
    )


def _partition_key(columns: Sequence[str]) -> Column:
    """Build a string key that identifies each partition.

    It depends only on the partition columns, so Spark can use it for partition pruning.
    """
    return to_json(
        array(*(col(quote_identifier(column)).cast("string") for column in columns))
    )


def _get_partition_folders(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    partition_filter: Column | str = "true",
) -> dict[str, str]:
    """Map the key of each partition matching ``partition_filter`` to its directory name.

    Values are cast to their column types, so ``month=01`` has the key for the value 1.
    """
    if not columns:
        return {"": ""}
    column_types = dict(spark.table(table).dtypes)
    select_exprs = [col("partition").alias("_folder")]
    for index, column in enumerate(columns):
        escaped = substring_index(split("partition", "/")[index], "=", -1)
        value = url_decode(replace(escaped, lit("+"), lit("%2B")))
        select_exprs.append(
            nullif(value, lit(_NULL_PARTITION)).cast(column_types[column]).alias(column)
        )
    partitions_df = (
        spark.sql(f"SHOW PARTITIONS {table}")
        .select(*select_exprs)
        .filter(partition_filter)
    )
    return dict(partitions_df.select(_partition_key(columns), "_folder").collect())


def _partition_clause(folder_name: str) -> str:
    pairs = (
        map(unquote, segment.split("="))
        for segment in folder_name.split("/")
        if segment
    )
    partition_spec = ", ".join(
        f"{quote_identifier(column)} = {quote_literal(value)}"
        for column, value in pairs
    )
    return partition_spec and f"PARTITION ({partition_spec})"

"""Cluster a table's files by id, so that a change to a few ids rewrites only a few files."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from chartsweep.operators.joins import exceeds_broadcast_limit, shuffled, union_all
from chartsweep.operators.packed_keys import is_packed
from chartsweep.session import get_broadcast_threshold, run_concurrently
from chartsweep.sources.id_ranges import with_range_partition
from chartsweep.sources.scratch import SharedCheckpoints
from chartsweep.sources.store import Edit, Snapshot, TableStore

# Deletes or updates the rows that match the given key sets, preserving all input columns.
Transform = Callable[[DataFrame, Sequence[DataFrame]], DataFrame]

_SCAN_POSITION_COL = "_place_in_scan"
_KEY_BYTES = 8


def in_ranges(rows: DataFrame, columns: Sequence[str], files: int = 0) -> DataFrame:
    """Range-partition and sort ``rows`` by ``columns``; a skewed value spans several partitions.

    Uses ``files`` partitions if that exceeds ``spark.sql.shuffle.partitions``, otherwise lets
    Spark choose the number.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = [files] if files > shuffle_partitions else []
    partitioned_df = rows.repartitionByRange(*partition_args, *columns, _row_hash(rows))
    return partitioned_df.sortWithinPartitions(*columns)


def transform_preserving_files(
    scan_df: DataFrame,
    transform: Transform,
    key_sets: Sequence[DataFrame],
    key_rows: int | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform``, keeping one partition per input file and preserving row order.

    ``scan_df`` must be read with the session from ``get_file_per_task_session``. Each output file
    then stays within the id range of the file it replaces, so disjoint ranges remain disjoint,
    including those of untouched files. Key sets within the session's broadcast threshold are
    broadcast. Larger ones use a shuffle join, after which the original partitioning and order are
    restored, so the output files are the same either way. If the key sets come from
    ``SharedCheckpoints.for_joins``, pass their ``plain_rows`` as ``key_rows``. ``partition_cols``
    are the columns that the write is partitioned by.
    """
    if key_rows is None:
        checkpoints = SharedCheckpoints()
        key_sets = list(map(checkpoints.for_joins, key_sets))
        key_rows = checkpoints.plain_rows(key_sets)
    unpacked = [k for k in key_sets if not is_packed(k)]
    threshold = get_broadcast_threshold(scan_df.sparkSession)
    can_broadcast = (
        not unpacked
        or not exceeds_broadcast_limit(scan_df, key_rows)
        and _estimate_key_bytes(unpacked, key_rows) <= threshold
    )
    hinted_key_sets = [
        broadcast(k) if can_broadcast or is_packed(k) else shuffled(k) for k in key_sets
    ]
    # The generated id stores the partition id above its lower 33 bits.
    indexed_df = scan_df.withColumn(_SCAN_POSITION_COL, monotonically_increasing_id())
    result_df = transform(indexed_df, hinted_key_sets)
    if not can_broadcast:
        num_partitions = max(1, scan_df.rdd.getNumPartitions())
        result_df = result_df.repartitionById(
            num_partitions, shiftright(_SCAN_POSITION_COL, 33).cast("int")
        )
    if partition_cols or not can_broadcast:
        result_df = result_df.sortWithinPartitions(*partition_cols, _SCAN_POSITION_COL)
    return result_df.drop(_SCAN_POSITION_COL)


def compact(
    store: TableStore,
    id_columns: Mapping[str, str],
    target_rows: int | Mapping[str, int],
) -> Snapshot:
    """Compact tables into files of about ``target_rows`` rows with non-overlapping id ranges.

    Each table is shuffled once. All rows with the same id go to one file, regardless of size; rows
    with a null id sort last and are spread across files. The old files stay current until all new
    ones are written, and concurrent appends are preserved. A range-partitioned table is compacted
    within each partition.
    """
    targets = (
        dict.fromkeys(id_columns, target_rows)
        if type(target_rows) is int
        else target_rows
    )
    if min(targets.values(), default=1) < 1:
        raise ValueError("The target size must be at least one row")

    def stage_table(table: str) -> Edit:
        df, partition_cols = with_range_partition(base[table], base.files(table))
        id_col = col(id_columns[table])
        num_files = max(1, ceil(df.count() / targets[table]))
        sort_cols = *partition_cols, id_col.asc_nulls_last()
        partitioned_df = df.repartitionByRange(
            num_files, *sort_cols, when(id_col.isNull(), _row_hash(df))
        )
        return store.stage(
            table,
            partitioned_df.sortWithinPartitions(*sort_cols),
            base.parts(table),
            *partition_cols,
        )

    with store.writing() as base:
        write_tasks = [partial(stage_table, name) for name in id_columns]
        return store.publish(base, run_concurrently(store.spark, write_tasks))


def get_file_ranges(snapshot: Snapshot, id_columns: Mapping[str, str]) -> DataFrame:
    """Return the id range and row counts of each non-empty file, numbered per table in id order."""
    file_ids_df = union_all(
        snapshot[table].select(
            lit(table).alias("table_name"),
            "_metadata.file_path",
            col(column).alias("id"),
        )
        for table, column in id_columns.items()
    )
    aggregations = {
        "min_id": F.min("id"),
        "max_id": F.max("id"),
        "row_count": count("*"),
        "null_rows": count_if(isnull("id")),
    }
    window = Window.partitionBy("table_name").orderBy(
        asc_nulls_last("min_id"), "file_path"
    )
    return (
        file_ids_df.groupBy("table_name", "file_path")
        .agg(*(agg.alias(name) for name, agg in aggregations.items()))
        .select(
            "table_name",
            (row_number().over(window) - 1).alias("file_no"),
            *aggregations,
        )
    )


def _estimate_key_bytes(key_sets: Sequence[DataFrame], key_rows: int) -> int:
    """Estimate the key sets' size: fixed bytes per value plus any string or binary lengths."""
    num_columns = max(len(keys.columns) for keys in key_sets)
    length_exprs = [
        [
            f"octet_length(`{name}`)"
            for name, dtype in keys.dtypes
            if re.match("string|binary", dtype)
        ]
        for keys in key_sets
    ]
    if not any(length_exprs):
        return _KEY_BYTES * num_columns * key_rows
    size_exprs = (
        " + ".join([str(_KEY_BYTES * num_columns), *exprs]) for exprs in length_exprs
    )
    sizes_df = union_all(
        keys.selectExpr(f"{size_expr} AS size")
        for keys, size_expr in zip(key_sets, size_exprs)
    )
    return sizes_df.agg(F.sum("size")).first()[0] or 0


def _row_hash(rows: DataFrame) -> Column:
    hashable_cols = (
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    )
    return xxhash64(*(f"`{name}`" for name in hashable_cols))

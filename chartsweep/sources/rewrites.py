"""Copy-on-write updates and deletes that rewrite only the files containing affected rows.

Ids increase over time and rows are stored in arrival order, so most purges touch few files.
Finding those files reads only the key columns, and only in row groups whose statistics overlap the
keys. All other files carry over to the next version unchanged. Each affected file is replaced by
one with its remaining rows, in the same order and the same range partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import chain, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unhex

from chartsweep.operators.joins import (
    Span,
    drop_matching_any,
    keep_matching,
    union_all,
    filter_to_span,
)
from chartsweep.session import get_file_per_task_session
from chartsweep.sources import files
from chartsweep.sources.clustering import Transform, transform_preserving_files
from chartsweep.sources.id_ranges import with_range_partition
from chartsweep.sources.parts import read_parts
from chartsweep.sources.scratch import SharedCheckpoints
from chartsweep.sources.store import Edit, Snapshot, TableStore

# Types whose values round-trip losslessly through the bytes of their string representation.
_BOUNDED_TYPES = ("tinyint", "smallint", "int", "bigint", "date", "string")


def find_matching_files(
    scan_df: DataFrame, key_sets: Sequence[DataFrame], spans: Sequence[Span] = ()
) -> dict[str, int]:
    """Return the matching row count for each file of ``scan_df`` that matches any key set.

    ``spans`` gives the bounds of each key set's first column, if already known. When it is passed,
    the key sets must already have been sized and prepared by ``SharedCheckpoints.for_joins``.
    """
    match_counts = count_matches(scan_df, col("_metadata.file_path"), key_sets, spans)
    return {files.from_uri(path): row_count for path, row_count in match_counts.items()}


def find_matching_files_by_table(
    scans: Mapping[str, DataFrame], keys: DataFrame, span: Span
) -> dict[str, dict[str, int]]:
    """Return the result of ``find_matching_files`` for each table.

    ``keys`` must already be prepared for joins, and all tables must store the key column with the
    same name and type. All files are searched in one scan, so the driver plans a single job and
    distributes the keys once.
    """
    paths_by_table = {
        name: files.input_files(scan_df) for name, scan_df in scans.items()
    }
    key_schema = next(iter(scans.values())).select(*keys.columns).schema
    combined_df = read_parts(
        keys.sparkSession, key_schema, set(chain.from_iterable(paths_by_table.values()))
    )
    match_counts = find_matching_files(combined_df, [keys], [span])
    return {
        name: {
            path: match_counts[path]
            for path in paths_by_table[name]
            if path in match_counts
        }
        for name in scans
    }


def count_matches(
    scan_df: DataFrame,
    location_col: Column,
    key_sets: Sequence[DataFrame],
    spans: Sequence[Span] = (),
) -> dict[str, int]:
    """Like ``find_matching_files``, but group by ``location_col``, such as a file or partition."""
    match_dfs = []
    prepared_keys = (
        key_sets if spans else list(map(SharedCheckpoints().for_joins, key_sets))
    )
    for i, (keys, span) in enumerate(zip_longest(key_sets, spans)):
        pruned_df = (
            filter_to_span(scan_df, keys.columns[0], span)
            if span
            else _filter_by_key_bounds(scan_df, keys)
        )
        with_location_df = pruned_df.withColumn("_location", location_col)
        matched_df = drop_matching_any(
            keep_matching(with_location_df, prepared_keys[i]), prepared_keys[:i]
        )
        match_dfs.append(matched_df.select("_location"))
    return dict(sorted(union_all(match_dfs).groupBy("_location").count().collect()))


def stage_rewrite(
    store: TableStore,
    base: Snapshot,
    table: str,
    key_sets: Sequence[DataFrame],
    transform: Transform,
    touched: Mapping[str, int] | None = None,
    key_rows: int | None = None,
) -> Edit:
    """Stage a rewrite with ``transform``, which must only change rows that match ``key_sets``.

    If ``find_matching_files`` has already been called, pass its result as ``touched``. See
    ``transform_preserving_files`` for ``key_rows``.
    """
    store.require_writable(table)
    if touched is None:
        touched = find_matching_files(base[table], key_sets)
    if not touched:
        return Edit(table, base.schema(table))
    scan_df, partition_cols = with_range_partition(
        read_file_per_task(base, table, touched), touched
    )
    rewritten_df = transform_preserving_files(
        scan_df, transform, key_sets, key_rows, partition_cols
    )
    return replace(
        store.stage(table, rewritten_df, touched, *partition_cols),
        matched=sum(touched.values()),
    )


def stage_delete(
    store: TableStore,
    base: Snapshot,
    table: str,
    key_sets: Sequence[DataFrame],
    touched: Mapping[str, int] | None = None,
    key_rows: int | None = None,
) -> Edit:
    """Stage the deletion of the rows that match any of ``key_sets``."""
    return stage_rewrite(
        store, base, table, key_sets, drop_matching_any, touched, key_rows
    )


def read_file_per_task(base: Snapshot, table: str, paths: Iterable[str]) -> DataFrame:
    """Read ``paths`` with one task per file, as ``transform_preserving_files`` requires."""
    return read_parts(get_file_per_task_session(base.spark), base.schema(table), paths)


def _filter_by_key_bounds(scan_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to the min/max range of the keys, using predicates that push down to the scan."""
    key_types = {
        f"`{name}`": dtype for name, dtype in keys.dtypes if dtype in _BOUNDED_TYPES
    }
    if not key_types:
        return scan_df
    bound_exprs = (
        f"array(hex(string(min({name}))), hex(string(max({name}))))"
        for name in key_types
    )
    for (name, dtype), bounds in zip(
        key_types.items(), keys.selectExpr(*bound_exprs).first()
    ):
        low, high = (unhex(lit(bound)).cast("string").cast(dtype) for bound in bounds)
        scan_df = scan_df.filter(col(name).between(low, high))
    return scan_df

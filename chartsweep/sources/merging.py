"""Incremental compaction: merge a table's small files by id range without a full rewrite.

Purges shrink files, and appends add small files that overlap others. ``compact`` fixes this by
shuffling the whole table. Here a file is retained if it is at least half the target size and no
other file has rows in its id range, or if it has no neighbor to merge with. The rows of all other
files are rewritten into the *gaps* between retained files, with evenly sized files in each gap.
The id column is scanned in full, but all other work scales only with the changed data.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import chain
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64
from pyspark.sql.types import IntegralType

from chartsweep.operators.keys import compute_key_quantiles
from chartsweep.session import run_concurrently
from chartsweep.sources import files
from chartsweep.sources.id_ranges import (
    IdRanges,
    parse_range_number,
    with_range_partition,
)
from chartsweep.sources.scratch import scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore

_OUTPUT_FILE_COL = "_new_file"


class _FileStats(NamedTuple):
    """A file's min and max id (``low``, ``high``), non-null id count (``keyed``) and row count."""

    path: str
    low: int | None
    high: int | None
    keyed: int
    rows: int


def merge_small_files(
    store: TableStore, id_columns: Mapping[str, str], target_rows: int
) -> Snapshot:
    """Merge small files into non-overlapping id ranges, rewriting as few files as possible.

    Ids must be integers. All rows with the same id go to one file, regardless of size, and rows
    with a null id go to separate files. Empty files are dropped. A range-partitioned table is
    merged within each partition, with its unpartitioned rows merged separately. Concurrent appends
    are preserved, and no version is published if there is nothing to merge.
    """
    if target_rows < 1:
        raise ValueError("The target size must be at least one row")
    with store.writing() as base, scratch_scope(store.spark):
        for table, column in id_columns.items():
            if not isinstance(
                base[table].select(column).schema[0].dataType, IntegralType
            ):
                raise ValueError(
                    f"Merging needs whole numbers as ids, unlike {table}.{column}"
                )
        merge_tasks = (
            _TableMerge(store, base, *item, target_rows).stage
            for item in id_columns.items()
        )
        edits = [
            edit
            for edit in chain(*run_concurrently(store.spark, merge_tasks))
            if edit.removed
        ]
        return store.publish(base, edits) if edits else base


class _TableMerge:
    """Merges one table's files, collecting only one row per input or output file to the driver."""

    def __init__(
        self, store: TableStore, base: Snapshot, table: str, id_column: str, target: int
    ):
        self._store = store
        self._base = base
        self._table = table
        self._id, self._target = col(id_column), target

    def stage(self) -> list[Edit]:
        """Stage one edit per range partition, plus one that drops the empty files."""
        base = self._base
        table = self._table
        stats_by_range = defaultdict(list)
        aggregations = F.min(self._id), F.max(self._id), count(self._id), count("*")
        for uri, *metrics in (
            base[table].groupBy("_metadata.file_path").agg(*aggregations).collect()
        ):
            path = files.from_uri(uri)
            stats_by_range[parse_range_number(files.parent(path))].append(
                _FileStats(path, *metrics)
            )
        empty_files = set(base.files(table)) - {
            file.path for file in chain(*stats_by_range.values())
        }
        merge_tasks = (
            partial(self._stage_folder, file_stats)
            for file_stats in stats_by_range.values()
        )
        return [
            Edit(table, base.schema(table), removed=tuple(empty_files)),
            *run_concurrently(base.spark, merge_tasks),
        ]

    def _stage_folder(self, file_stats: Sequence[_FileStats]) -> Edit:
        to_rewrite, gap_sizes = self._plan([file for file in file_stats if file.keyed])
        small_null_files = [
            file for file in file_stats if not file.keyed and self._is_small(file)
        ]
        if len(small_null_files) > 1 or any(
            file.keyed < file.rows for file in to_rewrite
        ):
            to_rewrite += small_null_files
        if not to_rewrite:
            return Edit(self._table, self._base.schema(self._table))
        paths = [file.path for file in to_rewrite]
        df, partition_cols = with_range_partition(self._read(to_rewrite), paths)
        boundaries = self._cuts(df, gap_sizes)
        num_null_files = max(
            1, ceil(sum(file.rows - file.keyed for file in to_rewrite) / self._target)
        )
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        null_file_index = when(
            self._id.isNull(),
            len(boundaries) + pmod(position_hash, lit(num_null_files)),
        )
        assigned_df = df.withColumn(
            _OUTPUT_FILE_COL,
            null_file_index.otherwise(self._after(boundaries)).cast("int"),
        )
        partitioned_df = assigned_df.repartitionById(
            len(boundaries) + num_null_files, _OUTPUT_FILE_COL
        ).drop(_OUTPUT_FILE_COL)
        sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, self._id)
        return self._store.stage(self._table, sorted_df, paths, *partition_cols)

    def _plan(
        self, file_stats: Sequence[_FileStats]
    ) -> tuple[list[_FileStats], list[int]]:
        """Return the files to rewrite and their non-null id count per gap, in id order."""
        large_files = _select_non_overlapping_files(
            [file for file in file_stats if not self._is_small(file)]
        )
        candidates = sorted(set(file_stats) - set(large_files))
        if not candidates:
            return [], []
        bucket_col = self._after([file.high for file in large_files])
        buckets = (
            self._read(candidates).filter(self._id.isNotNull()).groupBy(bucket_col)
        )
        overlapped, segments = [], []
        for bucket, max_id, row_count in buckets.agg(
            F.max(self._id), count("*")
        ).collect():
            segments.append((max_id, row_count))
            if bucket < len(large_files) and max_id >= large_files[bucket].low:
                overlapped.append(large_files[bucket])
                segments.append((large_files[bucket].high, large_files[bucket].keyed))
        find_gap = partial(
            bisect_left,
            sorted(file.high for file in set(large_files) - set(overlapped)),
        )
        gap_sizes, to_rewrite = Counter(), []
        for max_id, row_count in segments:
            gap_sizes[find_gap(max_id)] += row_count
        for file in (*candidates, *overlapped):
            if (
                find_gap(file.low) == (gap := find_gap(file.high))
                and gap_sizes[gap] == file.keyed
            ):
                del gap_sizes[gap]
            else:
                to_rewrite.append(file)
        return to_rewrite, [row_count for _, row_count in sorted(gap_sizes.items())]

    def _cuts(self, df: DataFrame, gap_sizes: Sequence[int]) -> list[int]:
        """Return each output file's max id. Every gap ends at one, so no file spans two gaps."""
        fractions, offset, total_rows = [], 0, sum(gap_sizes)
        for gap_size in gap_sizes:
            num_files = ceil(gap_size / self._target)
            fractions += (
                (offset + Fraction(gap_size * (i + 1), num_files)) / total_rows
                for i in range(num_files)
            )
            offset += gap_size
        return (
            sorted(set(compute_key_quantiles(df.select(self._id).dropna(), fractions)))
            if fractions
            else []
        )

    def _after(self, boundaries: Sequence[int]) -> Column:
        return IdRanges(tuple(boundaries)).number(self._id)

    def _is_small(self, file: _FileStats) -> bool:
        return file.rows < self._target // 2

    def _read(self, file_stats: Sequence[_FileStats]) -> DataFrame:
        return self._base.read(self._table, [file.path for file in file_stats])


def _select_non_overlapping_files(candidates: Sequence[_FileStats]) -> list[_FileStats]:
    """Select as many files as possible with non-overlapping id ranges, in ascending id order."""
    selected = []
    for file in sorted(candidates, key=lambda f: (f.high, -f.low, f.path)):
        if not selected or selected[-1].high < file.low:
            selected.append(file)
    return selected

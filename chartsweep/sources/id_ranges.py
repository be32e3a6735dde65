"""Range partitioning of integer ids into ``range_no=<number>`` partition folders."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, substring_index, when

from chartsweep.operators.joins import Span
from chartsweep.sources import files

RANGE_COL = "range_no"

# Range number for rows with a null id.
NO_RANGE = -1

_RANGE_FOLDER_PATTERN = re.compile(f"/{RANGE_COL}=(-?[0-9]+)$")


@dataclass(frozen=True)
class IdRanges:
    """Ascending range boundaries. An id's range number is the count of ``cuts`` less than it."""

    cuts: tuple[int, ...]

    def number(self, id_col: Column) -> Column:
        """Return each id's range number using binary search, or ``NO_RANGE`` for a null id."""
        boundaries = from_json(lit(str(list(self.cuts))), "array<bigint>")
        strides = [1 << power for power in range(len(self.cuts).bit_length(), -1, -1)]

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) < id_col, index + stride
            ).otherwise(index)

        range_number = aggregate(lit(strides), lit(0), search_step)
        return when(id_col.isNull(), NO_RANGE).otherwise(range_number).alias(RANGE_COL)

    def numbers_of(self, keys: DataFrame | None, span: Span) -> set[int]:
        """Return the range numbers containing ``keys``, or overlapping ``span`` if it is ``None``.

        A span within one range, such as that of a single id, does not trigger a Spark job.
        """
        first, last = (
            (bisect_left(self.cuts, bound) for bound in span)
            if span
            else (0, len(self.cuts))
        )
        if keys is None or first == last:
            return set(range(first, last + 1))
        range_numbers_df = keys.dropna().select(self.number(keys[0])).distinct()
        return {range_number for (range_number,) in range_numbers_df.collect()}


def parse_range_number(folder: str) -> int | None:
    """Return the range number in a folder's path, or ``None`` if it is not a range partition."""
    match = _RANGE_FOLDER_PATTERN.search(folder)
    return match and int(match[1])


def with_range_partition(
    scan_df: DataFrame, paths: Iterable[str]
) -> tuple[DataFrame, list[str]]:
    """Return a scan of ``paths`` and the partition columns that keep each row in its partition.

    There are no partition columns if no file is in a range partition. Otherwise the range column
    is added, with the value ``none`` for unpartitioned rows.
    """
    if all(parse_range_number(files.parent(path)) is None for path in paths):
        return scan_df, []
    return scan_df.withColumn(RANGE_COL, stored_range_column()), [RANGE_COL]


def stored_range_column() -> Column:
    """Return the range partition value from each row's file path, as a string."""
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    range_number = when(
        folder.startswith(f"{RANGE_COL}="), substring_index(folder, "=", -1)
    )
    return range_number.otherwise("none")

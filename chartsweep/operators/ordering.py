"""Global ranks and running totals without a single-partition sort.

Rows are range-partitioned into roughly equal partitions, regardless of the value distribution.
Each partition is numbered or summed independently, then offset by the total of the preceding
partitions. The partitions are materialized because Spark resamples the boundaries for every range
partitioning. Only one row per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, zeroifnull

from chartsweep.sources.scratch import pin

_PARTITION_COLUMN = "_slice"

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_IN_PARTITION_SQL = f"monotonically_increasing_id() & {2**33 - 1}"


def rank_rows(
    df: DataFrame,
    order: Sequence[str],
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``rank``, the zero-based position of each row in ``order``, which must be unique.

    ``row_filter`` is applied to the sorted partitions before they are materialized, and may drop
    any row except the last of each partition. The remaining rows keep their unfiltered rank.
    """
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    numbered_df = sorted_df.selectExpr("*", f"{_ROW_IN_PARTITION_SQL} AS rank")
    partitioned_df = pin(row_filter(numbered_df) if row_filter else numbered_df)
    (partition_sizes,) = _aggregate_per_partition(partitioned_df, ["max(rank) + 1"])
    return partitioned_df.withColumn(
        "rank", col("rank") + _sum_preceding_partitions(partition_sizes)
    ).drop(_PARTITION_COLUMN)


def add_running_totals(
    df: DataFrame, order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum of each integer weight over preceding rows in ``order``.

    ``order`` must be unique. A null weight counts as 0.
    """
    partitioned_df = pin(_range_partition(df, order))
    partition_sums = _aggregate_per_partition(
        partitioned_df, [f"coalesce(sum({weight}), 0)" for weight in weights]
    )
    preceding_window = (
        Window.partitionBy(_PARTITION_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{weight}_before": _sum_preceding_partitions(weight_sums)
        + zeroifnull(F.sum(weight).over(preceding_window))
        for weight, weight_sums in zip(weights, partition_sums)
    }
    if len(partition_sums[0]) > 1:
        # Use one task per range partition; hashing the ids would assign several to some tasks.
        partitioned_df = partitioned_df.repartitionById(
            len(partition_sums[0]), _PARTITION_COLUMN
        )
    return partitioned_df.withColumns(running_totals).drop(_PARTITION_COLUMN)


def take_top_rows(
    df: DataFrame, order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, with a one-based row number in ``place``.

    Each task keeps only its top ``limit`` rows, so the window processes at most that many.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("place", row_number)


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        _PARTITION_COLUMN, spark_partition_id()
    )


def _aggregate_per_partition(
    partitioned_df: DataFrame, agg_exprs: Sequence[str]
) -> list[tuple[int, ...]]:
    """Return the per-partition values of each SQL aggregate, in partition order."""
    values_by_partition = {}
    # Each partition is written to its own files, and a single partition needs no offset.
    if len(partitioned_df.inputFiles()) > 1:
        aggregated_df = partitioned_df.groupBy(_PARTITION_COLUMN).agg(
            *map(expr, agg_exprs)
        )
        values_by_partition = {
            partition_id: values for partition_id, *values in aggregated_df.collect()
        }
    partition_ids = range(max(values_by_partition, default=0) + 1)
    return list(
        zip(
            *(
                values_by_partition.get(partition_id, [0] * len(agg_exprs))
                for partition_id in partition_ids
            )
        )
    )


def _sum_preceding_partitions(partition_totals: Sequence[int]) -> Column:
    """Return a column that sums ``partition_totals`` over the partitions before the row's own."""
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(partition_totals, initial=0)
    )
    return expr(f"array({offsets_sql})[{_PARTITION_COLUMN}]")

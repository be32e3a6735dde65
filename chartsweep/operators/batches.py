"""Split key sets into batches. Batching is rank-based, so id gaps do not affect batch size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, least, lit

from chartsweep.operators.joins import join_lookup, repartition_for_fanout
from chartsweep.operators.ordering import rank_rows, add_running_totals
from chartsweep.operators.ranges import HI, LO, POINT, sweep_ranges
from chartsweep.sources.scratch import pin

_BATCHES_PER_CHUNK = 10_000


def get_batch_number(position_col: str, size: int | Column) -> Column:
    """Return the zero-based batch number of ``position_col`` for batches of ``size``."""
    if isinstance(size, int) and size < 1:
        raise ValueError(f"The batch size must be at least 1, not {size}")
    return call_function("div", col(position_col), lit(size).cast("bigint"))


def assign_batches(keys: DataFrame, size: int = 100) -> DataFrame:
    """Add ``batch_no`` to a single-column key set, filling batches of ``size`` in key order."""
    batch_no = get_batch_number("rank", size).alias("batch_no")
    return rank_rows(keys, keys.columns).select(*keys.columns, batch_no)


def compute_batch_bounds(
    batched_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return the ``documents`` count, ``extra_aggs`` and first and last key per ``batch_no``."""
    return batched_df.groupBy("batch_no").agg(
        count("*").alias("documents"),
        *extra_aggs,
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
    )


def add_batch_progress(
    bounds_df: DataFrame, size: int | Column, done_offset: int = 0
) -> DataFrame:
    """Add ``done``, the cumulative document count at the end of each batch.

    All preceding batches are full, so no window function is needed.
    """
    return bounds_df.withColumn(
        "done", col("batch_no") * size + col("documents") + done_offset
    )


def build_balanced_batches(
    weighted_df: DataFrame, key: str, weight: str, target_weight: int
) -> DataFrame:
    """Group ascending keys into ranges of roughly ``target_weight``, never splitting a key."""
    batch_no = get_batch_number(f"{weight}_before", target_weight)
    batched_df = add_running_totals(weighted_df, [key], [weight]).withColumn(
        "batch_no", batch_no
    )
    return compute_batch_bounds(batched_df, key, F.sum(weight).alias(weight))


def split_ranges_into_batches(
    ranges: DataFrame, keys: DataFrame, size: str
) -> DataFrame:
    """Split each range's keys into non-empty batches, sized by the column named ``size``.

    Adds ``total`` and the columns of ``compute_batch_bounds``. A batch is a contiguous interval of
    ranks, so only its first and last keys are looked up and the cost scales with the batch count.
    """
    (key,) = keys.columns
    sweep_df = pin(sweep_ranges(ranges, keys.withColumn("rank", lit(1)), key, ["rank"]))
    rank = col("rank_before")
    is_key = col("side") == POINT
    rank_intervals = (
        sweep_df.filter(~is_key)
        .groupBy(LO, HI)
        .agg(F.min(rank).alias("_start"), (F.max(rank) - F.min(rank)).alias("total"))
        .filter("total > 0")
    )
    batches = _explode_batches(
        join_lookup(ranges, rank_intervals, LO, HI, how="inner"), size
    )
    batch_offset = col("batch_no") * col(size)
    document_count = least(col(size), col("total") - batch_offset)
    first_rank = col("_start") + batch_offset
    batches = batches.withColumns(
        {
            "documents": document_count,
            "_first": first_rank,
            "_last": first_rank + document_count - 1,
        }
    )
    for bound in ("first", "last"):
        keys_by_rank = sweep_df.filter(is_key).select(
            rank.alias(f"_{bound}"), col(key).alias(f"{bound}_{key}")
        )
        batches = join_lookup(batches, keys_by_rank, f"_{bound}")
    return batches.drop("_start", "_first", "_last")


def _explode_batches(ranges: DataFrame, size: str) -> DataFrame:
    """Explode ranges to one row per ``batch_no``, in chunks to spread long ranges across tasks."""
    last_batch_sql = f"(total - 1) div {size}"
    chunks_sql = f"explode(sequence(0L, {last_batch_sql}, {_BATCHES_PER_CHUNK}L))"
    batches_sql = f"explode(sequence(_chunk, least(_chunk + {_BATCHES_PER_CHUNK - 1}, {last_batch_sql})))"
    chunked_df = repartition_for_fanout(
        ranges.withColumn("_chunk", expr(chunks_sql)), *ranges.columns, "_chunk"
    )
    return chunked_df.withColumn("batch_no", expr(batches_sql)).drop("_chunk")

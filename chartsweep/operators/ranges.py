"""Interval queries over integer points and inclusive ranges, without a range join.

Ranges have the columns ``lo`` and ``hi``; null or reversed bounds cover nothing. Ranges may be
nested, duplicated or span the whole 64-bit id space. A ``BETWEEN`` join would be a nested loop
join, and even a bucketed one emits a row for every point and covering range. Two techniques avoid
that:

* A **sweep line** sorts points and range bounds together. The sum over a range is then the
  difference of two running totals.
* **Aligned blocks** tile each range with at most 30 blocks of each size 1, 16, 256 and so on.
  Ranges are pre-aggregated per block, and a point falls in exactly one block of each size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from chartsweep.operators.joins import (
    detached,
    join_lookup,
    shuffled,
    make_span,
    union_all,
    filter_to_span,
)
from chartsweep.operators.ordering import rank_rows, add_running_totals
from chartsweep.sources.scratch import pin

LO, HI = "lo", "hi"

# Sweep event types. At the same position, a point sorts after range starts and before range ends.
START, POINT, END = -1, 0, 1

_RADIX_BITS = 4
_SHIFTS = range(0, 64, _RADIX_BITS)
_BLOCK = ("_shift", "_block")

# Maximum number of blocks that Spark is allowed to consider for a broadcast join.
_FEW_BLOCKS = 500_000


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Drop ranges with null or reversed bounds."""
    return ranges.filter(col(LO) <= col(HI))


def sweep_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return sweep events for points and distinct range bounds, with running weight totals.

    ``points`` must be unique on ``by`` and ``key``. The ``side`` column holds the event type.
    """
    bound_structs = array(
        struct(col(LO).alias(key), lit(START).alias("side")),
        struct(col(HI).alias(key), lit(END).alias("side")),
    )
    bound_events = (
        filter_valid_ranges(ranges)
        .select(*by, LO, HI)
        .distinct()
        .select("*", inline(bound_structs))
    )
    events = union_all(
        [bound_events, points.select(*by, key, lit(POINT).alias("side"), *weights)]
    )
    return add_running_totals(events, [*by, key, "side", LO, HI], weights)


def add_range_totals(
    ranges: DataFrame, points: DataFrame, key: str, weights: Sequence[str]
) -> DataFrame:
    """Add each weight's sum over the points in each range; ``points`` must be unique on ``key``."""
    totals = _diff_running_totals(sweep_ranges(ranges, points, key, weights), weights)
    return join_lookup(ranges, totals, LO, HI).fillna(0, list(weights))


def add_span_totals(
    ranges: DataFrame, spans: DataFrame, first: str, last: str, weight: str
) -> DataFrame:
    """Add to each range the total ``weight`` of the spans it fully contains.

    Joining on a range's blocks finds the spans that end in the range; a sweep within each block
    then keeps those that also start in it.
    """
    range_blocks = pin(_split_into_aligned_blocks(ranges.select(LO, HI).distinct()))
    spans_by_end_block = _join_points_to_blocks(
        spans, last, range_blocks.select(*_BLOCK).distinct()
    )
    start_weights = spans_by_end_block.groupBy(*_BLOCK, first).agg(
        F.sum(weight).alias(weight)
    )
    totals = _diff_running_totals(
        sweep_ranges(range_blocks, start_weights, first, [weight], by=_BLOCK), [weight]
    )
    return join_lookup(ranges, totals, LO, HI).fillna(0, [weight])


def aggregate_covering_ranges(
    points: DataFrame,
    key: str,
    ranges: DataFrame,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per covered point, with ``aggregates`` over the ranges that cover it.

    ``points`` must be unique on ``by`` and ``key``, and only ranges with the same ``by`` values
    match. Aggregation runs in two stages, so each aggregate must be able to merge its own partial
    results, as ``sum("n").alias("n")`` can.
    """
    blocks = pin(
        _split_into_aligned_blocks(ranges)
        .groupBy(*map(detached, by), *_BLOCK)
        .agg(*aggregates)
    )
    return (
        _join_points_to_blocks(points.select(*by, key), key, blocks, by)
        .groupBy(*by, key)
        .agg(*aggregates)
    )


def merge_ranges(ranges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent ranges per ``by`` group, with their count in ``ranges``."""
    # The exclusive upper bound is hi + 1, which can overflow a 64-bit integer.
    lo = col(LO).cast("decimal(20,0)")
    hi_exclusive = col(HI).cast("decimal(19,0)") + 1
    bound_structs = array(
        struct(lo.alias("at"), lit(1).alias("opened"), lit(1).alias("depth")),
        struct(
            hi_exclusive.alias("at"), lit(0).alias("opened"), lit(-1).alias("depth")
        ),
    )
    order = [*by, "at"]
    deltas = (
        filter_valid_ranges(ranges)
        .select(*by, inline(bound_structs))
        .groupBy(*order)
        .agg(F.sum("opened").alias("opened"), F.sum("depth").alias("depth"))
    )
    sweep_df = add_running_totals(deltas, order, ["opened", "depth"])
    # The overlap depth rises from zero at a merged range's start and returns to zero at its end.
    boundaries = sweep_df.filter("depth_before = 0 OR depth_before + depth = 0")
    return (
        rank_rows(boundaries.select(*order, "opened_before"), order)
        .groupBy(*by, expr("rank div 2").alias("_merged"))
        .agg(
            F.min("at").cast("bigint").alias(LO),
            (F.max("at") - 1).cast("bigint").alias(HI),
            (F.max("opened_before") - F.min("opened_before")).alias("ranges"),
        )
        .drop("_merged")
    )


def collapse_runs_to_ranges(
    points: DataFrame, key: str, selected_col: str
) -> DataFrame:
    """Return the fewest ranges that cover exactly the points where ``selected_col`` is true.

    The ``points`` column holds the number of points in each range.
    """
    flagged_df = points.select(key, (~col(selected_col)).cast("int").alias("skipped"))
    return (
        add_running_totals(flagged_df, [key], ["skipped"])
        .filter("skipped = 0")
        .groupBy("skipped_before")
        .agg(F.min(key).alias(LO), F.max(key).alias(HI), F.count("*").alias("points"))
        .drop("skipped_before")
    )


def _diff_running_totals(sweep_df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Subtract the running totals at each range's start from those at its end."""
    signed_sums = (
        F.sum(col("side") * col(f"{weight}_before")).alias(weight) for weight in weights
    )
    return sweep_df.filter(col("side") != POINT).groupBy(LO, HI).agg(*signed_sums)


def _contained_block_bounds_sql(shift: str) -> tuple[str, str]:
    """Return SQL for the first and last block of ``2 ** shift`` ids fully contained in a range."""
    mask = f"(shiftleft(1L, {shift}) - 1)"
    return (
        f"shiftright(bigint({LO}), {shift}) + if(({LO} & {mask}) = 0, 0, 1)",
        f"shiftright(bigint({HI}), {shift}) - if(({HI} & {mask}) = {mask}, 0, 1)",
    )


def _split_into_aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into the maximal aligned blocks that tile it, one row per block."""
    first_block, last_block = _contained_block_bounds_sql("_shift")
    first_parent, last_parent = _contained_block_bounds_sql(f"_shift + {_RADIX_BITS}")
    sibling_mask = (1 << _RADIX_BITS) - 1
    # Only siblings of the first and last block can have a parent that extends outside the range.
    candidates_sql = f"""if(_last <= (_first | {sibling_mask}), sequence(_first, _last),
        concat(sequence(_first, _first | {sibling_mask}), sequence(_last & ~{sibling_mask}, _last)))"""
    parent_contained_sql = f"""_shift < {_SHIFTS[-1]}
        AND shiftright(_block, {_RADIX_BITS}) BETWEEN {first_parent} AND {last_parent}"""
    return (
        filter_valid_ranges(ranges)
        .withColumn("_shift", _explode_shifts(_SHIFTS))
        .withColumns({"_first": expr(first_block), "_last": expr(last_block)})
        .filter("_first <= _last")
        .withColumn("_block", explode(expr(candidates_sql)))
        .filter(f"NOT ({parent_contained_sql})")
        .drop("_first", "_last")
    )


def _join_points_to_blocks(
    points: DataFrame, key: str, blocks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the blocks that contain it; ``blocks`` has one row per block.

    Only long ranges have large blocks, so most block sizes have few rows. Those sizes are
    materialized separately so that Spark can broadcast them; the rest use a shuffle join.
    """
    shift_stats = (
        blocks.groupBy("_shift")
        .agg(F.count("*"), F.min("_block"), F.max("_block"))
        .collect()
    )
    block_counts = {shift: count for shift, count, _, _ in shift_stats}
    min_key = min((first << shift for shift, _, first, _ in shift_stats), default=None)
    max_key = max(
        (((last + 1) << shift) - 1 for shift, _, _, last in shift_stats), default=None
    )
    candidate_points = filter_to_span(points, key, make_span(min_key, max_key))

    def join_blocks(block_subset: DataFrame, shifts: Sequence[int]) -> DataFrame:
        block = expr(f"shiftright(bigint({key}), _shift)")
        probe_df = candidate_points.withColumn(
            "_shift", _explode_shifts(shifts)
        ).withColumn("_block", block)
        # Blocks compress so well that Spark would mistake millions of them for a small table.
        if sum(block_counts.get(shift, 0) for shift in shifts) > _FEW_BLOCKS:
            block_subset = shuffled(block_subset)
        # Spark's size estimate for the probe side ignores the explode. A left outer join prevents
        # broadcasting that side, and the null-safe filter stops it becoming an inner join.
        joined_df = join_lookup(
            probe_df, block_subset.withColumn("_found", col("_shift")), *by, *_BLOCK
        )
        return joined_df.filter("_found <=> _shift").drop("_found")

    shifts = sorted(block_counts, key=block_counts.get)
    num_broadcast_shifts = sum(
        total <= _FEW_BLOCKS for total in accumulate(map(block_counts.get, shifts))
    )
    if num_broadcast_shifts in (0, len(shifts)):
        return join_blocks(blocks, shifts or [0])
    is_broadcastable = col("_shift").isin(shifts[:num_broadcast_shifts])
    return join_blocks(
        pin(blocks.filter(is_broadcastable)), shifts[:num_broadcast_shifts]
    ).unionByName(
        join_blocks(blocks.filter(~is_broadcastable), shifts[num_broadcast_shifts:])
    )


def _explode_shifts(shifts: Sequence[int]) -> Column:
    return expr(f"explode(array({', '.join(map(str, shifts))}))")

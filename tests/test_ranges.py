"""Check ranking, batching and range operators against brute-force results across many partitions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chartsweep.operators import batches, keys, ranges
from chartsweep.operators.ordering import rank_rows, add_running_totals
from tests.databases import HIGHEST, LOWEST
from tests.support import NO_PARTITION_COALESCING, to_multiset, configured, create_df

RANGE_SCHEMA = "id bigint, lo bigint, hi bigint"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, NO_PARTITION_COALESCING):
        yield


def position(rng):
    """Return a random integer at or near a block boundary (of varying block size) or a bigint limit."""
    centre = rng.choice([LOWEST, -(2**60), -256, 0, 16, 4096, 2**32, 2**60, HIGHEST])
    return max(LOWEST, min(HIGHEST, centre + rng.choice([-1, 0, rng.randint(-40, 40)])))


@pytest.fixture(params=[1, 2])
def case(request):
    rng = random.Random(request.param)
    points = sorted({position(rng) for _ in range(400)})
    bounds = [(position(rng), position(rng)) for _ in range(150)]
    bounds += [
        (LOWEST, HIGHEST),
        (HIGHEST, HIGHEST),
        (None, 5),
        (5, None),
        *bounds[:20],
    ]
    return points, [(range_id, *pair) for range_id, pair in enumerate(bounds)]


def points_in_range(points, lo, hi):
    return [] if None in (lo, hi) else [point for point in points if lo <= point <= hi]


def test_ranks_and_running_totals(spark, case):
    points, _ = case
    weights = [None if point % 5 == 0 else point % 7 - 3 for point in points]
    df = create_df(
        spark, "point bigint, weight int", list(zip(points, weights))
    ).repartition(5)
    ranks = to_multiset(rank_rows(df, ["point"]), "rank", "point")
    running_totals = to_multiset(
        add_running_totals(df, ["point"], ["weight"]), "point", "weight_before"
    )
    assert ranks == Counter(enumerate(points))
    assert running_totals == Counter(
        zip(points, accumulate((w or 0 for w in weights), initial=0))
    )


@pytest.mark.parametrize("few_blocks", [0, 200, 10**6])
def test_aggregate_covering_ranges(spark, case, monkeypatch, few_blocks):
    monkeypatch.setattr(ranges, "_FEW_BLOCKS", few_blocks)
    points, range_rows = case
    covering_ids = {
        p: [
            range_id
            for range_id, *bounds in range_rows
            if points_in_range([p], *bounds)
        ]
        for p in points
    }
    covered_df = ranges.aggregate_covering_ranges(
        create_df(spark, "point bigint", points),
        "point",
        create_df(spark, RANGE_SCHEMA, range_rows).withColumn("n", lit(1)),
        [F.sum("n").alias("n"), F.min("id").alias("id")],
    )
    assert to_multiset(covered_df) == Counter(
        (p, len(ids), min(ids)) for p, ids in covering_ids.items() if ids
    )


def test_range_totals(spark, case):
    points, range_rows = case
    weighted_df = create_df(
        spark, "point bigint, weight int", [(point, point % 9) for point in points]
    )
    totals_df = ranges.add_range_totals(
        create_df(spark, RANGE_SCHEMA, range_rows), weighted_df, "point", ["weight"]
    )
    expected = (
        (range_id, sum(p % 9 for p in points_in_range(points, *bounds)))
        for range_id, *bounds in range_rows
    )
    assert to_multiset(totals_df, "id", "weight") == Counter(expected)


def test_span_totals(spark, case):
    points, range_rows = case
    spans = [
        (a, b, 3) for step in (0, 1, 7, 60) for a, b in zip(points, points[step:])
    ] * 2
    weighted_df = create_df(spark, "a bigint, b bigint, weight int", spans)
    totals_df = ranges.add_span_totals(
        create_df(spark, RANGE_SCHEMA, range_rows), weighted_df, "a", "b", "weight"
    )
    expected = (
        (
            range_id,
            sum(
                weight
                for a, b, weight in spans
                if len(points_in_range([a, b], *bounds)) == 2
            ),
        )
        for range_id, *bounds in range_rows
    )
    assert to_multiset(totals_df, "id", "weight") == Counter(expected)


def test_split_ranges_into_batches(spark, case, monkeypatch):
    monkeypatch.setattr(batches, "_BATCHES_PER_CHUNK", 7)
    points, range_rows = case
    ranges_df = create_df(spark, RANGE_SCHEMA, range_rows).withColumn(
        "size", expr("id % 4 * 5 + 1")
    )
    batches_df = batches.split_ranges_into_batches(
        ranges_df, create_df(spark, "key bigint", points), "size"
    )
    expected = Counter()
    for range_id, *bounds in range_rows:
        covered = points_in_range(points, *bounds)
        batch_size = range_id % 4 * 5 + 1
        for start in range(0, len(covered), batch_size):
            batch = covered[start : start + batch_size]
            expected[
                range_id,
                start // batch_size,
                len(batch),
                batch[0],
                batch[-1],
                len(covered),
            ] += 1
    assert (
        to_multiset(
            batches_df, "id", "batch_no", "documents", "first_key", "last_key", "total"
        )
        == expected
    )


def test_merges_overlapping_and_adjacent_ranges(spark):
    rng = random.Random(3)
    starts = [(rng.randrange(2), position(rng)) for _ in range(300)]
    range_rows = [
        (group, lo, min(HIGHEST, lo + rng.randrange(4))) for group, lo in starts
    ]
    expected = []
    for group, lo, hi in sorted(range_rows):
        if expected and expected[-1][0] == group and lo <= expected[-1][2] + 1:
            _, prev_lo, prev_hi, count = expected.pop()
            expected.append((group, prev_lo, max(prev_hi, hi), count + 1))
        else:
            expected.append((group, lo, hi, 1))
    merged_df = ranges.merge_ranges(
        create_df(spark, RANGE_SCHEMA, [*range_rows, (0, 9, 1), (0, None, 1)]), ["id"]
    )
    assert to_multiset(merged_df) == Counter(expected)


def test_runs_split_on_unselected_points_but_not_on_gaps(spark, case):
    points, _ = case
    flagged_points = [(point, point % 4 > 0) for point in points]
    runs = [
        list(run)
        for is_selected, run in groupby(points, lambda point: point % 4 > 0)
        if is_selected
    ]
    ranges_df = ranges.collapse_runs_to_ranges(
        create_df(spark, "p bigint, chosen boolean", flagged_points), "p", "chosen"
    )
    assert to_multiset(ranges_df) == Counter(
        (run[0], run[-1], len(run)) for run in runs
    )


def test_batches_are_filled_regardless_of_key_gaps(spark):
    keys_df = create_df(spark, "id bigint", [HIGHEST, 7, LOWEST, 9, 1000])
    bounds_df = batches.compute_batch_bounds(batches.assign_batches(keys_df, 2), "id")
    expected = [(0, 2, LOWEST, 7, 2), (1, 2, 9, 1000, 4), (2, 1, HIGHEST, HIGHEST, 5)]
    assert to_multiset(batches.add_batch_progress(bounds_df, 2)) == Counter(expected)
    with pytest.raises(ValueError, match="at least 1"):
        batches.assign_batches(keys_df, 0)


def test_oversized_key_is_not_split_and_skips_batch_numbers(spark):
    weighted_df = create_df(
        spark, "id bigint, rows int", [(1, 4), (2, 25), (3, 1), (4, 9)]
    )
    batches_df = batches.build_balanced_batches(weighted_df, "id", "rows", 10)
    assert to_multiset(batches_df) == Counter(
        [(0, 2, 29, 1, 2), (2, 1, 1, 3, 3), (3, 1, 9, 4, 4)]
    )


def test_key_selection_batching_and_quantiles(spark):
    root_df = create_df(spark, "id bigint", [1, 2, 5, 8, 9])
    assert to_multiset(keys.select_key_range(root_df, "id", 2, 8)) == Counter([2, 5, 8])
    assert keys.select_key_range(root_df, "id", 8, 2).isEmpty()
    assert keys.select_key_range(root_df, "id", None, 8).isEmpty()
    pending_df = keys.drain_keys(
        root_df, create_df(spark, "id bigint", [1, 1, None, 7])
    )
    assert to_multiset(keys.next_batch(pending_df, 2)) == Counter([(2, 1), (5, 2)])
    assert keys.compute_key_quantiles(
        root_df, [Fraction(0), Fraction(1, 4), Fraction(1)]
    ) == [1, 2, 9]

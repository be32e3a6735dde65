"""Query the code lookup table for valid codes, their validity periods and their descriptions.

Codes are matched exactly. A row is *active* if it has no termination date and ``invalid`` is 0,
regardless of its start date. It is *in effect* from its start date (inclusive) to its termination
date (exclusive), provided ``invalid`` is 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from chartsweep.operators.asof import BEGINNING, FOREVER, SINCE_COLUMN
from chartsweep.operators.joins import distinct_keys, join_lookup
from chartsweep.operators.ranges import HI, LO, aggregate_covering_ranges
from chartsweep.sources.scratch import pin

CODE_COLUMN = "diagnosis_code"


def is_active() -> Column:
    """Return a predicate for active lookup rows, which can be null when ``invalid`` is null."""
    return col("termination_date").isNull() & (col("invalid") == 0)


def filter_active_codes(codes: DataFrame) -> DataFrame:
    """Return the active rows unchanged, without deduplicating them."""
    return codes.filter(is_active())


def _description_struct() -> Column:
    """Build a struct of start date and description. Its maximum selects among overlapping rows."""
    description = coalesce("long_desc", "short_desc", lit(""))
    return struct("start_date", description.alias("description"))


def get_current_descriptions(codes: DataFrame) -> DataFrame:
    """Return each active code's ``description`` from its active row with the latest start date."""
    latest_description = F.max(_description_struct())["description"]
    return (
        filter_active_codes(codes)
        .groupBy(CODE_COLUMN)
        .agg(latest_description.alias("description"))
    )


def _add_validity_periods(codes: DataFrame) -> DataFrame:
    """Add ``starts`` and ``ends`` as epoch days. Both are null for rows that are never in effect."""
    start_day = unix_date("start_date")
    end_day = coalesce(unix_date("termination_date"), lit(FOREVER))
    is_valid = (col("invalid") == 0) & (start_day < end_day)
    return codes.withColumns(
        {"starts": when(is_valid, start_day), "ends": when(is_valid, end_day)}
    )


def build_validity_timeline(codes: DataFrame) -> DataFrame:
    """Build a ``join_asof`` timeline of each code's ``in_effect`` status, starting at ``BEGINNING``."""
    boundary_events = (
        f"stack(3, {BEGINNING}, 0, starts, 1, ends, -1) AS ({SINCE_COLUMN}, change)"
    )
    return (
        _add_validity_periods(codes)
        .selectExpr(CODE_COLUMN, boundary_events)
        .filter(col(SINCE_COLUMN) < FOREVER)
        .groupBy(CODE_COLUMN, SINCE_COLUMN)
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "rows",
            F.sum("change").over(Window.partitionBy(CODE_COLUMN).orderBy(SINCE_COLUMN)),
        )
        .filter(f"{SINCE_COLUMN} = {BEGINNING} OR (rows > 0) != (rows - change > 0)")
        .selectExpr(CODE_COLUMN, SINCE_COLUMN, "rows > 0 AS in_effect")
    )


def build_description_timeline(codes: DataFrame) -> DataFrame:
    """Build a ``join_asof`` timeline of each code's applicable ``start_date`` and ``description``.

    Among overlapping rows, the one that takes precedence can change only at a period boundary.
    The boundaries are therefore numbered, and each period is a candidate for the index range it
    covers.
    """
    periods = _add_validity_periods(codes).filter("starts IS NOT NULL")
    boundaries = distinct_keys(
        periods, CODE_COLUMN, explode(array("starts", "ends")).alias(SINCE_COLUMN)
    )
    window = Window.partitionBy(CODE_COLUMN).orderBy(SINCE_COLUMN)
    boundaries = pin(boundaries.withColumn("step", row_number().over(window)))
    for day_column, bound_column, index_expr in (
        ("starts", LO, "step"),
        ("ends", HI, "step - 1"),
    ):
        indices = boundaries.selectExpr(
            CODE_COLUMN,
            f"{SINCE_COLUMN} AS {day_column}",
            f"{index_expr} AS {bound_column}",
        )
        periods = join_lookup(periods, indices, CODE_COLUMN, day_column)
    ranges = periods.select(CODE_COLUMN, LO, HI, _description_struct().alias("wording"))
    boundaries = boundaries.filter(col(SINCE_COLUMN) < FOREVER)
    descriptions = aggregate_covering_ranges(
        boundaries,
        "step",
        ranges,
        [F.max("wording").alias("wording")],
        by=[CODE_COLUMN],
    )
    return boundaries.join(descriptions, [CODE_COLUMN, "step"], "left").select(
        CODE_COLUMN, SINCE_COLUMN, "wording.*"
    )


def find_period_conflicts(codes: DataFrame) -> DataFrame:
    """Return the codes whose validity periods have invalid dates, overlaps or gaps."""
    # Pre-aggregate by code and start day to bound each window partition to one row per calendar day.
    periods_by_start = (
        _add_validity_periods(codes.filter("invalid = 0"))
        .groupBy(CODE_COLUMN, "starts")
        .agg(count("*").alias("rows"), F.max("ends").alias("ends"))
    )
    window = Window.partitionBy(CODE_COLUMN).orderBy("starts")
    window_columns = {
        "covered_until": F.max("ends").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_start": lead("starts").over(window),
    }
    overlap_condition = "starts IS NOT NULL AND (rows > 1 OR covered_until > starts OR next_start < ends)"
    return (
        periods_by_start.withColumns(window_columns)
        .groupBy(CODE_COLUMN)
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(if(starts IS NULL, rows, 0)) AS unusable_rows"),
            expr(f"sum(if({overlap_condition}, rows, 0)) AS overlapping_rows"),
            expr("sum(greatest(bigint(starts) - covered_until, 0)) AS gap_days"),
        )
        .filter("unusable_rows > 0 OR overlapping_rows > 0 OR gap_days > 0")
    )


def diff_code_sets(codes: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Diff the code sets in effect on two dates into ``added``, ``removed`` and ``reworded`` codes."""

    def description_asof(as_of_date: date) -> Column:
        epoch_day = unix_date(lit(as_of_date))
        in_effect = (col("starts") <= epoch_day) & (epoch_day < col("ends"))
        text = coalesce("long_desc", lit("")).alias("text")
        return F.max(when(in_effect, struct("starts", text)))["text"]

    change_kind = (
        when(isnull("old_text"), "added")
        .when(isnull("new_text"), "removed")
        .otherwise("reworded")
    )
    return (
        _add_validity_periods(codes)
        .groupBy(CODE_COLUMN)
        .agg(
            description_asof(old_date).alias("old_text"),
            description_asof(new_date).alias("new_text"),
        )
        .filter("old_text IS DISTINCT FROM new_text")
        .select(CODE_COLUMN, change_kind.alias("change_kind"), "old_text", "new_text")
    )

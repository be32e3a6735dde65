"""As-of (point-in-time) joins, which look up the row in effect for a key on a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    unix_date,
)

from chartsweep.operators.joins import distinct_keys, join_lookup, union_all
from chartsweep.sources.scratch import pin_and_measure

SINCE_COLUMN = "since"

# Sentinel epoch days that sort before and after every valid date.
BEGINNING, FOREVER = -(2**31), 2**31 - 1

_MAX_SHORT_HISTORY = 32


def join_asof(
    facts: DataFrame, timeline: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Left-join each fact to the latest ``timeline`` row for its key on or before ``date_col``.

    ``timeline`` must be unique by key and ``since``, an epoch day as returned by ``unix_date``.
    Its other columns are added, and are null where no row matches. Facts are never dropped or
    duplicated, and a window partition holds at most two rows per calendar day, even for hot keys.
    """
    history_window = Window.partitionBy(key_col).orderBy(SINCE_COLUMN)
    periods, metrics = pin_and_measure(
        timeline.withColumns(
            {
                "_until": lead(SINCE_COLUMN, default=FOREVER).over(history_window),
                "_place": row_number().over(history_window),
            }
        ),
        longest=F.max("_place"),
    )
    facts = facts.withColumn("_day", unix_date(date_col))
    if (metrics["longest"] or 0) <= _MAX_SHORT_HISTORY:
        in_period = (col(SINCE_COLUMN) <= col("_day")) & (col("_day") < col("_until"))
        joined = join_lookup(facts, periods, key_col, where=in_period)
    else:
        daily_state = _forward_fill_timeline(
            distinct_keys(facts, key_col, "_day"),
            periods.select(*timeline.columns),
            key_col,
        )
        joined = join_lookup(facts, daily_state, key_col, "_day")
    return joined.drop(SINCE_COLUMN, "_until", "_place", "_day")


def _forward_fill_timeline(
    days: DataFrame, timeline: DataFrame, key_col: str
) -> DataFrame:
    """Forward-fill the timeline to each requested day, avoiding a slow range join on long histories."""
    state = struct(*(column for column in timeline.columns if column != key_col))
    events = union_all(
        [
            timeline.select(
                key_col, col(SINCE_COLUMN).alias("_day"), state.alias("_state")
            ),
            days.withColumn("_asked", lit(True)),
        ]
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy("_day", col("_asked").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = events.withColumn(
        "_state", last("_state", ignorenulls=True).over(running_window)
    )
    return filled.filter("_asked").select(key_col, "_day", "_state.*")


def join_nearest(
    facts: DataFrame, dates: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each fact to the nearest date for its key, choosing the earlier date on a tie.

    ``dates`` must contain distinct rows of ``key_col`` and one date column. Each date takes effect
    just after the midpoint between it and the previous date, which reduces this to an as-of join.
    """
    (lookup_date_col,) = (column for column in dates.columns if column != key_col)
    day = unix_date(lookup_date_col)
    previous_day = lag(day).over(Window.partitionBy(key_col).orderBy(lookup_date_col))
    since = coalesce(shiftright(previous_day + day, 1) + 1, lit(BEGINNING))
    return join_asof(facts, dates.withColumn(SINCE_COLUMN, since), key_col, date_col)

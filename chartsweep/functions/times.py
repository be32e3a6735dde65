"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, day, lit, lpad, minute, monthname, when, year


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the local time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def run_timestamp_literal(now: datetime | None = None) -> Column:
    """Return the run timestamp (default: now) as a literal, so all writes in the run share it."""
    return timestamp_ntz_literal(now or datetime.now())


def to_whole_seconds(timestamp: Column) -> Column:
    """Convert to whole seconds since year 1, an epoch chosen so truncation always rounds down."""
    return (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Count the second boundaries between ``start`` and ``end``, e.g. 1 for 14.9 s to 15.1 s."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def format_datetime(timestamp: Column) -> Column:
    """Format a timestamp like ``Nov  5 2022  1:04PM``, with a space-padded day and hour."""
    hour = F.hour(timestamp)
    return concat(
        monthname(timestamp),
        lpad(day(timestamp).cast("string"), 3, " "),
        lit(" "),
        lpad(year(timestamp).cast("string"), 4, "0"),
        lpad(((hour + 11) % 12 + 1).cast("string"), 3, " "),
        lit(":"),
        lpad(minute(timestamp).cast("string"), 2, "0"),
        when(hour < 12, "AM").otherwise("PM"),
    )

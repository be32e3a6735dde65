from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from chartsweep.functions import messages
from chartsweep.functions.text import ascii_upper, collapse_newlines, trim_whitespace
from chartsweep.functions.times import (
    elapsed_seconds,
    format_datetime,
    timestamp_ntz_literal,
    run_timestamp_literal,
)
from tests.support import to_multiset


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("2023-01-01 02:44:14.9", "2023-01-01 02:44:15.1", 1),
        ("2023-01-01 02:44:14.0", "2023-01-01 02:44:14.999999", 0),
        ("2023-01-01 02:44:15.1", "2023-01-01 02:44:14.9", -1),
        ("1969-12-31 23:59:59.9", "1970-01-01 00:00:00.1", 1),
        ("2021-03-14 01:30:00", "2021-03-14 03:30:00", 7200),
    ],
)
def test_elapsed_seconds_counts_boundaries(spark, start, end, seconds):
    timestamps = (
        timestamp_ntz_literal(datetime.fromisoformat(text)) for text in (start, end)
    )
    assert evaluate_column(spark, elapsed_seconds(*timestamps)) == seconds


@pytest.mark.parametrize(
    ("time", "text"),
    [
        (datetime(2022, 11, 25, 12, 4, 59), "Nov 25 2022 12:04PM"),
        (datetime(2022, 1, 5, 0, 0), "Jan  5 2022 12:00AM"),
        (datetime(2021, 3, 14, 2, 30), "Mar 14 2021  2:30AM"),
        (datetime(2021, 9, 30, 23, 59), "Sep 30 2021 11:59PM"),
    ],
)
def test_format_datetime_pads_with_spaces(spark, time, text):
    assert evaluate_column(spark, format_datetime(timestamp_ntz_literal(time))) == text


def test_run_timestamp_defaults_to_now_and_is_constant_across_evaluations(spark):
    earliest = datetime.now()
    now = run_timestamp_literal()
    latest = datetime.now()
    assert (
        earliest <= evaluate_column(spark, now) == evaluate_column(spark, now) <= latest
    )


def test_format_message_matches_render_message(spark):
    values = (None, -(2**63), 0)
    expected = "Total number of documents in range ((null) - -9223372036854775808) to delete:   0 "
    formatted = messages.format_message(
        messages.RANGE_TOTAL_TEMPLATE, *map(lit, values)
    )
    assert evaluate_column(spark, formatted) == expected
    assert messages.render_message(messages.RANGE_TOTAL_TEMPLATE, *values) == expected


def test_text_helpers_modify_only_target_characters(spark):
    cleaned_df = spark.range(1).select(
        trim_whitespace(lit("\xa0\t a \xa0b\n\r ")),
        collapse_newlines(lit("a\r\n\r\nb\nc")),
        ascii_upper(lit("größe")),
    )
    assert to_multiset(cleaned_df) == Counter([("a \xa0b\n", "a b c", "GRößE")])

"""Parse release notices: free text mixed with lines of the form ``<code> <description>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_substr,
    try_to_date,
    when,
)

from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.functions.text import WHITESPACE_CHARS, trim_whitespace
from chartsweep.operators.asof import join_nearest
from chartsweep.operators.joins import distinct_keys, join_lookup

# An uppercase letter and two digits, then optionally a dot and 1-4 digits or uppercase letters.
CODE_PATTERN = "[A-Z][0-9]{2}(?:[.][0-9A-Z]{1,4})?"

_CODE_LINE_PATTERN = f"(?s)^({CODE_PATTERN})[{WHITESPACE_CHARS}]+(.+)"

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_PATTERN = f"(?:{_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}"


def _is_code_line() -> Column:
    return trim_whitespace(col("line_text")).rlike(_CODE_LINE_PATTERN)


def parse_code_notice(lines: DataFrame) -> DataFrame:
    """Return one row per code line, with its code and verbatim ``description``."""
    text = trim_whitespace(col("line_text"))
    return lines.filter(_is_code_line()).select(
        "line_id",
        "file_name",
        regexp_extract(text, _CODE_LINE_PATTERN, 1).alias(CODE_COLUMN),
        regexp_extract(text, _CODE_LINE_PATTERN, 2).alias("description"),
    )


def announced_codes(lines: DataFrame) -> DataFrame:
    """Return one row per announced code, with the ``description`` from its last code line."""
    latest_description = max_by("description", "line_id").alias("description")
    return parse_code_notice(lines).groupBy(CODE_COLUMN).agg(latest_description)


def extract_effective_dates(lines: DataFrame) -> DataFrame:
    """Return the first date in each notice's free text, or null if that date is invalid.

    Notices that mention no date are omitted.
    """
    date_text = regexp_substr("line_text", lit(_DATE_PATTERN))
    first_date = try_to_date(min_by("written", "line_id"), "MMMM d, yyyy")
    return (
        lines.filter(~_is_code_line())
        .withColumn("written", date_text)
        .filter("written IS NOT NULL")
        .groupBy("file_name")
        .agg(first_date.alias("effective_date"))
    )


def find_start_date_mismatches(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare the effective date with the nearest lookup start date, per notice and code."""
    announced = distinct_keys(parse_code_notice(lines), "file_name", CODE_COLUMN)
    with_dates = join_lookup(announced, extract_effective_dates(lines), "file_name")
    matched = join_nearest(
        with_dates,
        distinct_keys(codes, CODE_COLUMN, "start_date"),
        CODE_COLUMN,
        "effective_date",
    )
    days_early = datediff("effective_date", "start_date")
    finding = (
        when(isnull("effective_date"), "undated")
        .when(isnull("start_date"), "not_loaded")
        .when(days_early > 0, "early")
        .when(days_early < 0, "late")
        .otherwise("on_time")
    )
    return matched.withColumns({"days_early": days_early, "finding": finding})

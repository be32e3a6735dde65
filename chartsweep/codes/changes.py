"""Apply announced codes to a lookup table as inserts, upserts or SCD Type 2 revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from chartsweep.codes.lookup import CODE_COLUMN, filter_active_codes, is_active
from chartsweep.operators.joins import (
    drop_matching,
    flag_matching,
    distinct_keys,
    join_lookup,
    union_all,
)
from chartsweep.sources.scratch import pin

_FLAG_COLUMNS = ("poa_exempt", "cc_type")


def build_lookup_rows(announced: DataFrame, start_date: date | str) -> DataFrame:
    """Build an open-ended lookup row for each announced code. Missing flag columns default to 0."""
    return announced.select(
        CODE_COLUMN,
        col("description").alias("short_desc"),
        col("description").alias("long_desc"),
        *(
            flag if flag in announced.columns else lit(0).alias(flag)
            for flag in _FLAG_COLUMNS
        ),
        lit(start_date).alias("start_date"),
        lit(0).alias("invalid"),
    )


def filter_new_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose code is not in ``codes``, regardless of dates and flags."""
    return drop_matching(df, distinct_keys(codes, CODE_COLUMN))


def upsert_descriptions(
    codes: DataFrame, announced: DataFrame, start_date: date
) -> DataFrame:
    """Update active rows' descriptions, insert the other announced codes, and add ``action``."""
    description_changed = ~expr(
        "short_desc <=> description AND long_desc <=> description"
    )
    action = when(
        is_active() & isnotnull("description") & description_changed, "updated"
    )
    description_updates = {
        column: expr(f"if(action = 'updated', description, {column})")
        for column in ("short_desc", "long_desc")
    }
    existing_rows = join_lookup(codes, announced, CODE_COLUMN).withColumn(
        "action", action.otherwise("unchanged")
    )
    new_rows = build_lookup_rows(
        filter_new_codes(announced, filter_active_codes(codes)), start_date
    )
    return union_all(
        [
            existing_rows.withColumns(description_updates).drop("description"),
            new_rows.withColumn("action", lit("inserted")),
        ]
    )


def revise_versions(
    codes: DataFrame, announced: DataFrame, release_day: date
) -> DataFrame:
    """Apply a release as an SCD Type 2 update and return the lookup with each row's ``action``.

    Unless an active row already has the announced description, a code's active rows are closed on
    ``release_day``. A new row starts that day with the new description and the maximum of each
    flag across the closed rows.
    """
    active_summary = (
        join_lookup(filter_active_codes(codes), announced, CODE_COLUMN, how="inner")
        .groupBy(CODE_COLUMN)
        .agg(
            expr("bool_or(long_desc <=> description) AS up_to_date"),
            *(F.max(flag).alias(flag) for flag in _FLAG_COLUMNS),
        )
    )
    revised = announced.join(active_summary, CODE_COLUMN, "left").filter(
        "up_to_date IS NOT TRUE"
    )
    revised = pin(revised.fillna(0, list(_FLAG_COLUMNS)))
    should_close = col("revised") & is_active()
    existing_rows = flag_matching(
        codes, revised.select(CODE_COLUMN), "revised"
    ).withColumns(
        {
            "termination_date": when(should_close, release_day).otherwise(
                col("termination_date")
            ),
            "action": when(should_close, "closed").otherwise("unchanged"),
        }
    )
    new_rows = build_lookup_rows(revised, release_day).withColumn(
        "action", lit("opened")
    )
    return union_all([existing_rows.drop("revised"), new_rows])

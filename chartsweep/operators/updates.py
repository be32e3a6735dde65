"""Keyed updates, and inserts that supply only a subset of the columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when
from pyspark.sql.types import FractionalType, IntegralType, StructType

from chartsweep.functions.times import run_timestamp_literal
from chartsweep.operators.joins import drop_matching, distinct_keys, join_lookup


def mark_status(
    root_df: DataFrame, keys: DataFrame, on: str, column: str, value: int | Column
) -> DataFrame:
    """Set ``column`` on the rows matching ``keys``. ``value`` may use the columns of ``keys``."""
    return _overwrite_column(root_df, keys, on, column, lit(value))


def stamp_deleted(
    log_df: DataFrame,
    keys: DataFrame,
    on: str,
    column: str,
    now: datetime | None = None,
) -> DataFrame:
    """Set ``column`` to the run timestamp on log rows matching ``keys``; no rows are inserted."""
    return _overwrite_column(log_df, keys, on, column, run_timestamp_literal(now))


def _overwrite_column(
    df: DataFrame, keys: DataFrame, on: str, column: str, value: Column
) -> DataFrame:
    # Aggregate to one value per key so that duplicate keys do not fan out the join.
    value = value.cast(df.select(column).schema[0].dataType)
    updates_df = keys.groupBy(on).agg(F.min(value).alias("_new_value"))
    updated_df = join_lookup(df, updates_df, on).withColumn(
        column, coalesce("_new_value", column)
    )
    return updated_df.drop("_new_value").toDF(*df.columns)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name and filling missing ones with null.

    Validation is eager: an unknown column or a value that cannot be cast raises ``ValueError``
    before anything is written.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    unknown_columns = sorted(
        set(source_types) - {name.lower() for name in schema.names}
    )
    if unknown_columns:
        raise ValueError(f"The table has no columns {unknown_columns}")
    columns, cast_errors = [], []
    for field in schema:
        source_type = source_types.get(field.name.lower())
        value = lit(None) if source_type is None else df[f"`{field.name}`"]
        cast_value = value.try_cast(field.dataType)
        columns.append(cast_value.alias(field.name))
        if source_type not in (None, field.dataType):
            error_message = concat(
                lit(f"{field.name} cannot hold "), value.cast("string")
            )
            cast_errors.append(when(cast_value.isNull(), error_message))
            if isinstance(source_type, FractionalType) and isinstance(
                field.dataType, IntegralType
            ):
                cast_errors.append(when(cast_value != value, error_message))
    if cast_errors and (
        first_error := df.select(coalesce(*cast_errors)).dropna().first()
    ):
        raise ValueError(f"Column {first_error[0]}")
    return df.select(*columns)


def append_rows(
    table: DataFrame, new_rows: DataFrame, skip_existing_on: Sequence[str] = ()
) -> DataFrame:
    """Append ``new_rows`` to ``table``, skipping rows whose ``skip_existing_on`` key exists."""
    new_rows = conform_to_schema(new_rows, table.schema)
    if skip_existing_on:
        new_rows = drop_matching(new_rows, distinct_keys(table, *skip_existing_on))
    return table.unionByName(new_rows)

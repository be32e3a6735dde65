"""Write and analyze the failure log, which has one row per failed batch attempt."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    regr_slope,
    sqrt,
    struct,
    when,
)

from chartsweep.functions.times import elapsed_seconds, timestamp_ntz_literal
from chartsweep.operators.joins import detached, join_lookup
from chartsweep.operators.ordering import rank_rows
from chartsweep.operators.ranges import HI, LO, add_range_totals
from chartsweep.operators.updates import conform_to_schema
from chartsweep.purge.options import (
    DEFAULT_BATCH_SIZE,
    PurgeMode,
    status_to_mode,
    map_mode_value,
)
from chartsweep.sources.scratch import checkpoint_lookup
from chartsweep.sources.store import TableStore

FAILURE_LOG_TABLE = "failure_log"
BATCH_KEY_COLUMNS = ("script_name", "min_doc_id", "max_doc_id")


def log_failure(
    store: TableStore,
    batches: DataFrame,
    started_at: datetime,
    failed_at: datetime,
    error: str,
) -> DataFrame:
    """Append one row per batch to the failure log and return the rows as written."""
    snapshot = store.snapshot()
    entries = build_failure_entries(batches, started_at, failed_at, error)
    if FAILURE_LOG_TABLE in snapshot:
        entries = conform_to_schema(entries, snapshot.schema(FAILURE_LOG_TABLE))
    staged = store.stage(FAILURE_LOG_TABLE, entries)
    store.publish(snapshot, [staged])
    return staged.written


def build_failure_entries(
    batches: DataFrame, started_at: datetime, failed_at: datetime, error: str
) -> DataFrame:
    """Build one failure log row per batch."""
    return batches.select(
        *("script_name", "document_count", "min_doc_id", "max_doc_id"),
        timestamp_ntz_literal(failed_at).alias("action_date"),
        elapsed_seconds(
            timestamp_ntz_literal(started_at), timestamp_ntz_literal(failed_at)
        ).alias("duration"),
        lit(error).alias("info_message"),
    )


def describe_failed_batch(keys: DataFrame, mode: PurgeMode) -> DataFrame:
    """Summarize a batch of keys for the log. An empty batch cannot fail and yields no row."""
    (key,) = keys.columns
    return keys.groupBy(lit(mode.script_name).alias("script_name")).agg(
        *_size_and_bounds_columns(key)
    )


def build_retry_batches(root_df: DataFrame, key: str, status: str) -> DataFrame:
    """Group the keys left marked by interrupted purges into batches that are safe to retry.

    Each mode's keys are split by its batch size, and split again wherever an unrelated key falls
    between them. Purging a batch's key range therefore removes only the keys of that batch.
    """

    def mode_value_column(get_value: Callable[[PurgeMode], object]) -> Column:
        return map_mode_value(lambda mode: col(status) == mode.mark, get_value)

    ranked = rank_rows(root_df.select(key, status), [key]).withColumnRenamed(
        "rank", "place"
    )
    marked = rank_rows(
        ranked.filter(status_to_mode(col(status)).isNotNull()), [status, key]
    )
    batch_size = mode_value_column(
        lambda mode: mode.fixed_batch_size or DEFAULT_BATCH_SIZE
    )
    return marked.groupBy(
        mode_value_column(lambda mode: mode.script_name).alias("script_name"),
        floor(col("rank") / batch_size).alias("batch_no"),
        (col("place") - col("rank")).alias("stretch"),
    ).agg(*_size_and_bounds_columns(key))


def _size_and_bounds_columns(key: str) -> tuple[Column, Column, Column]:
    document_count = count("*").alias("document_count")
    return (
        document_count,
        F.min(key).alias("min_doc_id"),
        F.max(key).alias("max_doc_id"),
    )


def summarize_failed_batches(
    log_df: DataFrame, root_df: DataFrame, key: str, status: str
) -> DataFrame:
    """Return each failed batch's attempts, last error and documents remaining in ``root_df``."""
    batches = log_df.groupBy(*BATCH_KEY_COLUMNS).agg(
        count("*").alias("attempts"),
        coalesce(F.sum("duration"), lit(0)).alias("seconds_lost"),
        F.max(struct("action_date", "info_message")).alias("last"),
    )
    documents = root_df.select(
        key,
        lit(1).alias("documents_left"),
        status_to_mode(col(status)).isNotNull().cast("int").alias("documents_marked"),
    )
    ranges = batches.withColumns({LO: col("min_doc_id"), HI: col("max_doc_id")})
    return add_range_totals(
        ranges, documents, key, ["documents_left", "documents_marked"]
    ).select(
        *BATCH_KEY_COLUMNS,
        "attempts",
        "seconds_lost",
        col("last.action_date").alias("last_failed_at"),
        col("last.info_message").alias("last_message"),
        "documents_left",
        "documents_marked",
        (col("documents_left") > 0).alias("needs_retry"),
    )


def fit_duration_model(log_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on batch size per mode, with its ``rmse``."""
    timed_attempts = log_df.filter("duration IS NOT NULL")
    slope = when(
        F.min("document_count") < F.max("document_count"),
        regr_slope("duration", "document_count"),
    )
    intercept = avg("duration") - coalesce(slope, lit(0.0)) * avg("document_count")
    coefficients = timed_attempts.groupBy("script_name").agg(
        intercept.alias("base"), slope.alias("slope")
    )
    # Sum residuals in a second pass: deriving them from moments is numerically unstable for a close fit.
    residual = expr("duration - base - coalesce(slope, 0) * document_count")
    return (
        join_lookup(timed_attempts, checkpoint_lookup(coefficients), "script_name")
        .groupBy(detached("script_name"))
        .agg(
            count("*").alias("attempts"),
            F.max("base").alias("base_seconds"),
            F.max("slope").alias("seconds_per_document"),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
    )

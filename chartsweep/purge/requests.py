"""Purge requests, each with its own key range and options, delivered at least once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, min_by, when

from chartsweep.functions import messages
from chartsweep.functions.messages import format_message
from chartsweep.functions.times import format_datetime
from chartsweep.operators.batches import add_batch_progress, split_ranges_into_batches
from chartsweep.operators.ranges import (
    HI,
    LO,
    aggregate_covering_ranges,
    merge_ranges,
    add_range_totals,
)
from chartsweep.purge.options import (
    ARCHIVE,
    DEFAULT_BATCH_SIZE,
    mode_to_status_mark,
    map_mode_value,
    script_to_mode,
)

ACCEPTED_VERDICT = "ok"
SETTING_COLUMNS = ("mode", "mark", "batch_size", "with_audit", "with_messages")


def resolve_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, returning each one's range, ``verdict`` and settings.

    A rejected request has null settings. Null or reversed bounds are valid but match no keys.
    """
    script = coalesce("script", lit(0))
    requested_batch_size = coalesce("iteration", lit(DEFAULT_BATCH_SIZE))
    mode = script_to_mode(script)
    batch_size = map_mode_value(
        lambda purge_mode: script == purge_mode.script,
        lambda purge_mode: purge_mode.fixed_batch_size or requested_batch_size,
    )
    verdict = (
        when(mode.isNull(), "bad_script")
        .when(batch_size < 1, "bad_batch_size")
        .otherwise(ACCEPTED_VERDICT)
    )
    flags = (col(flag).eqNullSafe(1) for flag in ("delete_audit", "display_msg"))
    settings = zip(
        SETTING_COLUMNS, (mode, mode_to_status_mark(mode), batch_size, *flags)
    )
    # Duplicate deliveries match in every column, so drop the free-text column before the shuffle.
    return (
        requests_df.drop("reason")
        .distinct()
        .select(
            "request_id",
            "requested_at",
            script.cast("smallint").alias("script"),
            col("min_doc_id").alias(LO),
            col("max_doc_id").alias(HI),
            verdict.alias("verdict"),
            *(when(batch_size >= 1, value).alias(name) for name, value in settings),
            when(
                mode.isNull(), format_message(messages.UNKNOWN_SCRIPT_TEMPLATE, script)
            ).alias("message"),
        )
    )


def accepted(resolved_df: DataFrame) -> DataFrame:
    """Return the resolved requests that passed validation."""
    return resolved_df.filter(col("verdict") == ACCEPTED_VERDICT)


def filter_rejected_requests(resolved_df: DataFrame) -> DataFrame:
    """Return the resolved requests that failed validation, with the reason."""
    return resolved_df.filter(col("verdict") != ACCEPTED_VERDICT).drop(*SETTING_COLUMNS)


def compute_request_coverage(resolved_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each covered key with its number of ``requests`` and the ``first_request_id``."""
    ranges_df = resolved_df.withColumns(
        {"requests": lit(1), "first_request_id": col("request_id")}
    )
    aggregates = [
        F.sum("requests").alias("requests"),
        F.min("first_request_id").alias("first_request_id"),
    ]
    return aggregate_covering_ranges(keys_df, keys_df.columns[0], ranges_df, aggregates)


def get_first_request_per_key(
    resolved_df: DataFrame, keys_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return the ``request_id``, ``mode`` and ``with_audit`` of each key's first accepted request.

    ``extra_aggregates`` are computed over all accepted requests covering a key, and must be in the
    form that ``aggregate_covering_ranges`` expects.
    """
    aggregates = [
        F.min("request_id").alias("request_id"),
        *(
            min_by(setting, "request_id").alias(setting)
            for setting in ("script", "with_audit")
        ),
        *extra_aggregates,
    ]
    covered_df = aggregate_covering_ranges(
        keys_df, keys_df.columns[0], accepted(resolved_df), aggregates
    )
    return covered_df.withColumn("mode", script_to_mode(col("script"))).drop("script")


def find_request_conflicts(resolved_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Find keys that their first request purges without an option that a later request asks for.

    ``audit_missed`` means their audit rows are not deleted; ``stamp_missed`` means they get no
    deletion timestamp in the archive log.
    """
    requested_flags = {
        "audit_asked": col("with_audit"),
        "stamp_asked": col("mode") == ARCHIVE.name,
    }
    flag_aggregates = (bool_or(flag).alias(flag) for flag in requested_flags)
    flagged_df = get_first_request_per_key(
        resolved_df.withColumns(requested_flags), keys_df, *flag_aggregates
    ).select(
        *keys_df.columns,
        "request_id",
        (col("audit_asked") & ~requested_flags["audit_asked"]).alias("audit_missed"),
        (col("stamp_asked") & ~requested_flags["stamp_asked"]).alias("stamp_missed"),
    )
    return flagged_df.filter("audit_missed OR stamp_missed")


def compute_request_totals(resolved_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each request's ``total`` of keys in range and the start ``message`` of its purge."""
    totals_df = add_range_totals(
        resolved_df, keys_df.withColumn("total", lit(1)), keys_df.columns[0], ["total"]
    )
    message = format_message(
        messages.RANGE_TOTAL_TEMPLATE, col(LO), col(HI), col("total")
    )
    return totals_df.select("request_id", "total", message.alias("message"))


def build_request_batches(resolved_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Split each accepted request independently into batches, with a running count and message."""
    (key,) = keys_df.columns
    ranges_df = accepted(resolved_df).select(
        "request_id", "requested_at", "with_messages", "batch_size", LO, HI
    )
    batches_df = add_batch_progress(
        split_ranges_into_batches(ranges_df, keys_df, "batch_size"), col("batch_size")
    )
    message = format_message(
        messages.PROGRESS_TEMPLATE,
        col("done"),
        col("total"),
        format_datetime(col("requested_at")),
    )
    columns = ("request_id", "batch_no", "documents", f"first_{key}", f"last_{key}")
    message_if_enabled = when(col("with_messages"), message)
    return batches_df.select(
        *columns, "done", "total", message_if_enabled.alias("message")
    )


def merged_requests(resolved_df: DataFrame) -> DataFrame:
    """Merge accepted requests into the fewest equivalent ranges per mode and audit flag."""
    merged_df = merge_ranges(accepted(resolved_df), by=["script", "with_audit"])
    return merged_df.withColumnsRenamed(
        {LO: "min_doc_id", HI: "max_doc_id", "ranges": "requests"}
    )

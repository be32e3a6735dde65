"""Streaming jobs for the code set: ingest code notices and validate newly coded diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from chartsweep.codes.claims import add_discharge_date, validate_codes_asof
from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.codes.notices import parse_code_notice
from chartsweep.operators.joins import flag_matching, keep_matching, distinct_keys
from chartsweep.sources.store import Edit, Snapshot, TableStore
from chartsweep.streaming.portions import MicroBatchKeys, stage_upsert, start_stream

ANNOUNCED_CODES_TABLE = "announced_codes"
VERDICT_COUNTS_TABLE = "daily_verdicts"


def stream_code_notices(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per announced code, keeping the highest ``line_id`` in any arrival order.

    ``is_new`` is true if the code was missing from the lookup table when that line arrived.
    """

    def merge_announcements(df: DataFrame) -> DataFrame:
        line_struct = struct("description", "file_name", "line_id")
        return (
            df.groupBy(CODE_COLUMN)
            .agg(
                max_by(line_struct, "line_id").alias("line"),
                F.sum("announcements").alias("announcements"),
                max_by("is_new", "line_id").alias("is_new"),
            )
            .select(CODE_COLUMN, "line.*", "announcements", "is_new")
        )

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> list[Edit]:
        parsed_df = parse_code_notice(batch_df.filter("file_kind = 'notice'"))
        codes_df = keep_matching(
            snapshot["diagnosis_codes"], distinct_keys(parsed_df, CODE_COLUMN)
        )
        updates_df = flag_matching(
            parsed_df, distinct_keys(codes_df, CODE_COLUMN), "known"
        ).withColumns({"announcements": lit(1), "is_new": ~col("known")})
        return [
            stage_upsert(
                store,
                snapshot,
                ANNOUNCED_CODES_TABLE,
                [CODE_COLUMN],
                updates_df,
                merge_announcements,
            )
        ]

    return start_stream(lines, store, ANNOUNCED_CODES_TABLE, stage_batch, every)


def stream_claim_validation(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain claim line counts by coding date and verdict.

    Each micro-batch is validated against the store's current documents and codes, so a code
    release takes effect without a restart.
    """
    key_columns = ["coded_day", "verdict"]

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(F.sum("claim_lines").alias("claim_lines"))

    def stage_batch(batch_df: DataFrame, snapshot: Snapshot) -> list[Edit]:
        documents_df = MicroBatchKeys(batch_df, "doc_id").rows_of(
            snapshot["doc_master"]
        )
        codes_df = keep_matching(
            snapshot["diagnosis_codes"], distinct_keys(batch_df, CODE_COLUMN)
        )
        claims_df = add_discharge_date(
            batch_df.filter("coded_at IS NOT NULL"), documents_df
        )
        updates_df = validate_codes_asof(
            claims_df, codes_df, "discharge_date"
        ).selectExpr("date(coded_at) AS coded_day", "verdict", "1 AS claim_lines")
        return [
            stage_upsert(
                store,
                snapshot,
                VERDICT_COUNTS_TABLE,
                key_columns,
                updates_df,
                sum_counts,
            )
        ]

    return start_stream(lines, store, VERDICT_COUNTS_TABLE, stage_batch, every)

"""Validate diagnosis codes against the code set in effect on each claim's discharge date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    left,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from chartsweep.codes.lookup import (
    CODE_COLUMN,
    filter_active_codes,
    build_validity_timeline,
    build_description_timeline,
)
from chartsweep.operators.asof import join_asof
from chartsweep.operators.joins import (
    detached,
    keep_matching,
    distinct_keys,
    join_lookup,
    union_all,
)


def add_discharge_date(claim_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the document's ``discharge_date`` to each claim line, or null if no document matches."""
    return join_lookup(
        claim_lines, documents.select("doc_id", "discharge_date"), "doc_id"
    )


def validate_codes_asof(
    facts: DataFrame, codes: DataFrame, date_column: str
) -> DataFrame:
    """Validate each fact's code as of ``date_column``.

    Adds a ``verdict`` column: ``no_date``, ``unknown``, ``valid`` or ``not_in_effect``.
    """
    verdict = (
        when(isnull(date_column), "no_date")
        .when(isnull("in_effect"), "unknown")
        .when(col("in_effect"), "valid")
        .otherwise("not_in_effect")
    )
    joined = join_asof(facts, build_validity_timeline(codes), CODE_COLUMN, date_column)
    return joined.withColumn("verdict", verdict).drop("in_effect")


def describe_codes_asof(
    facts: DataFrame, codes: DataFrame, date_column: str
) -> DataFrame:
    """Add the ``start_date`` and ``description`` of each fact's code as of ``date_column``."""
    return join_asof(facts, build_description_timeline(codes), CODE_COLUMN, date_column)


def compute_claim_edits(
    documents: DataFrame, claim_lines: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return total and invalid line counts, invalid codes and ``outcome`` per dated document."""
    claims = documents.filter("discharge_date IS NOT NULL").select(
        "doc_id", "discharge_date"
    )
    dated_lines = join_lookup(claim_lines, claims, "doc_id", how="inner")
    is_invalid = col("verdict") != "valid"
    is_principal_invalid = min_by(
        is_invalid, struct(isnull("seq_no"), "seq_no", "icd_code_id")
    )
    outcome = when(is_principal_invalid, "bad_main").when(
        bool_or(is_invalid), "bad_other"
    )
    claim_results = (
        validate_codes_asof(dated_lines, codes, "discharge_date")
        .groupBy(detached("doc_id"))
        .agg(
            count("*").alias("claim_lines"),
            count_if(is_invalid).alias("bad_lines"),
            # Collect only each claim's distinct invalid codes, which is all the output needs.
            sort_array(collect_set(when(is_invalid, col(CODE_COLUMN)))).alias(
                "bad_codes"
            ),
            outcome.otherwise("accepted").alias("outcome"),
        )
    )
    uncoded_defaults = {"claim_lines": 0, "bad_lines": 0, "outcome": "uncoded"}
    claim_edits = (
        claims.select("doc_id")
        .join(claim_results, "doc_id", "left")
        .fillna(uncoded_defaults)
    )
    return claim_edits.withColumn("bad_codes", coalesce("bad_codes", array()))


def compute_release_impact(
    new_codes: DataFrame,
    claim_lines: DataFrame,
    documents: DataFrame,
    start_date: date,
    effective_date: date,
) -> DataFrame:
    """Count each new code's claim lines, bucketed by discharge date.

    The buckets are: before ``start_date``, from ``start_date`` until ``effective_date``, on or
    after both dates, and undated.
    """
    discharge_date = col("discharge_date")
    counts = (
        add_discharge_date(keep_matching(claim_lines, new_codes), documents)
        .groupBy(CODE_COLUMN)
        .agg(
            count_if(discharge_date < start_date).alias("lines_before"),
            count_if(
                (discharge_date >= start_date) & (discharge_date < effective_date)
            ).alias("lines_early"),
            count_if(discharge_date >= max(start_date, effective_date)).alias(
                "lines_valid"
            ),
            count_if(discharge_date.isNull()).alias("lines_undated"),
        )
    )
    return new_codes.join(counts, CODE_COLUMN, "left").fillna(0)


def rollup_code_usage(codes: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Roll up claim usage of active codes at the ``category``, ``chapter`` and ``all`` grains."""
    active_codes = distinct_keys(filter_active_codes(codes), CODE_COLUMN)
    # Each grain groups by a code prefix of 3, 1 or 0 characters.
    prefix_widths = "explode(array(3, 1, 0)) AS width"
    group_keys = ["width", left(CODE_COLUMN, "width").alias("prefix")]
    code_counts = (
        active_codes.join(claim_lines.groupBy(CODE_COLUMN).count(), CODE_COLUMN, "left")
        .selectExpr(CODE_COLUMN, "count", prefix_widths)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("codes"),
            count_if(isnull("count")).alias("unused_codes"),
            F.sum("count").alias("claim_lines"),
        )
    )
    # Pack adjacent document ids into 64-bit bitmaps so the distinct count shuffles far fewer rows.
    document_counts = (
        keep_matching(claim_lines, active_codes)
        .selectExpr(CODE_COLUMN, "doc_id", prefix_widths)
        .groupBy(*group_keys, shiftright("doc_id", 6))
        .agg(expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS present"))
        .groupBy("width", "prefix")
        .agg(F.sum(bit_count("present")).alias("documents"))
    )
    grand_total_row = codes.sparkSession.range(1).selectExpr(
        "0 AS width", "'' AS prefix"
    )
    grain = "CASE width WHEN 3 THEN 'category' WHEN 1 THEN 'chapter' ELSE 'all' END AS grain"
    count_columns = ("codes", "unused_codes", "claim_lines", "documents")
    return (
        union_all([code_counts, document_counts, grand_total_row])
        .groupBy(expr(grain), "prefix")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
    )


def count_documents_per_code(claim_lines: DataFrame) -> DataFrame:
    """Return the exact ``claim_lines`` and ``approx_documents`` (about 1% error) for each code.

    Each task shuffles one HyperLogLog sketch per code instead of its document ids, so hot keys do
    not cause skew.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("doc_id", lgConfigK=14))
    return (
        claim_lines.dropna(subset=[CODE_COLUMN, "doc_id"])
        .groupBy(CODE_COLUMN)
        .agg(
            count("*").alias("claim_lines"),
            least(estimate, count("*")).alias("approx_documents"),
        )
    )

"""Suggest the closest active code for each claim code that is missing from the lookup.

Codes are compared in normalized form (the ``bare`` column): uppercased ASCII letters and digits
only. Whether two forms are within edit distance 1 can be decided from their variants with one
character masked or deleted. Both sides are therefore exploded into variants and equi-joined, with
the active codes pre-aggregated per variant. This finds every candidate without ever materializing
pairs of codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    isnotnull,
    length,
    lit,
    regexp_replace,
    when,
)

from chartsweep.codes.changes import filter_new_codes
from chartsweep.codes.lookup import CODE_COLUMN, filter_active_codes
from chartsweep.functions.text import ascii_upper
from chartsweep.operators.joins import (
    distinct_keys,
    join_lookup,
    repartition_for_fanout,
)
from chartsweep.sources.scratch import pin


def suggest_codes(claim_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each unknown code's line count, ``suggestion``, ``distance`` (0 or 1) and ``ties``."""
    normalized_code = ascii_upper(regexp_replace(CODE_COLUMN, "[^A-Za-z0-9]", ""))
    active_codes = distinct_keys(filter_active_codes(codes), CODE_COLUMN).withColumn(
        "bare", normalized_code
    )
    usage_counts = (
        claim_lines.dropna(subset=[CODE_COLUMN])
        .groupBy(CODE_COLUMN)
        .agg(count("*").alias("claim_lines"))
    )
    unknown_codes = repartition_for_fanout(
        filter_new_codes(usage_counts, codes), CODE_COLUMN
    ).withColumn("bare", normalized_code)

    # A "-" prefix marks a variant of an active code with one character deleted.
    active_variants_sql = f"concat(array(bare), {_masked_variants_sql('?')}, {_masked_variants_sql('', prefix='-')})"
    # Checkpoint, or Spark would estimate the size from the far fewer input codes and broadcast it.
    variant_index = pin(
        repartition_for_fanout(active_codes, CODE_COLUMN)
        .selectExpr(CODE_COLUMN, f"explode({active_variants_sql}) AS variant")
        .groupBy("variant")
        .agg(F.min(CODE_COLUMN).alias("candidate"), count("*").alias("candidates"))
    )
    # Skip variants for values over one character longer than every active code; they cannot match.
    within_max_length = (
        length("bare") <= active_codes.agg(F.max(length("bare")) + 1).scalar()
    )
    probe_variants = expr(
        f"concat(array(bare, '-' || bare), {_masked_variants_sql('?')}, {_masked_variants_sql('')})"
    )
    probes = unknown_codes.withColumn(
        "variant", explode_outer(when(within_max_length, probe_variants))
    )
    distance = when(isnotnull("candidate"), expr("int(variant != bare)"))
    tie_counts = (
        F.sum(when(col("distance") == num_edits, col("candidates")))
        for num_edits in (0, 1)
    )
    best_candidates = (
        F.min(when(col("distance") == num_edits, col("candidate")))
        for num_edits in (0, 1)
    )
    return (
        join_lookup(probes, variant_index, "variant")
        .withColumn("distance", distance)
        .groupBy(CODE_COLUMN, "claim_lines")
        .agg(
            coalesce(*best_candidates).alias("suggestion"),
            F.min("distance").alias("distance"),
            coalesce(*tie_counts, lit(0)).alias("ties"),
        )
    )


def _masked_variants_sql(mask: str, prefix: str = "") -> str:
    """Build SQL for the distinct variants of ``bare`` with one character replaced by ``mask``."""
    variant_sql = f"'{prefix}' || overlay(bare PLACING '{mask}' FROM place FOR 1)"
    positions_sql = "if(bare = '', array(), sequence(1, length(bare)))"
    return f"array_distinct(transform({positions_sql}, place -> {variant_sql}))"

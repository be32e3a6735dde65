"""Tests for query plan properties that only matter at scale: key skew, pushdown and job counts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from chartsweep import DOCUMENTS
from chartsweep.codes.claims import validate_codes_asof
from chartsweep.operators import deletes, paths, ranges
from chartsweep.operators.joins import distinct_keys
from chartsweep.operators.keys import drain_keys, select_key_range
from chartsweep.operators.ordering import rank_rows
from chartsweep.operators.updates import stamp_deleted
from chartsweep.purge.requests import get_first_request_per_key
from chartsweep.queries.catalog import QUERIES
from chartsweep.queries.code_sets import active_codes
from chartsweep.sources import files
from chartsweep.sources.scratch import pin, scratch_path, scratch_scope
from chartsweep.sources.tables import PlainDatabase
from tests.support import NO_BROADCAST, configured, create_df, get_physical_plan

# Spark's defaults, with size thresholds scaled down to the test data and broadcast joins disabled.
LARGE_DATA_CONF = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}

HOT_KEY_CASES = {
    "delete": lambda df, keys_df, codes_df: deletes.delete_by_key(
        df, keys_df, "doc_id"
    ),
    "update": lambda df, keys_df, codes_df: stamp_deleted(df, keys_df, "doc_id", "day"),
    "parent ids": lambda df, keys_df, codes_df: paths.keys_via_parent(
        [paths.JoinStep(df, ["doc_id", "noise"])], keys_df
    ),
    "as-of join": lambda df, keys_df, codes_df: validate_codes_asof(
        df, codes_df, "day"
    ),
}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one document id and code."""
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "string(doc_id) AS diagnosis_code",
        "DATE '2022-01-01' AS day",
        "xxhash64(id) AS noise",
    )
    return pin(df)


@pytest.mark.parametrize("case", HOT_KEY_CASES)
def test_hot_key_triggers_skew_join_optimization(spark, lopsided, case):
    keys_df = distinct_keys(spark.range(0, 150_000, 2).toDF("doc_id"), "doc_id")
    codes_df = create_df(spark, "diagnosis_codes", ["0", "1"])
    with configured(spark, LARGE_DATA_CONF):
        result_df = HOT_KEY_CASES[case](lopsided, keys_df, codes_df)
        checksum_df = result_df.agg(bit_xor(xxhash64(*result_df.columns)))
        checksum_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(checksum_df)


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_key_set_is_shuffled_once_when_joined_to_unskewed_table(spark, lopsided):
    with configured(spark, NO_BROADCAST):
        pending_df = spark.range(10).toDF("doc_id")
        assert count_shuffles(drain_keys(pending_df, lopsided.select("doc_id"))) == 2


@pytest.mark.parametrize(
    ("name", "most"), [("delete_via_pair", 8), ("delete_guarded_twice", 5)]
)
def test_deletes_stay_within_shuffle_limit(spark, data_dir, name, most):
    with configured(spark, NO_BROADCAST):
        assert count_shuffles(QUERIES[name](spark, str(data_dir / "sf0.001"))) <= most


def test_filtered_rows_keep_global_rank(spark):
    def take_last_row_per_batch(df):
        return df.mapInArrow(
            lambda batches: (batch[-1:] for batch in batches), df.schema
        )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = rank_rows(
            spark.range(999, -1, -1), ["id"], take_last_row_per_batch
        ).collect()
    assert 1 < len(ranked_rows) <= 8 and all(
        row["rank"] == row["id"] for row in ranked_rows
    )


def test_overlapping_ranges_do_not_cause_join_explosion(spark):
    """Joining every range to the points it covers would produce 10 billion rows."""
    points_df = spark.range(1_000_000).selectExpr("id AS point", "1 AS n")
    ranges_df = spark.range(10_000).selectExpr(
        "-id AS lo", "999999 + id * 1000003 AS hi"
    )
    totals_df = ranges.add_range_totals(ranges_df, points_df, "point", ["n"])
    covered_df = ranges.aggregate_covering_ranges(
        points_df, "point", ranges_df.withColumn("n", lit(1)), [F.sum("n").alias("n")]
    )
    assert [df.agg(F.sum("n")).first()[0] for df in (totals_df, covered_df)] == [
        10**10
    ] * 2


def test_exploded_points_are_not_broadcast_despite_small_size_estimate(spark):
    points_df = spark.range(5).toDF("point")
    ranges_df = spark.range(5_000).selectExpr("id * 999 AS lo", "lo + 700 AS hi", "id")
    plan = get_physical_plan(
        ranges.aggregate_covering_ranges(
            points_df, "point", ranges_df, [F.min("id").alias("id")]
        )
    )
    assert "LeftOuter, BuildRight" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    location = str(data_dir / "sf0.001")
    tables = PlainDatabase(spark, location)
    keys_df = select_key_range(tables["doc_master"], "doc_id", 5, 9)
    (procedures_df,) = DOCUMENTS.doomed(
        "doc_code_map", tables, pin(keys_df), span=(5, 9)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        active_codes_plan = get_physical_plan(active_codes(spark, location))
        assert "IsNull(termination_date), EqualTo(invalid,0)" in active_codes_plan
        for df, extra_columns in (
            (keys_df, ""),
            (procedures_df, "cpt_code_id:bigint,"),
        ):
            pushed_filters = (
                r"GreaterThanOrEqual\(doc_id,5\), LessThanOrEqual\(doc_id,9\)"
            )
            assert re.search(
                f"{pushed_filters}.*ReadSchema: struct<{extra_columns}doc_id:bigint>",
                get_physical_plan(df),
            )


def test_key_range_is_pushed_down_to_both_membership_scans(spark, data_dir):
    tables = PlainDatabase(spark, str(data_dir / "sf0.001"))
    keys_df = spark.range(5, 10)
    (memberships_df,) = DOCUMENTS.doomed("doc_gsp", tables, keys_df, span=(5, 9))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(memberships_df)
    for column in ("doc_id", "gsp_group_id"):
        assert f"GreaterThanOrEqual({column},5), LessThanOrEqual({column},9)" in plan


def test_failure_log_join_on_mode_uses_broadcast(spark, data_dir):
    with configured(spark, NO_BROADCAST):
        plan = get_physical_plan(
            QUERIES["failure_duration_fit"](spark, str(data_dir / "sf0.001"))
        )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name", ["group_components", "purge_group_closure", "purge_dry_run"]
)
def test_multi_pass_queries_clean_up_intermediate_checkpoints(spark, data_dir, name):
    with scratch_scope(spark):
        QUERIES[name](spark, str(data_dir / "sf0.001"))
        assert (
            len(
                files.list_entry_names(
                    spark, files.parent(scratch_path(spark, "probe"))
                )
            )
            == 1
        )

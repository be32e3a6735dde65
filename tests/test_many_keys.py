"""Tests for jobs whose key sets are too large to broadcast unpacked. All data is synthetic."""

from __future__ import annotations

from datetime import date
from importlib import import_module

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from chartsweep import DOCUMENTS, compare_databases
from chartsweep.integrity import comparison
from chartsweep.operators import joins, ranges
from chartsweep.operators.packed_keys import is_packed, pack_keys
from chartsweep.purge.catalog import purge_database
from chartsweep.queries.catalog import QUERIES
from chartsweep.queries.common import get_expired_ids
from chartsweep.sources.scratch import SharedCheckpoints, pin
from chartsweep.sources.tables import PlainDatabase
from tests.databases import FIXED_TIMESTAMP
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    get_physical_plan,
    write_database,
)

SIZE, EXPIRED = 320_000, 240_000

# Make any broadcast of 100,000 keys fail. Disable the broadcasts AQE chooses from runtime statistics.
SMALL_DRIVER_CONF = {
    "spark.sql.maxBroadcastTableSize": "3m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

ROW_FACTORIES = {
    "doc_master": lambda n: (
        n,
        1,
        "imaging-2019" * (n % 8 < 4),
        None,
        date(2020 - n % 4, 6, 1),
    ),
    "doc_icd": lambda n: (n, n, None, None, n),
    "doc_cpt": lambda n: (n, n),
    "doc_code_map": lambda n: (n, n),
    "doc_gsp": lambda n: (n, n),
    "archive_log": lambda n: (n, None, FIXED_TIMESTAMP if n % 2 else None),
}


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    tables = {
        name: map(row_factory, range(SIZE))
        for name, row_factory in ROW_FACTORIES.items()
    }
    return write_database(tmp_path_factory.mktemp("many"), tables)


@pytest.fixture
def small_driver(spark):
    for name, value in SMALL_DRIVER_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name in SMALL_DRIVER_CONF:
        spark.conf.unset(name)


def assert_query_matches_sql(spark, database, query_name):
    query = QUERIES[query_name]
    result_df = query(spark, database)
    sql_module = import_module(f"{query.__module__}_sql")
    assert_matches_sql(result_df, database, getattr(sql_module, query_name.upper()))
    return result_df


def test_packed_and_unpacked_keys_match_same_rows(spark):
    boundary_ids = [
        -(2**63),
        -1025,
        -1024,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        1023,
        1024,
        2**63 - 1,
    ]
    df = create_df(
        spark, "id long", [*boundary_ids, *range(-1100, 1100), 2**63 - 2, None]
    )
    keys_df = create_df(spark, "id long", [*boundary_ids, 63, None])
    for join in (joins.keep_matching, joins.drop_matching):
        assert to_multiset(join(df, pack_keys(keys_df))) == to_multiset(
            join(df, keys_df)
        )


@pytest.mark.parametrize("key", ["id * 5000", "string(id)"])
def test_large_non_packable_key_sets_are_shuffled_regardless_of_file_size(spark, key):
    df = pin(spark.range(120_000).selectExpr(f"{key} AS id"))
    keys_df = SharedCheckpoints().for_joins(df)
    assert not is_packed(keys_df) and "Broadcast" not in get_physical_plan(
        joins.keep_matching(df, keys_df)
    )


def test_catalog_tables_are_marked_and_purged_on_small_driver(small_driver, database):
    spark = small_driver
    table_names = ("doc_master", "doc_cpt", "doc_code_map")
    tables = PlainDatabase(spark, database)
    cascade = DOCUMENTS.restricted_to(table_names)
    spark.sql("CREATE DATABASE many_keys")
    try:
        for name in table_names:
            tables[name].write.saveAsTable(f"many_keys.{name}")
        result = purge_database(
            spark, "many_keys", cascade, get_expired_ids(tables), mark=True
        )
        assert result.changed == dict.fromkeys(table_names, EXPIRED)
        assert {spark.table(f"many_keys.{name}").count() for name in table_names} == {
            SIZE - EXPIRED
        }
    finally:
        spark.sql("DROP DATABASE many_keys CASCADE")


def test_guard_and_pair_rules_are_evaluated_on_small_driver(small_driver, database):
    assert_query_matches_sql(small_driver, database, "purge_declared_rules")


def test_many_documents_are_backed_up_and_restored_on_small_driver(
    small_driver, database
):
    assert_query_matches_sql(small_driver, database, "purge_restore")


def test_purge_verification_counts_remaining_rows_without_union(small_driver, database):
    result_df = assert_query_matches_sql(small_driver, database, "purge_verify")
    assert "Union" not in get_physical_plan(result_df)


def test_failed_run_and_retry_are_journalled_on_small_driver(small_driver, database):
    assert_query_matches_sql(small_driver, database, "purge_run_journal")


def test_large_purge_is_finalized_on_small_driver(small_driver, database):
    assert_query_matches_sql(small_driver, database, "retire_purged_files")


def test_comparison_partition_count_scales_with_row_count(spark, monkeypatch):
    original_pin_and_measure = comparison.pin_and_measure
    plans = []

    def capture_plan(df, **metrics):
        plans.append(get_physical_plan(df))
        return original_pin_and_measure(df, **metrics)

    monkeypatch.setattr(comparison, "pin_and_measure", capture_plan)
    before_df = spark.range(2_500_000).withColumn("n", lit(0))
    after_df = before_df.withColumn("n", expr("int(id = 7)"))
    diff_df = compare_databases(spark, {"t": before_df}, {"t": after_df}).differences
    assert to_multiset(diff_df) == {("t", 7, "changed", 1, 1): 1}
    assert any(", 10), REPARTITION_BY_NUM" in plan for plan in plans)


def test_purge_with_many_pending_keys_resumes_on_small_driver(small_driver, database):
    assert_query_matches_sql(small_driver, database, "purge_resume")


def test_blocks_of_large_range_set_are_not_broadcast(spark):
    ranges_df = spark.range(40_000).selectExpr("id * 16 AS lo", "lo + 14 AS hi", "id")
    points_df = spark.range(160).toDF("point")
    covered_df = ranges.aggregate_covering_ranges(
        points_df, "point", ranges_df, [F.min("id").alias("id")]
    )
    assert "Broadcast" not in get_physical_plan(covered_df)
    assert to_multiset(covered_df, "id") == dict.fromkeys(range(10), 15)

"""Tests for estimates, sketches and class predictions against exact results and error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import substring

from chartsweep import DOCUMENTS
from chartsweep.codes.complication_class import suggest_classes
from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.operators import bloom
from chartsweep.plans.documents import PRIMARY_KEYS
from chartsweep.purge.estimate import estimate_removed_rows
from chartsweep.queries import claims, code_sets, integrity, planning, purges_sql
from chartsweep.sources import files
from chartsweep.sources.scratch import pin
from chartsweep.sources.tables import scan_table
from tests.support import to_multiset, create_df, local, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def database(request, data_dir):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(f"{request.param}_database")


def get_exact_results(database, sql):
    return [tuple(row.values()) for row in run_sql(database, sql).to_pylist()]


def test_purge_size_estimate_is_within_ten_percent_and_deterministic(spark, database):
    exact_counts = {
        row[0]: row[1:3]
        for row in get_exact_results(database, purges_sql.WRITE_SURVIVORS)
    }
    estimates = to_multiset(planning.estimate_purge_size(spark, database))
    assert len(estimates) == 4
    assert estimates == to_multiset(planning.estimate_purge_size(spark, database))
    for table, total, estimate in estimates:
        removed, remaining = exact_counts[table]
        assert total == removed + remaining
        assert abs(estimate - removed) <= removed / 10


@pytest.mark.parametrize("owned_rows", [0, 700, 100_000])
def test_purge_size_estimate_handles_key_skew(spark, owned_rows):
    doc_id_expr = f"if(id < {owned_rows}, 5L, -1L) AS doc_id"
    lines = spark.range(300_000).selectExpr("id AS icd_code_id", doc_id_expr)
    documents = spark.range(200_000).toDF("doc_id")

    def estimate_icd_rows(icd_df):
        tables = {"doc_master": documents, "doc_icd": icd_df}
        estimates = estimate_removed_rows(
            tables, DOCUMENTS.restricted_to(tables), documents, PRIMARY_KEYS
        )
        return estimates.filter("table_name = 'doc_icd'").first().estimated_rows

    estimate = estimate_icd_rows(lines)
    repartitioned_estimate = estimate_icd_rows(pin(lines.repartition(3, "icd_code_id")))
    assert estimate == repartitioned_estimate
    assert abs(estimate - owned_rows) <= owned_rows / 10


def test_documents_per_code_are_within_five_percent(spark, database):
    sql = f"""SELECT {CODE_COLUMN}, count(*), count(DISTINCT doc_id) FROM doc_icd
        WHERE {CODE_COLUMN} IS NOT NULL AND doc_id IS NOT NULL GROUP BY 1"""
    estimates = {
        row[:2]: row[2]
        for row in to_multiset(claims.approx_documents_per_code(spark, database))
    }
    exact_counts = {row[:2]: row[2] for row in get_exact_results(database, sql)}
    assert estimates.keys() == exact_counts.keys()
    for (code, line_count), doc_count in exact_counts.items():
        assert 1 <= estimates[code, line_count] <= line_count
        assert abs(estimates[code, line_count] - doc_count) <= max(2, doc_count / 20)


def test_fanout_quantile_rank_error_is_within_half_a_percent(spark, database):
    quantiles = planning.approx_fanout_quantiles(spark, database).collect()
    assert len(quantiles) == (
        12 if get_exact_results(database, "SELECT 1 FROM doc_master LIMIT 1") else 0
    )
    for table, percentile, fanout, doc_count in quantiles:
        ((count_below, count_equal, total),) = get_exact_results(
            database,
            f"""SELECT count(*) FILTER (n < {fanout}), count(*) FILTER (n = {fanout}), count(*)
            FROM (SELECT count(t.doc_id) AS n FROM doc_master d
                  LEFT JOIN {table} t ON t.doc_id = d.doc_id GROUP BY d.doc_id)""",
        )
        tolerance = 0 if percentile == 100 else 0.5
        assert (count_equal > 0, doc_count) == (True, total)
        assert (
            100 * count_below / total - tolerance
            <= percentile
            <= 100 * (count_below + count_equal) / total + tolerance
        )


def test_deleted_id_screening_has_no_false_negatives_and_few_false_positives(
    spark, database
):
    sql = """SELECT doc_id, count(*), coalesce(doc_id IN (
            SELECT doc_id FROM archive_log WHERE deleted_date IS NOT NULL), false)
        FROM doc_icd WHERE doc_id IS NOT NULL GROUP BY doc_id"""
    expected = Counter(get_exact_results(database, sql))
    actual = to_multiset(integrity.screen_deleted_ids(spark, database))
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    assert all(flagged for _, _, flagged in actual - expected)
    assert len(actual - expected) <= len(expected) / 100


def test_bloom_filter_uses_less_than_four_bytes_per_id(spark):
    bloom_filter = pin(bloom.build_bloom_filter(spark.range(0, 2**40 * 500_000, 2**40)))
    assert (
        sum(local(path).stat().st_size for path in files.input_files(bloom_filter))
        < 4 * 500_000
    )


def holdout_condition():
    return substring(CODE_COLUMN, 3, 1).isin("0", "5")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_beats_majority_class_baseline_on_holdout(spark, data_dir, scale):
    codes = scan_table(spark, str(data_dir / scale), "diagnosis_codes")
    result = suggest_classes(codes, holdout_condition())
    labelled_rows = result.rows.dropna().collect()
    correct_count = sum(row.cc_type == row.suggested_cc_type for row in labelled_rows)
    assert result.accuracy == pytest.approx(correct_count / len(labelled_rows))
    assert result.accuracy > result.commonest_class_accuracy + 0.05


def test_classifier_ignores_holdout_labels_and_is_case_insensitive(spark):
    training_rows = [(f"A11.{n}", None, "severe ache", 0, 2) for n in range(40)]
    training_rows += [(f"A12.{n}", None, "mild ache", 0, -7) for n in range(50)]
    holdout_rows = [
        (f"A10.{n}", None, "SEVERE pain" if n % 2 else "severe PAIN", 0, 1)
        for n in range(99)
    ]
    codes = create_df(
        spark,
        "diagnosis_codes",
        [*training_rows, *holdout_rows, ("A13", None, "", 0, None)],
    )
    actual = to_multiset(
        suggest_classes(codes, holdout_condition()).rows, "cc_type", "suggested_cc_type"
    )
    assert actual == {(1, 2): 99, (None, -7): 1}
    untrained_result = suggest_classes(
        create_df(spark, "diagnosis_codes", holdout_rows), holdout_condition()
    )
    assert to_multiset(untrained_result.rows, "suggested_cc_type") == {None: 99}


def test_predictions_cover_exactly_the_unlabelled_and_holdout_codes(spark, database):
    sql = f"""SELECT {CODE_COLUMN}, cc_type FROM diagnosis_codes WHERE long_desc IS NOT NULL
        QUALIFY (cc_type IS NULL OR {CODE_COLUMN}[3] IN ('0', '5')) AND 1 = row_number() OVER (
            PARTITION BY {CODE_COLUMN} ORDER BY start_date DESC, long_desc DESC, cc_type DESC)"""
    actual = to_multiset(
        code_sets.suggest_cc_type(spark, database), CODE_COLUMN, "cc_type"
    )
    assert actual == Counter(get_exact_results(database, sql))

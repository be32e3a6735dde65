"""Tests for purging stores partitioned by ID range: pruning and parity with unpartitioned stores."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from chartsweep import Child, Link
from chartsweep.purge.id_folders import (
    compute_partition_totals,
    sort_arrivals,
    sort_into_folders,
)
from chartsweep.sources import files, parts
from chartsweep.sources.id_ranges import IdRanges, stored_range_column
from tests.databases import HIGHEST, LOWEST
from tests.support import to_multiset, create_df

CODE_TABLES = ("doc_master", "doc_icd", "doc_cpt", "doc_code_map", "archive_log")


def collect_row_folders(snapshot, table):
    """Return a multiset pairing each row's first column with its ID-range partition."""
    return to_multiset(
        snapshot[table].select(snapshot[table][0], stored_range_column())
    )


@pytest.mark.parametrize(
    "cuts", [(), (5,), (LOWEST, 0, 0, 0, HIGHEST), tuple(range(0, 3000, 3))]
)
def test_range_index_equals_number_of_boundaries_below_id(spark, cuts):
    ids = [LOWEST, HIGHEST, *range(-2, 3003, 7), 0, 5, 6]
    range_index = IdRanges(cuts).number(col("id"))
    indexed_df = create_df(spark, "id long", [None, *ids]).select("id", range_index)
    expected = [(key, sum(boundary < key for boundary in cuts)) for key in ids]
    assert to_multiset(indexed_df) == Counter([(None, -1), *expected])


DIAGNOSIS_RULE = Child(
    "doc_code_map", "doc_id", [Link("doc_icd", "icd_code_id", unique=True)]
)

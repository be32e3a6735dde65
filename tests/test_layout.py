"""Tests for table file layout: clustering by id, file counts and file metadata."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import ceil

import pyarrow.parquet as pq
import pytest
from chartsweep.integrity.orphans import sweep_orphans
from chartsweep.queries.storage import COMPACTED_TABLES, compact_tables
from chartsweep.sources import files
from chartsweep.sources.clustering import get_file_ranges
from chartsweep.sources.rewrites import find_matching_files
from chartsweep.sources.schemas import ID_COLUMNS
from chartsweep.sources.tables import scan_table
from chartsweep.streaming.purges import stream_purge_requests
from tests.support import to_multiset

FILES, ROWS = 32, 200

# Maps each table to a function that builds its row for a given document id.
ROW_FACTORIES = {
    "doc_master": lambda key: (key, 1),
    "doc_icd": lambda key: (key, key),
    "doc_cpt": lambda key: (key, key),
    "doc_code_map": lambda key: (key, key),
    "doc_gsp": lambda key: (key, key),
    "archive_log": lambda key: (key,),
}


@pytest.fixture
def a_tenth(spark):
    return spark.range(0, FILES * ROWS, 10).toDF("doc_id")


def assert_clustered(spark, snapshot, table_names):
    for name in table_names:
        adjacent_keys_df = spark.range(3150, 3250).toDF(ID_COLUMNS[name])
        assert len(snapshot.files(name)) == FILES
        assert len(find_matching_files(snapshot[name], [adjacent_keys_df])) <= 3, name


def assert_disjoint_file_ranges(snapshot, expected_row_count):
    report_df = get_file_ranges(
        snapshot, {name: ID_COLUMNS[name] for name in ROW_FACTORIES}
    )
    file_stats = report_df.orderBy("table_name", "file_no").collect()
    assert [row.file_no for row in file_stats] == [*range(16)] * len(ROW_FACTORIES)
    assert all(
        prev.max_id < curr.min_id for prev, curr in pairwise(file_stats) if curr.file_no
    )
    assert (
        sum(row.row_count for row in file_stats if row.table_name == "doc_code_map")
        == expected_row_count
    )


@pytest.mark.parametrize("awkward", [False, True])
def test_compaction_writes_few_balanced_files_with_disjoint_ranges(
    spark, data_dir, awkward_database, awkward
):
    database = awkward_database if awkward else str(data_dir / "sf0.01")
    report = compact_tables(spark, database).orderBy("file_no").collect()
    for name in COMPACTED_TABLES:
        id_counts = to_multiset(scan_table(spark, database, name), ID_COLUMNS[name])
        file_stats, target_rows = [
            row for row in report if row.table_name == name
        ], ceil(id_counts.total() / 16)
        assert [row.file_no for row in file_stats] == list(
            range(len(file_stats))
        ) and len(file_stats) <= 16
        assert sum(row.row_count for row in file_stats) == id_counts.total()
        assert sum(row.null_rows for row in file_stats) == id_counts.pop(None, 0)
        file_ranges = [row for row in file_stats if row.min_id is not None]
        assert all(prev.max_id < curr.min_id for prev, curr in pairwise(file_ranges))
        for row in file_ranges:
            counts_in_range = Counter(
                {
                    key: id_counts[key]
                    for key in id_counts
                    if row.min_id <= key <= row.max_id
                }
            )
            assert row.row_count - row.null_rows == counts_in_range.total()
            assert (
                counts_in_range.total() - max(counts_in_range.values())
                <= 2 * target_rows
            )

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from chartsweep.llm import stored_rows
from chartsweep.llm.stored_rows import BLOCK_ROWS, ParquetRowScan, get_file_and_block
from chartsweep.sources import files
from chartsweep.sources.scratch import pin
from tests.support import to_multiset, configured, write_file


@pytest.mark.parametrize("allowance", [stored_rows.BROADCAST_BYTES, 10_000])
def test_selects_rows_by_position_across_files_and_blocks(
    spark, tmp_path, monkeypatch, allowance
):
    monkeypatch.setattr(stored_rows, "BROADCAST_BYTES", allowance)
    ids_per_file = [range(3 * BLOCK_ROWS + 5), range(-20, 0), [-21, -22], [], [0, 0]]
    for file_index, ids in enumerate(ids_per_file):
        write_file(tmp_path / f"{file_index}.parquet", "id long, _metadata string", ids)
    source_df = spark.read.parquet(str(tmp_path))
    scan = ParquetRowScan.of(source_df)
    ids = to_multiset(source_df, "id")
    assert files.input_files(scan.describe()) == files.input_files(source_df)
    positions = scan.describe("id").filter(f"id % 9 = 0 AND id div {BLOCK_ROWS} != 1")
    selected_df = scan.at(positions)
    assert selected_df.columns == source_df.columns and to_multiset(
        selected_df, "id"
    ) == to_multiset(positions, "id")
    assert to_multiset(scan.except_at(positions, col("id"))) == ids - to_multiset(
        positions, "id"
    )


def test_each_batch_scans_only_its_own_files(spark, monkeypatch):
    monkeypatch.setattr(stored_rows, "BROADCAST_BYTES", 2 * 1064)
    scan = ParquetRowScan(pin(spark.range(0, 80, numPartitions=8)))
    file_counts = []

    def count_files(df, annotation):
        file_counts.append(df.rdd.getNumPartitions())
        return df.select(annotation.alias("size"))

    block_counts = scan.describe().groupBy(*get_file_and_block(col("place"))).count()
    with configured(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        assert to_multiset(scan.annotated(block_counts, 1000, count_files)) == {10: 80}
    assert file_counts == [3, 3, 3, 2]


def test_exploded_and_in_memory_rows_get_unique_positions(spark):
    exploded_df = pin(spark.range(3)).selectExpr("explode(array(id, id + 10)) AS id")
    for df in (exploded_df, spark.range(13).filter("id % 10 < 3")):
        scan = ParquetRowScan.of(df)
        assert to_multiset(scan.at(scan.describe("id").filter("id > 1"))) == Counter(
            [2, 10, 11, 12]
        )


def test_deduplicated_rows_are_materialized_before_scanning(spark):
    source_df = pin(spark.range(0, 60, numPartitions=6).selectExpr("id % 10 AS id"))
    scan = ParquetRowScan.of(source_df.distinct())
    assert set(files.input_files(scan.describe())).isdisjoint(
        files.input_files(source_df)
    )
    filtered_scan = ParquetRowScan.of(scan.at(scan.describe("id").filter("id > 2")))
    assert to_multiset(
        filtered_scan.except_at(filtered_scan.describe("id").filter("id > 5"))
    ) == Counter([3, 4, 5])

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chartsweep.llm.queries import document_shards
from chartsweep.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    compute_shard_id,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import NO_PARTITION_COALESCING, to_multiset, configured, write_file


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    expected = [reference_jump_hash(key % 2**64, shards) for key in keys.tolist()]
    assert jump_hash(keys, shards).tolist() == expected


def test_shard_report_matches_reference_implementation(spark, data_dir, tmp_path):
    rows = [
        *sample_rows(data_dir),
        *((-index, row[1]) for index, row in enumerate(EDGE_CASE_ROWS, 1)),
    ]
    write_file(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    hashes = {
        key: xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        for key, _ in rows
    }
    expected, shard_sizes = [], Counter()
    for key, text in sorted(rows, key=lambda row: hashes[row[0]] ^ 2**63):
        content = (text or "").encode()
        shard, new_shard = (
            reference_jump_hash(hashes[key], num_shards) for num_shards in (8, 9)
        )
        expected.append(
            (
                key,
                len(content) + 1,
                crc32(content),
                "key",
                shard,
                shard_sizes[shard],
                new_shard,
            )
        )
        shard_sizes[shard] += 1
    assert to_multiset(document_shards(spark, str(tmp_path))) == Counter(expected)


def test_adding_shard_rebalances_by_moving_rows_only_to_new_shard(spark):
    df = spark.range(45_000).toDF("doc_id")
    moves = to_multiset(
        df.select(
            compute_shard_id(df, 8).alias("old"), compute_shard_id(df, 9).alias("new")
        )
    )
    assert all(new in (old, 8) for old, new in moves)
    shard_sizes = Counter(new for _, new in moves.elements())
    assert all(abs(shard_sizes[shard] - 5000) < 300 for shard in range(9))
    assert find_moved_rows(df.selectExpr("int(doc_id)"), 8, 9).count() == shard_sizes[8]


def test_slots_are_contiguous_and_independent_of_row_order_and_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "copy") for doc_id in range(100, 500)),
        *[(7, "hot")] * 200,
    ]
    assignments = to_multiset(
        assign_shards(documents(spark, rows), 3), "doc_id", "shard", "slot", "rank"
    )
    with configured(spark, NO_PARTITION_COALESCING):
        reordered_df = assign_shards(documents(spark, rows[::-1]), 3)
        assert (
            to_multiset(reordered_df, "doc_id", "shard", "slot", "rank") == assignments
        )
        assert to_multiset(reordered_df, "doc_id", "text") == Counter(rows)
    for shard in range(3):
        slots = sorted(
            slot
            for _, row_shard, slot, _ in assignments.elements()
            if row_shard == shard
        )
        assert slots == list(range(len(slots)))


def test_output_is_partitioned_by_shard(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    write_shards(docs, f"{tmp_path}/shards", 4)
    actual = to_multiset(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text", "shard"
    )
    assert actual == to_multiset(
        docs.withColumn("shard", compute_shard_id(docs, 4)), "doc_id", "text", "shard"
    )

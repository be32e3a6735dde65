"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table
to maintain. Adding shards moves only the fraction of rows needed to fill them, and rows move only
to the new shards. Rows with equal keys, including null keys, always map to the same shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from chartsweep.llm.tasks import ship_library
from chartsweep.operators.ordering import rank_rows
from chartsweep.sources.scratch import pin

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)

# Capped because slot assignment broadcasts a table with one row per shard.
MAX_SHARDS = 1 << 20


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing existing ones.

    Slots are contiguous, start at 0 and are ordered by key hash, so each shard is well shuffled and
    rows that do not move when shards are added keep their relative order. Rows with the same key
    get adjacent slots in arbitrary order. Ranking is distributed, so no single task has to process
    a whole shard.
    """
    df = df.withColumn("shard", compute_shard_id(df, num_shards, key_col)).drop("slot")
    keyed_df = df.select("shard", _stable_hash(df, key_col), key_col, struct("*"))
    indexed_df = keyed_df.select("*", monotonically_increasing_id())
    pinned_df = pin(indexed_df.toDF("shard", "hash", "key", "row", "repeat"))
    ranked_df = rank_rows(pinned_df, ["shard", "hash", "key", "repeat"])
    offsets_df = ranked_df.groupBy("shard").agg(F.min("rank").alias("start"))
    return ranked_df.join(broadcast(offsets_df), "shard").selectExpr(
        "row.*", "rank - start AS slot"
    )


def compute_shard_id(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> Column:
    """Return a column with each row's zero-based shard ID. Does not require a shuffle."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, not {num_shards}"
        )
    ship_library(df.sparkSession)
    jump_hash_udf = arrow_udf(
        lambda hashes: pa.array(jump_hash(hashes.to_numpy(), num_shards)), "int"
    )
    return jump_hash_udf(_stable_hash(df, key_col))


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move to new shards when ``num_shards`` grows to ``new_num_shards``."""
    if new_num_shards < num_shards:
        raise ValueError(f"{num_shards} shards cannot grow to {new_num_shards}")
    return df.filter(compute_shard_id(df, new_num_shards, key_col) >= num_shards)


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write ``df`` to a new directory, partitioned by shard. Large shards span multiple tasks."""
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key_col)).hint(
        "rebalance", "shard"
    )
    sharded_df.write.parquet(path, mode="errorifexists", partitionBy="shard")


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard ID: its last pseudo-random jump below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + 1
        next_shard = (shard_ids[active_indices] + 1) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def _stable_hash(df: DataFrame, key_col: str) -> Column:
    """Hash the key, casting integers to long so that widening an ID column moves no rows."""
    is_integral = isinstance(df.select(key_col).schema[0].dataType, IntegralType)
    return xxhash64(col(key_col).cast("long") if is_integral else key_col)

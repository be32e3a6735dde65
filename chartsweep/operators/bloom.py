"""A blocked Bloom filter stored as a table, so it is built and probed with ordinary shuffles.

Each id hashes to one block, a row of eight 64-bit words, and sets one bit in each word (Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter stays
distributed, so it can be larger than the memory of any single machine.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, count, expr, lit

from chartsweep.operators.joins import distinct_keys, join_lookup
from chartsweep.sources.scratch import pin_and_measure

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]

# 72 bytes for 24 ids is 3 bytes per id, with a false positive rate of about 2 in 10,000.
_IDS_PER_BLOCK = 24


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter from a column of integer ids, which may contain nulls and duplicates."""
    (key,) = ids.columns
    ids, metrics = pin_and_measure(distinct_keys(ids, key), ids=count("*"))
    num_blocks = max(1, ceil(metrics["ids"] / _IDS_PER_BLOCK))
    return (
        ids.groupBy(_block(key, num_blocks).alias("block"))
        .agg(*(bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every id in ``bloom_filter`` and for rare false positives."""
    first_row = bloom_filter.select("blocks").first()
    hashed_df = df.withColumn(
        "_block", _block(key, first_row["blocks"] if first_row else 1)
    )
    words_df = bloom_filter.select(col("block").alias("_block"), *_WORD_COLUMNS)
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORD_COLUMNS),
    )
    might_contain = col(key).isNotNull() & coalesce(all_bits_set, lit(False))
    return (
        join_lookup(hashed_df, words_df, "_block")
        .withColumn(flag_col, might_contain)
        .drop("_block", *_WORD_COLUMNS)
    )


def _block(key: str, num_blocks: int) -> Column:
    return expr(f"pmod(xxhash64(bigint({key})), {num_blocks}L)")


def _bit_mask(key: str, word: str) -> Column:
    return expr(f"shiftleft(1L, int(xxhash64('{word}', bigint({key})) & 63))")

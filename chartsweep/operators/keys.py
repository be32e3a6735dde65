"""Select, materialize, count and drain work lists (single-column key sets)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from chartsweep.operators.joins import drop_matching, distinct_keys
from chartsweep.operators.ordering import rank_rows, take_top_rows
from chartsweep.operators.packed_keys import is_packed
from chartsweep.sources.scratch import write_and_read


def select_key_range(root_table: DataFrame, key: str, lo: Any, hi: Any) -> DataFrame:
    """Select the keys between inclusive bounds; null or reversed bounds select nothing."""
    return root_table.filter(col(key).between(lit(lo), lit(hi))).select(key)


def materialize_keys(keys: DataFrame, path: str) -> DataFrame:
    """Snapshot the distinct, non-null keys to ``path``, isolating them from source changes."""
    return write_and_read(distinct_keys(keys, *keys.columns), path)


def count_keys(keys: DataFrame) -> DataFrame:
    """Return a single row with the key count as ``total``."""
    return keys.agg(count("*").alias("total"))


def drain_keys(pending_keys: DataFrame, done_keys: DataFrame) -> DataFrame:
    """Remove ``done_keys``, which may be packed or have nulls and duplicates, from a work list."""
    keys_to_remove = (
        done_keys
        if is_packed(done_keys)
        else distinct_keys(done_keys, *done_keys.columns)
    )
    return drop_matching(pending_keys, keys_to_remove, even=True)


def next_batch(keys: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` smallest keys, with a one-based row number in ``place``."""
    return take_top_rows(keys, keys.columns, size)


def compute_key_quantiles(
    keys: DataFrame, probabilities: Sequence[Fraction]
) -> list[Any]:
    """Compute exact key quantiles using the nearest-rank method.

    For each probability, returns the smallest key with at least that fraction of keys at or
    below it.
    """
    (key,) = keys.columns
    ranked_df = rank_rows(keys, [key])
    total = ranked_df.count()
    ranks = [max(ceil(total * probability) - 1, 0) for probability in probabilities]
    keys_by_rank = dict(
        ranked_df.filter(col("rank").isin(ranks)).select("rank", key).collect()
    )
    return [keys_by_rank.get(rank) for rank in ranks]

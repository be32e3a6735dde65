"""Pre-purge checks for rows that would be left in an inconsistent state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from chartsweep.operators.batches import get_batch_number
from chartsweep.operators.joins import join_lookup, union_all
from chartsweep.operators.ordering import rank_rows
from chartsweep.plans.cascade import Cascade
from chartsweep.plans.documents import ForeignKey
from chartsweep.sources.tables import Tables


def find_new_orphans(
    tables: Tables,
    cascade: Cascade,
    keys: DataFrame,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count the rows that a purge would orphan, per foreign key and deleted parent row.

    Every parent table must contain the root key, which is returned as ``purged_<key>``.
    """
    remaining_tables = cascade.survivors(tables, keys)
    removed_tables = cascade.removed(tables, keys)
    purged_key = f"purged_{cascade.key}"

    def count_orphans(foreign_key: ForeignKey) -> DataFrame:
        parent_df = removed_tables[foreign_key.parent].select(
            col(foreign_key.parent_key).alias("parent_id"),
            col(cascade.key).alias(purged_key),
        )
        child_df = remaining_tables[foreign_key.table].select(
            col(foreign_key.column).alias("parent_id")
        )
        return (
            join_lookup(child_df, parent_df, "parent_id", how="inner")
            .groupBy(
                lit(foreign_key.name).alias("child_column"), "parent_id", purged_key
            )
            .agg(count("*").alias("orphan_rows"))
        )

    return union_all(map(count_orphans, foreign_keys))


def find_guard_leftovers(
    guarded_df: DataFrame,
    guard_df: DataFrame,
    join_key: str,
    keys: DataFrame,
    batch_sizes: Sequence[int],
) -> DataFrame:
    """Return the guarded rows that a batched purge misses but a single pass would delete.

    A row is missed when its ``guard_df`` row, matched on the unique id ``join_key``, is deleted in
    an earlier batch. Each row is returned once per affected batch size, with ``batch_size``,
    ``batch_no`` and ``guard_batch_no`` added.
    """
    (key,) = keys.columns
    ranked_keys = rank_rows(keys, [key])
    guard_ranks = join_lookup(guard_df, ranked_keys, key, how="inner").select(
        join_key, col("rank").alias("guard_rank")
    )
    joined_df = join_lookup(
        join_lookup(guarded_df, ranked_keys, key, how="inner"),
        guard_ranks,
        join_key,
        how="inner",
    )
    return (
        joined_df.filter("guard_rank < rank")
        .withColumn("batch_size", explode(lit(list(batch_sizes))))
        .withColumn("batch_no", get_batch_number("rank", col("batch_size")))
        .withColumn("guard_batch_no", get_batch_number("guard_rank", col("batch_size")))
        .filter("guard_batch_no < batch_no")
        .drop("rank", "guard_rank")
    )

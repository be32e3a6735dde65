"""Skew-tolerant joins between a large table and a key set.

A *key set* is a DataFrame of distinct rows whose column names match the join columns of the
table it is joined to. Nulls never match.

No join forces a broadcast. Spark broadcasts a side that it has measured as small; otherwise
adaptive query execution (AQE) splits the skewed partition of a hot key (or null) across tasks.
AQE only does so if both sides come directly from a shuffle and the next operator does not rely on
their partitioning, which is not the case next to an aggregation on the same key. ``detached``
hides the key equivalence from Spark, so the join and the aggregation each get their own shuffle.
Callers that know the table is not skewed can pass ``even=True`` to avoid the extra shuffle.

Spark estimates the size of a stored key set from its compressed files, which can be a thirtieth
of the hash table the driver must build for a broadcast. A potentially large side is therefore
counted and passed through ``shuffle_if_large`` or ``SharedPins.for_joins`` before the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from chartsweep.operators.packed_keys import contains_key_sql, is_packed
from chartsweep.session import get_broadcast_threshold

# Inclusive (min, max) bounds of a set of integer keys, or None if unknown.
Span = tuple[int, int] | None

# Approximate size of a key in a join hash table, and a key count any driver can safely broadcast.
_HASHED_KEY_BYTES = 100
_MAX_BROADCAST_KEYS = 100_000


def detached(column: str, name: str | None = None) -> Column:
    """Wrap ``column`` in an identity expression that hides its partitioning from the optimizer."""
    return expr(f"greatest(`{column}`, `{column}`) AS `{name or column}`")


def distinct_keys(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the distinct values of ``columns``, excluding rows with a null in any of them."""
    selected_df = rows.select(*columns)
    not_null_sql = " AND ".join(
        f"`{column}` IS NOT NULL" for column in selected_df.columns
    )
    return (
        selected_df.filter(not_null_sql)
        .select(*map(detached, selected_df.columns))
        .distinct()
    )


def exceeds_broadcast_limit(keys: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows of ``keys`` are too many to broadcast unpacked."""
    return (
        row_count > _MAX_BROADCAST_KEYS
        and row_count * _HASHED_KEY_BYTES > get_broadcast_threshold(keys.sparkSession)
    )


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``rows``, regardless of Spark's size estimate."""
    return rows.hint("merge")


def shuffle_if_large(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join for ``rows`` if ``row_count`` is too large to broadcast safely."""
    return shuffled(rows) if exceeds_broadcast_limit(rows, row_count) else rows


def keep_matching(rows: DataFrame, keys: DataFrame, *, even: bool = False) -> DataFrame:
    """Return the rows that match the key set (left semi join), preserving duplicates."""
    return _join(rows, keys, keys.columns, "left_semi", even=even)


def drop_matching(rows: DataFrame, keys: DataFrame, *, even: bool = False) -> DataFrame:
    """Return the rows that do not match the key set (left anti join), preserving duplicates."""
    return _join(rows, keys, keys.columns, "left_anti", even=even)


def drop_matching_any(rows: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that match none of the key sets, preserving duplicates."""
    return reduce(drop_matching, key_sets, rows)


def keep_matching_any(rows: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that match at least one key set, each as many times as in the input."""
    matched_dfs = [
        drop_matching_any(keep_matching(rows, keys), key_sets[:i])
        for i, keys in enumerate(key_sets)
    ]
    return union_all(matched_dfs) if matched_dfs else rows.limit(0)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    *on: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``rows``; ``lookup_df`` must not be skewed."""
    return _join(rows, lookup_df, on, how, where)


def flag_matching(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether each row matches the key set."""
    flagged_df = join_lookup(rows, keys.withColumn(flag_col, lit(True)), *keys.columns)
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def make_span(smallest: object, largest: object) -> Span:
    """Return the span between two keys, or ``None`` unless both are integers.

    Only integers are guaranteed to round-trip through Python unchanged.
    """
    return (smallest, largest) if type(smallest) is type(largest) is int else None


def filter_to_span(rows: DataFrame, column: str, span: Span) -> DataFrame:
    """Filter ``column`` to ``span``, if known. Unlike a join, this is pushed down to the scan."""
    return (
        rows.filter(f"`{column}` >= {span[0]} AND `{column}` <= {span[1]}")
        if span
        else rows
    )


def repartition_for_fanout(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows before a fan-out, since Spark would otherwise coalesce the small input."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, xxhash64(*columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree to avoid quadratic plan analysis time with many inputs.
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle])
    right_df = union_all(dfs[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def _join(
    rows: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
    even: bool = False,
) -> DataFrame:
    key_aliases = {column: f"_probe_{i}" for i, column in enumerate(on)}
    packed = is_packed(right_df)
    if even or packed:
        right_df = right_df.withColumnsRenamed(key_aliases)
    else:
        right_df = right_df.select(
            *(detached(column, alias) for column, alias in key_aliases.items()),
            *(column for column in right_df.columns if column not in key_aliases),
        )
    predicates = (
        contains_key_sql(alias, column) if packed else f"`{column}` = {alias}"
        for column, alias in key_aliases.items()
    )
    join_condition = expr(" AND ".join(predicates))
    joined_df = rows.join(
        right_df, join_condition if where is None else join_condition & where, how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*key_aliases.values())
    )

"""Infer undeclared foreign keys by measuring value overlap between id columns and primary keys.

All columns go through one shuffle, which gives each distinct value a bitmask of the columns it
occurs in. Columns are never joined pairwise, so the cost does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, col, expr, inline, lit, struct

from chartsweep.operators.joins import union_all
from chartsweep.sources.tables import Tables


def discover_relationships(
    tables: Tables, primary_keys: Mapping[str, str], suffix: str = "_id"
) -> DataFrame:
    """Count the values that each non-key column ending in ``suffix`` shares with each primary key.

    A pair is ``proposed`` when at least half of the column's distinct values match.
    """
    parents = list(primary_keys.items())
    candidates = [
        (name, column)
        for name, table in tables.items()
        for column in table.columns
        if column.endswith(suffix) and (name, column) not in parents
    ]
    if not (parents and candidates):
        raise ValueError(
            f"There must be a primary key and another column ending in {suffix!r}"
        )
    columns = [*parents, *candidates]
    mask_columns = sorted(
        {_bitmask_column_name(index) for index in range(len(columns))}
    )
    values = union_all(
        tables[name].select(
            col(column).alias("value"),
            _bit_mask(index).alias(_bitmask_column_name(index)),
        )
        for index, (name, column) in enumerate(columns)
    )
    mask_counts = (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(*(bit_or(mask_column).alias(mask_column) for mask_column in mask_columns))
        .groupBy(*mask_columns)
        .count()
    )
    pairs = (
        struct(
            lit(".".join(columns[child])).alias("child_column"),
            lit(".".join(columns[parent])).alias("parent_column"),
            _has_bit(child).alias("in_child"),
            _has_bit(parent).alias("in_parent"),
        )
        for child, parent in product(
            range(len(parents), len(columns)), range(len(parents))
        )
    )
    # A zero-count placeholder row keeps every pair in the result when the tables are empty.
    placeholder = values.sparkSession.range(1).selectExpr("0L AS count")
    return (
        union_all([mask_counts, placeholder])
        .select("count", inline(array(*pairs)))
        .groupBy("child_column", "parent_column")
        .agg(
            expr("sum(if(in_child, count, 0)) AS child_values"),
            expr("sum(if(in_child AND in_parent, count, 0)) AS matched_values"),
        )
        .withColumn(
            "proposed",
            expr("matched_values > 0 AND 2 * matched_values >= child_values"),
        )
    )


def _bitmask_column_name(index: int) -> str:
    return f"word_{index // 64}"


def _bit_mask(index: int) -> Column:
    return expr(f"shiftleft(1L, {index % 64})")


def _has_bit(index: int) -> Column:
    return expr(f"getbit({_bitmask_column_name(index)}, {index % 64}) = 1")

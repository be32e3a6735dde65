"""Row counts and checksums of stored tables, for reconciling the changes made by a job."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from chartsweep.operators.joins import union_all
from chartsweep.sources.scratch import pin
from chartsweep.sources.tables import Tables

# Limit scans per job: each task reports to the driver on all of the job's scans, not just its own.
_TABLES_PER_JOB = 10


def compute_table_totals(
    tables: Tables, names: Collection[str], **extra_sources: Tables
) -> DataFrame:
    """Return ``row_count`` and ``id_sum`` (the sum of the first column) per ``table_name``.

    A count alone would not reveal that the wrong rows were deleted. Each of ``extra_sources`` adds
    a column with its row count for the same table, or 0 if it lacks that table. With more than
    ``_TABLES_PER_JOB`` tables, the totals are computed eagerly in batches.
    """
    if len(names) > _TABLES_PER_JOB:
        batches = batched(names, _TABLES_PER_JOB)
        return union_all(
            pin(compute_table_totals(tables, batch, **extra_sources))
            for batch in batches
        )
    sources = {"row_count": tables, **extra_sources}
    projected_dfs = [
        _project_for_totals(source[name], table_index, source_index)
        for source_index, source in enumerate(sources.values())
        for table_index, name in enumerate(names)
        if source_index == 0 or name in source
    ]
    # Add one uncounted placeholder row per table so that empty tables appear in the result.
    placeholder_df = (
        projected_dfs[0]
        .sparkSession.range(0, len(names), numPartitions=1)
        .toDF("number")
    )
    count_exprs = (
        expr(f"count_if(place = {source_index}) AS {name}")
        for source_index, name in enumerate(sources)
    )
    totals_df = (
        union_all([*projected_dfs, placeholder_df])
        .groupBy("number")
        .agg(*count_exprs, exact_sum("id", "id_sum"))
    )
    table_name = lit(list(names))[col("number")].alias("table_name")
    return totals_df.select(table_name, *sources, "id_sum")


def summarize_changes(
    before: Tables, after: Tables, names: Collection[str], **extra_sources: Tables
) -> DataFrame:
    """Return ``rows_deleted``, ``rows_after``, ``id_sum`` and ``extra_sources`` counts per table."""
    return compute_table_totals(
        after, names, rows_before=before, **extra_sources
    ).select(
        "table_name",
        (col("rows_before") - col("row_count")).alias("rows_deleted"),
        col("row_count").alias("rows_after"),
        "id_sum",
        *extra_sources,
    )


def first_column_as_number(df: DataFrame) -> Column:
    """Return the first column of ``df`` as a bigint, hashing it if its type is not integral."""
    first_field = df.schema[0]
    sql_function = (
        "bigint" if isinstance(first_field.dataType, IntegralType) else "xxhash64"
    )
    return expr(f"{sql_function}(`{first_field.name}`)")


def exact_sum(column: str, alias: str) -> Column:
    """Sum 64-bit values into a decimal, using 16-bit chunks because decimal addition is slow."""
    chunks = {shift: f"shiftright({column}, {shift}) & 65535" for shift in (0, 16, 32)}
    chunks[48] = f"shiftright({column}, 48)"
    terms = (
        f"CAST(sum({chunks[shift]}) AS decimal(19,0)) * {2**shift}BD"
        for shift in chunks
    )
    return expr(f"CAST(coalesce({' + '.join(terms)}, 0) AS decimal(38,0)) AS {alias}")


def _project_for_totals(
    df: DataFrame, table_index: int, source_index: int
) -> DataFrame:
    """Project ``df`` to the columns needed to compute the totals."""
    index_columns = expr(f"{table_index}L AS number"), expr(f"{source_index} AS place")
    id_value = first_column_as_number(df) if source_index == 0 else expr("bigint(NULL)")
    return df.select(*index_columns, id_value.alias("id"))

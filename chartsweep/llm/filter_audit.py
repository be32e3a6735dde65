"""Audit what each of a small set of filters removes, and at what cost, in every filter order.

All filters are evaluated once per document, producing a bitmask of failures. Documents with the
same part and mask are aggregated into a *cell*, and orders are evaluated only on cells: each cell
folds over the array of all permutations, which is broadcast with the plan, into one weighted struct
per order and step. Each part's arrays are then summed element-wise. The number of orders therefore
does not affect scan or shuffle size, and a skewed part with a third of all rows has no more cells
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from chartsweep.llm.documents import text_or_empty
from chartsweep.operators.joins import join_lookup, repartition_for_fanout
from chartsweep.sources.scratch import pin, checkpoint_result

# Seven filters produce at most 128 cells and 35,280 report rows per part.
MAX_FILTERS = 7

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


@dataclass(frozen=True)
class QualityFilter:
    """A filter with a one-character ``name`` that rejects documents matching the SQL in ``fails``.

    The predicate can reference ``text`` and ``words`` (the text split on ASCII whitespace). With
    ``copies_only``, it applies only to documents that duplicate the text of a smaller id.
    """

    name: str
    fails: str = "true"
    copies_only: bool = False


DEFAULT_FILTERS = (
    QualityFilter("A", "size(words) < 200"),
    QualityFilter("B", "100L * size(array_distinct(words)) < 50L * size(words)"),
    QualityFilter("C", "100L * regexp_count(text, '[A-Z]') > 2L * length(text)"),
    QualityFilter("D", "text RLIKE '[#$%&*|]'"),
    QualityFilter("E", copies_only=True),
)


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Sequence[QualityFilter] = DEFAULT_FILTERS,
    part: str = "source",
) -> DataFrame:
    """Count documents per value of the ``part`` column, ``filter_order`` and 1-based ``step``.

    ``kept`` counts documents remaining after the step, and ``removed`` those it drops.
    ``redundant`` counts documents that fail its filter but were dropped earlier, and
    ``unique_fails`` those that fail only this filter. ``good_lost`` and ``toxic_lost`` count removed
    documents with ``quality`` or ``toxic`` equal to 1 in any of their ``labels`` rows. ``shapley``
    is the filter's total removals over all orders: its Shapley value times the number of orders.

    A null text or part is treated as an empty string, and a null predicate passes. Duplicates are
    detected across parts, even if the original is filtered out. Repeated rows are all counted and
    are not treated as duplicates of each other. A null id sorts last and has no label. Extra
    columns are ignored, and an empty input returns no rows.
    """
    names = [quality_filter.name for quality_filter in filters]
    if not 1 <= len(names) <= MAX_FILTERS or sorted(names) != sorted(
        set("".join(names))
    ):
        raise ValueError(
            f"There must be 1 to {MAX_FILTERS} filters, each with its own character"
        )
    cells = checkpoint_result(
        documents.sparkSession,
        lambda: _count_by_failure_mask(documents, labels, filters, part),
    )
    cell = struct("mask", "documents", "good", "toxic")
    by_part = repartition_for_fanout(
        cells.groupBy("part").agg(collect_list(cell).alias("cells")), "part"
    )
    orders = _permutations_literal(len(names))
    num_filters = len(names)
    steps = by_part.select(
        "part", _sum_step_counts(col("cells"), orders).alias("steps")
    )
    removed_totals = array(
        *(_sum_removed_by_filter(col("steps"), i) for i in range(num_filters))
    )
    return (
        steps.select("part", "steps", removed_totals.alias("credits"))
        .select("part", "credits", posexplode("steps").alias("place", "counts"))
        .select(
            "part",
            _format_filter_order(orders[expr(f"place div {num_filters}")], names).alias(
                "filter_order"
            ),
            (col("place") % num_filters + 1).alias("step"),
            *(f"counts.{name}" for name in COUNT_COLUMNS),
            col("credits")[col("counts.filter")].alias("shapley"),
        )
    )


def _count_by_failure_mask(
    documents: DataFrame, labels: DataFrame, filters: Sequence[QualityFilter], part: str
) -> DataFrame:
    """Count total, good and toxic documents per ``part`` and failure ``mask``."""
    texts = documents.select(
        "doc_id",
        coalesce(documents[part].cast("string"), lit("")).alias("part"),
        text_or_empty().alias("text"),
        array_remove(split(text_or_empty(), r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    filters_by_bit = {1 << i: f for i, f in enumerate(filters)}
    mask = sum(
        when(expr(f.fails), bit).otherwise(0) for bit, f in filters_by_bit.items()
    )
    digest = unhex(sha2("text", 256))
    doc_masks = texts.select(
        "doc_id", "part", mask.alias("mask"), digest.alias("digest")
    )
    if dedup_bits := sum(bit for bit, f in filters_by_bit.items() if f.copies_only):
        doc_masks = _clear_bits_on_originals(pin(doc_masks), dedup_bits)
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    label_counts = (count_if(name).alias(name) for name in ("good", "toxic"))
    cells = join_lookup(doc_masks, doc_labels, "doc_id").groupBy("part", "mask")
    return cells.agg(count("*").alias("documents"), *label_counts)


def _clear_bits_on_originals(doc_masks: DataFrame, bits: int) -> DataFrame:
    """Clear ``bits`` in the mask of the smallest id for each distinct text.

    The id is part of the join key, so heavily duplicated texts do not skew the join.
    """
    originals = (
        doc_masks.groupBy("digest")
        .agg(F.min("doc_id"))
        .toDF("first_digest", "first_id")
    )
    joined = doc_masks.join(
        originals, expr("digest = first_digest AND doc_id <=> first_id"), "left"
    )
    return joined.withColumn(
        "mask", expr(f"if(first_digest IS NULL, mask, mask & {~bits})")
    )


def _permutations_literal(size: int) -> Column:
    """Return all permutations of ``range(size)`` as a literal array of arrays."""
    orders = (
        f"array({', '.join(order)})" for order in permutations(map(str, range(size)))
    )
    return expr(f"array({', '.join(orders)})")


def _sum_step_counts(cells: Column, orders: Column) -> Column:
    """Sum the counts of all ``cells`` into one struct per order and step."""

    def expand_cell(cell: Column) -> Column:
        return flatten(transform(orders, lambda order: _cell_step_counts(cell, order)))

    def add_counts(left: Column, right: Column) -> Column:
        sums = ((left[name] + right[name]).alias(name) for name in COUNT_COLUMNS)
        return struct(left["filter"].alias("filter"), *sums)

    return aggregate(
        F.slice(cells, 2, F.size(cells)),
        expand_cell(cells[0]),
        lambda acc, cell: zip_with(acc, expand_cell(cell), add_counts),
    )


def _cell_step_counts(cell: Column, order: Column) -> Column:
    """Return one cell's contribution to the counts at each step of one order."""
    mask = cell["mask"]

    def append_step(acc: Column, filter_index: Column) -> Column:
        fails = bit_get(mask, filter_index) == 1
        reaches_step = coalesce(try_element_at(acc, lit(-1))["kept"] > 0, lit(True))
        count_specs = (
            (reaches_step & ~fails, "documents"),
            (reaches_step & fails, "documents"),
            (~reaches_step & fails, "documents"),
            (fails & (bit_count(mask) == 1), "documents"),
            (reaches_step & fails, "good"),
            (reaches_step & fails, "toxic"),
        )
        counts = (
            when(condition, cell[weight_field]).otherwise(0).alias(name)
            for name, (condition, weight_field) in zip(COUNT_COLUMNS, count_specs)
        )
        return array_append(acc, struct(filter_index.alias("filter"), *counts))

    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    return aggregate(
        order, array().cast(f"array<struct<filter: int, {fields}>>"), append_step
    )


def _sum_removed_by_filter(steps: Column, filter_index: int) -> Column:
    filter_steps = F.filter(steps, lambda step: step["filter"] == filter_index)
    return aggregate(
        filter_steps, lit(0).cast("long"), lambda acc, step: acc + step["removed"]
    )


def _format_filter_order(order: Column, names: list[str]) -> Column:
    return array_join(
        transform(order, lambda filter_index: lit(names)[filter_index]), ""
    )

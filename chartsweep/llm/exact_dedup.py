"""Exact duplicates by progressive refinement, in built-in functions only.

Texts are equal if they are identical without their ASCII white space. Rows are grouped by that
length, those that share a length by a hash of their first bytes, and only the rows that still
have company are read again and hashed in full. No text is ever shuffled: rows are picked by their
place in the files. Each step is an aggregate, so a text that makes up a third of the corpus is no
harder than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from chartsweep.llm.documents import row_key, text_or_empty
from chartsweep.llm.stored_rows import ParquetRowScan
from chartsweep.operators.joins import drop_matching, join_lookup
from chartsweep.sources.scratch import pin, checkpoint_result

PREFIX_BYTES = 64

_WHITE_SPACE = "\t\n\v\f\r "


def normalised_text() -> Column:
    """The UTF-8 bytes by which texts are compared."""
    blanks = map(lit, reversed(_WHITE_SPACE))
    return reduce(replace, blanks, text_or_empty()).cast("binary")


def find_exact_duplicates(
    documents: DataFrame, prefix_bytes: int = PREFIX_BYTES, **details: Column
) -> DataFrame:
    """Per row: ``doc_id``, the ``keep_id`` and ``group_size`` of its equals, and if it is ``kept``.

    Of equal texts the one with the most code points stays, then that with the smallest id. Null,
    empty and blank texts are all equal. Repeated rows count in ``group_size`` and share their
    verdict. ``details`` are further expressions over ``documents`` to report, by name.
    """
    report = struct("doc_id", *(value.alias(name) for name, value in details.items()))
    stored = ParquetRowScan.of(documents)
    outlines = _compute_blocking_keys(stored, prefix_bytes, report.alias("report"))
    hashed = pin(
        _hash_candidates(stored, _find_singletons(outlines), report.alias("report"))
    )
    groups = hashed.groupBy("digest").agg(
        F.min("claim").alias("best"), count("*").alias("group_size")
    )
    compared = join_lookup(hashed, groups, "digest").selectExpr(
        "report", "best.key.doc_id AS keep_id", "group_size", "claim = best AS kept"
    )
    alone = drop_matching(outlines, hashed.select("place"), even=True).selectExpr(
        "report", "report.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    reported = (col("report")[name].alias(name) for name in details)
    return alone.unionByName(compared).select(
        "report.doc_id", "keep_id", "group_size", "kept", *reported
    )


def drop_exact_duplicates(
    documents: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """One row, with all its columns, of each group that ``exact_duplicates`` finds."""
    stored = ParquetRowScan.of(documents)

    def staying() -> DataFrame:
        loners = pin(_find_singletons(_compute_blocking_keys(stored, prefix_bytes)))
        first = F.min(struct("claim", "place"))["place"].alias("place")
        return loners.union(
            _hash_candidates(stored, loners)
            .groupBy("digest")
            .agg(first)
            .select("place")
        )

    return stored.at(checkpoint_result(documents.sparkSession, staying))


def _compute_blocking_keys(
    stored: ParquetRowScan, prefix_bytes: int, *more: Column
) -> DataFrame:
    length = F.length("content")
    prefix = xxhash64(substring("content", 1, prefix_bytes))
    contents = stored.describe(normalised_text().alias("content"), *more)
    return pin(
        contents.withColumns({"length": length, "prefix": prefix}).drop("content")
    )


def _find_singletons(outlines: DataFrame) -> DataFrame:
    """The places of the rows with a length of their own, then of those with such a prefix."""
    by_length = pin(_filter_unique_by(outlines, "length"))
    by_prefix = _filter_unique_by(
        drop_matching(outlines, by_length.select("length")), "length", "prefix"
    )
    return by_length.select("place").union(by_prefix.select("place"))


def _filter_unique_by(outlines: DataFrame, *columns: str) -> DataFrame:
    place = expr(
        "named_struct('file', min(place.file), 'row', min(place.row)) AS place"
    )
    return (
        outlines.groupBy(*columns)
        .agg(place, count("*").alias("rows"))
        .filter("rows = 1")
    )


def _hash_candidates(
    stored: ParquetRowScan, loners: DataFrame, *more: Column
) -> DataFrame:
    """All other rows with their ``digest`` and their ``claim``, of which the smallest wins."""
    claim = struct(
        (-F.length(text_or_empty())).alias("brevity"), row_key().alias("key")
    )
    digest = unhex(sha2(normalised_text(), 256)).alias("digest")
    return stored.except_at(loners, stored.place, claim.alias("claim"), digest, *more)

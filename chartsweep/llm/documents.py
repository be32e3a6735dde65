"""Column expressions for the text and row key of a document table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a key that sorts by id, nulls last, with a text hash for duplicate or null ids."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )

"""Small document tables for tests. All texts are synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.support import create_df, shuffled_columns

# Extra columns whose names collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "word",
        "bits",
        "rank",
        "shard",
        "slot",
        "kept",
        "ids",
        "spans",
        "count",
    ),
    *(
        "fingerprint",
        "length",
        "start",
        "label",
        "row_key",
        "report",
        "digest",
        "words",
        "node",
    ),
)

VERY_LONG_TEXT = " ".join(f"w{i % 9973}x{i % 7}" for i in range(70_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "The same words  in a row."),
    (5, "The same words  in a row."),
    (5, "The same  words in a row."),
    (5, "Another text under the same id."),
    (None, "The same words  in a row."),
    (None, "A text without an id, naïve 🙂 and　wide."),
    (None, None),
    (-(2**63), "<|endoftext|> written out  <|endoftext|>"),
    (2**63 - 1, VERY_LONG_TEXT),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    df = create_df(spark, "doc_id long, text string", rows)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sample_rows(data_dir, scale="sf0.001"):
    table = pq.read_table(
        data_dir / scale / "documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


@contextmanager
def noting_shuffles():
    """Record the names of the columns shuffled by any DataFrame written inside the block."""
    column_names = set()
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        column_names.update(*shuffled_columns(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield column_names


def prose(seed, num_words=200):
    rng = Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(num_words))


def connected_components(nodes, has_edge):
    """Return each node's connected component as a set of indices, computed by brute force."""
    components = [{index} for index in range(len(nodes))]
    for i in range(len(nodes)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(nodes[i], nodes[j]):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return components


def smallest(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)

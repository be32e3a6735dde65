"""Near-duplicate detection using the Hamming distance between SimHashes (Charikar, 2002).

Fingerprints are deduplicated before the search and joined back afterwards, so any number of exact
copies costs a single search point. The search itself, implemented in ``vantage``, is exact.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count
from xxhash import xxh64_intdigest

from chartsweep.llm.documents import row_key
from chartsweep.llm.stored_rows import ParquetRowScan
from chartsweep.llm.tasks import apply_text_udf
from chartsweep.llm.vantage import find_spanning_edges
from chartsweep.operators.graph import connected_components
from chartsweep.operators.joins import join_lookup
from chartsweep.sources.scratch import pin, checkpoint_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each connected
    component is a group, identified by its smallest ID, which is also the document that is kept.
    Null, empty and whitespace-only texts have fingerprint 0 and are linked like any other.
    Duplicate rows count towards ``group_size``.
    """
    spark = documents_df.sparkSession
    fingerprints_df = documents_df.select(
        *_key_and_fingerprint_columns(spark, shingle_words)
    )
    return checkpoint_result(
        spark,
        lambda: _cluster_fingerprints(pin(fingerprints_df), max_distance).drop(
            "row_key"
        ),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_near_duplicates``."""
    spark = documents_df.sparkSession
    scan = ParquetRowScan.of(documents_df)

    def find_kept_locations() -> DataFrame:
        clustered_df = _cluster_fingerprints(
            pin(scan.describe(*_key_and_fingerprint_columns(spark, shingle_words))),
            max_distance,
        )
        deduplicated_df = (
            clustered_df.filter("kept")
            .groupBy("fingerprint")
            .agg(F.min("place").alias("place"))
        )
        return deduplicated_df.select("place")

    return scan.at(checkpoint_result(spark, find_kept_locations))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a UTF-8 text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with too few words for a full
    shingle is treated as one shingle. The result is signed so that it fits in a Spark long.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    encoded_texts = texts.view(pa.binary()).to_pylist()
    return pa.array(
        [fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
    )


def _key_and_fingerprint_columns(
    spark: SparkSession, shingle_words: int
) -> tuple[Column, Column]:
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    fingerprint_col = apply_text_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    return row_key().alias("row_key"), fingerprint_col.alias("fingerprint")


def _cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    distinct_df = pin(
        df.groupBy("fingerprint").agg(
            F.min("row_key").alias("best"), count("*").alias("rows")
        )
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    labels_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "smallest AS label"
    )
    label_col = coalesce("label", "fingerprint")
    labelled_df = pin(
        join_lookup(distinct_df, labels_df, "fingerprint").withColumn(
            "label", label_col
        )
    )
    groups_df = labelled_df.groupBy("label").agg(
        F.min("best").alias("best"), F.sum("rows").alias("rows")
    )
    group_lookup_df = join_lookup(
        labelled_df.select("fingerprint", "label"), groups_df, "label"
    )
    return join_lookup(df, group_lookup_df, "fingerprint").selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "best.doc_id AS component_id",
        "rows AS group_size",
        "row_key = best AS kept",
        *df.drop("fingerprint").columns,
    )

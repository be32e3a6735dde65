"""Build training sequences by power-of-two decomposition, without padding or mixing documents.

Each document is split into chunks according to the binary representation of its token count,
longest first, and each chunk becomes one sequence. Sequences of the same length form a bucket, from
which a trainer samples fixed-shape batches (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

import os
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from chartsweep.llm.stored_rows import ParquetRowScan, get_file_and_block
from chartsweep.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    resident,
    make_struct_array,
)
from chartsweep.llm.vocabulary import Vocabulary, broadcast_tokenizer
from chartsweep.llm.words import ID_LISTS, EncodingCache, split_words
from chartsweep.operators.ordering import rank_rows, add_running_totals
from chartsweep.sources.scratch import pin

MAX_LENGTH = 2048
EOS_TOKEN_ID = 1

# NumPy dtypes for little-endian uint32 and uint16.
WIDE_IDS, NARROW_IDS = "<u4", "<u2"

# Enough bytes for one key and one value for each of 32 buckets.
_SHIFTS_BYTES = 512

_CHUNKS_SCHEMA = "array<struct<start: long, length: long, doc_tokens: long, ids_crc32: long, ids: binary>>"


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    id_type: str = WIDE_IDS,
) -> DataFrame:
    """Return one row per sequence; see ``decompose_documents`` and ``bucket_without_shuffle``."""
    return bucket_without_shuffle(
        decompose_documents(documents, tokenizer, max_length, end_id, id_type)
    )


def decompose_documents(
    documents: DataFrame,
    tokenizer: str,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    id_type: str = WIDE_IDS,
) -> DataFrame:
    """Tokenize documents and split them into chunks with power-of-two lengths.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids_crc32`` and ``ids`` per chunk.

    ``end_id`` is appended to the token ids of the full text, so a null or empty text yields one
    chunk of length 1. Every token belongs to exactly one chunk, and duplicate rows are each packed.
    Decode ``ids`` with ``numpy.frombuffer(ids, id_type)``; a dtype too small for the vocabulary
    raises ``ValueError``. The checksum is always computed on ``WIDE_IDS``, whatever the ``id_type``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"The greatest length must be a power of two, not {max_length}"
        )
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)
    if max(end_id, *Vocabulary(definition.value).tokens) > np.iinfo(id_type).max:
        raise ValueError(f"The ids do not all fit the type {id_type}")

    def tokenize_and_chunk(texts: pa.StringArray) -> pa.ListArray:
        ids = resident(_build_cached_encoder, definition.value).encode_lists(
            split_words(texts)
        )
        return _split_power_of_two_chunks(ids, max_length, end_id, id_type)

    return documents.select(
        "doc_id",
        inline(
            apply_text_udf(documents.sparkSession, tokenize_and_chunk, _CHUNKS_SCHEMA)
        ),
    )


def bucket_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``bucket`` (log2 of the length), ``sequence_id`` and ``offset`` to each chunk.

    Sequence ids are consecutive from 0, ordered by bucket, ``doc_id`` and ``start``, so each bucket
    is a contiguous id range regardless of the input layout. The offset is always 0 because a chunk
    fills its sequence. Only those three keys are sorted, in ranges that split even the largest
    bucket. The other columns go through one evenly distributed shuffle to join the sequence ids, so
    this is intended for reports that omit the token ids.
    """
    bucket = bit_count(col("length") - 1)
    stored = pin(
        chunks.withColumns({"bucket": bucket, "piece": monotonically_increasing_id()})
    )
    sort_keys = ["bucket", "doc_id", "start", "piece"]
    sequence_ids = rank_rows(stored.select(*sort_keys), sort_keys).selectExpr(
        "piece", "rank AS sequence_id"
    )
    return (
        stored.join(sequence_ids, "piece")
        .drop("piece")
        .withColumn("offset", lit(0).cast("long"))
    )


def bucket_without_shuffle(chunks: DataFrame) -> DataFrame:
    """Like ``bucket_chunks``, but assign sequence ids in storage order within each bucket.

    Chunks are never shuffled. Each task writes its partition sorted by bucket, so a block of rows
    needs only one value per bucket: the shift from row index to sequence id.
    """
    bucket = bit_count(col("length") - 1)
    bucketed = chunks.withColumns({"bucket": bucket, "task": spark_partition_id()})
    scan = ParquetRowScan(
        pin(bucketed.sortWithinPartitions("bucket", "doc_id", "start"))
    )
    row_ranges = (
        scan.describe("bucket", "task")
        .groupBy("bucket", "task", *get_file_and_block(col("place")))
        .agg(count("*").alias("pieces"), F.min("place.row").alias("first_row"))
    )
    running_totals = add_running_totals(
        pin(row_ranges), ["bucket", "task", "file", "block"], ["pieces"]
    )
    shift = struct("bucket", col("pieces_before") - col("first_row"))
    shifts = running_totals.groupBy("file", "block").agg(
        map_from_entries(collect_list(shift))
    )

    def assign_sequence_ids(df: DataFrame, shift_by_bucket: Column) -> DataFrame:
        sequence_id = scan.place["row"] + shift_by_bucket[col("bucket")]
        offset = lit(0).cast("long")
        return df.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
            "task"
        )

    return scan.annotated(shifts, _SHIFTS_BYTES, assign_sequence_ids)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet partitioned by bucket, failing if ``path`` already exists."""
    sequences.write.parquet(path, mode="errorifexists", partitionBy="bucket")


def _split_power_of_two_chunks(
    id_lists: pa.ListArray, max_length: int, end_id: int, id_type: str
) -> pa.ListArray:
    doc_offsets = id_lists.offsets.to_numpy().astype(np.int64)
    ids = np.insert(id_lists.values.to_numpy(), doc_offsets[1:], end_id).astype(
        WIDE_IDS
    )
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // chunk_sizes
    chunk_counts[:, 1:] &= 1
    lengths = np.tile(chunk_sizes, len(doc_lengths)).repeat(chunk_counts.ravel())
    chunk_offsets = lengths_to_offsets(lengths)
    chunks_per_doc = chunk_counts.sum(axis=1)
    output_ids = ids.astype(id_type, copy=False)
    buffers = [
        None,
        pa.py_buffer(chunk_offsets * output_ids.itemsize),
        pa.py_buffer(output_ids),
    ]
    chunks = make_struct_array(
        start=chunk_offsets[:-1]
        - (np.cumsum(doc_lengths) - doc_lengths).repeat(chunks_per_doc),
        length=lengths,
        doc_tokens=doc_lengths.repeat(chunks_per_doc),
        ids_crc32=np.array(
            [crc32(ids[start:end]) for start, end in pairwise(chunk_offsets)], np.int64
        ),
        ids=pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(chunks_per_doc), chunks)


def _build_cached_encoder(definition: str) -> EncodingCache:
    # A Spark task has one core, but tokenizers would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    return EncodingCache(encode, portion=1 << 10)

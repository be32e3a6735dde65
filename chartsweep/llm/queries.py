"""Queries that run each operator on a full table of a plain database and return a compact report.

Large outputs such as token ids and payloads are reported as checksums, so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from chartsweep.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    warc,
)
from chartsweep.llm.documents import text_or_empty
from chartsweep.llm.pii_rules import BASE_KINDS
from chartsweep.llm.vocabulary import get_tokenizer_path
from chartsweep.sources.scratch import pin, checkpoint_result, scratch_path
from chartsweep.sources.tables import scan_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 8

CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Return every document chunk with its packed sequence and the CRC-32 of its token ids."""
    documents = scan_table(spark, location, "documents")
    chunks = packing.decompose_documents(documents, get_tokenizer_path(BYTE_TOKENIZER))
    return packing.bucket_chunks(chunks.drop("ids")).select(*CHUNK_COLUMNS, "bucket")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives and return a summary of each page as read back."""

    def round_trip() -> DataFrame:
        archive_dir = scratch_path(spark, "archives")
        warc.write_pages(scan_table(spark, location, "pages"), archive_dir)
        summary_cols = {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
        records = pin(
            warc.read_pages(spark, archive_dir)
            .withColumns(summary_cols)
            .drop("payload", "url")
        )
        resolved_df = warc.resolve_revisits(records, *summary_cols)
        return resolved_df.select("page_id", *summary_cols, "record_type", "refers_to")

    return checkpoint_result(spark, round_trip)


def near_duplicate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(scan_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encoded_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = scan_table(spark, location, "documents")
    # Serialise via JSON because, unlike a cast, it does not allocate a string object per id.
    serialised_ids = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    return bpe.encode_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's same-label links at cosine similarity >= 0.93, and its group."""
    return embedding_dedup.find_similar_vectors(
        scan_table(spark, location, "embeddings")
    )


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""
    pii_df = pii.detect_pii(scan_table(spark, location, "documents"))
    count_cols = (
        size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    )
    return pii_df.select(
        "doc_id",
        *count_cols,
        sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def duplicate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its text without whitespace."""
    digest = sha2(exact_dedup.normalised_text(), 256)
    documents = scan_table(spark, location, "documents")
    return exact_dedup.find_exact_duplicates(documents, text_sha256=digest)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a quality model fitted on the same corpus."""
    return quality.score_quality(scan_table(spark, location, "documents"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    sized_df = scan_table(spark, location, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(sized_df, NUM_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.compute_shard_id(sharded_df, NUM_SHARDS + 1)
    )


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    documents = scan_table(spark, location, "documents")
    return token_counts.count_tokens(documents, get_tokenizer_path(WORD_TOKENIZER))


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """Report what five common filters remove per source at each step of all 120 orderings."""
    documents, labels = (
        scan_table(spark, location, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filters(documents, labels)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return concat_ws(",", transform(spans, format_span))

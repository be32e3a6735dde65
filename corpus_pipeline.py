"""Build training sequences from raw documents: filter, deduplicate (exact and near), redact, pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns. See ``chartsweep.llm`` for how null IDs, duplicate
rows, extra columns and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <database> <output>
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chartsweep.llm import exact_dedup, packing, pii, quality, simhash
from chartsweep.llm.queries import BYTE_TOKENIZER, CHUNK_COLUMNS
from chartsweep.llm.vocabulary import get_tokenizer_path
from chartsweep.session import build_session
from chartsweep.sources import files
from chartsweep.sources.scratch import (
    checkpoint_result,
    scratch_scope,
    load_or_materialize,
)
from chartsweep.sources.tables import scan_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model fit on ``docs``, including null and blank texts."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted_df = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with 16-bit ``ids``. Empty text yields the EOS token."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    sequences_df = packing.pack_documents(
        docs, tokenizer_path, id_type=packing.NARROW_IDS
    )
    return sequences_df.select(*CHUNK_COLUMNS, "bucket", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared checkpoint directory, so losing an
    executor only recomputes part of one stage. A checkpoint is deleted once the next is complete.
    """

    def run_stages(stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return scan_table(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return checkpoint_result(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but persist each stage's output under ``folder`` and skip completed stages.

    The folder is tied to the first database it is used with, which must not change between runs.
    """
    source_path = files.qualify_path(spark, sf_dir)
    marker_path = f"{folder}/database.txt"
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, source_path)
    if (recorded_source := files.read_text(spark, marker_path)) != source_path:
        raise ValueError(f"The stages in {folder} are those of {recorded_source}")
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the sequences of a corpus to a new folder, with one subfolder per bucket."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("database", help="a folder that holds documents.parquet")
    parser.add_argument("output")
    parser.add_argument(
        "--stages", help="a folder to keep each stage's result in, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    files.validate_output_path(spark, args.output)
    run_pipeline = partial(run_resumably, folder=args.stages) if args.stages else run
    with scratch_scope(spark):
        packing.write_buckets(run_pipeline(spark, args.database), args.output)


if __name__ == "__main__":
    main()

"""Commands that apply one operator to a whole table and write the result to a new folder.

python -m chartsweep.llm <command> <database> <output>
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from chartsweep.llm import queries
from chartsweep.llm.chat import format_chat_log
from chartsweep.llm.manifest import Manifest
from chartsweep.session import build_session
from chartsweep.sources.files import validate_output_path
from chartsweep.sources.scratch import scratch_scope
from chartsweep.sources.tables import scan_table

REPORTS = (
    queries.quality_scores,
    queries.filter_interactions,
    queries.duplicate_texts,
    queries.near_duplicate_texts,
    queries.near_duplicate_vectors,
    queries.personal_data,
    queries.encoded_texts,
    queries.document_token_counts,
    queries.packed_sequences,
    queries.document_shards,
    queries.archived_pages,
)

_TABLES_HELP = "a folder with one <table>.parquet per table"


def main(argv: Sequence[str] | None = None) -> None:
    """Write a report on a corpus, its manifest, or its formatted conversations."""
    parser = ArgumentParser(prog="chartsweep.llm", description=main.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        named: Callable, reads: str = _TABLES_HELP, **defaults: object
    ) -> ArgumentParser:
        command = commands.add_parser(named.__name__.strip("_"), help=named.__doc__)
        command.add_argument("database", help=reads)
        command.add_argument("output", help="a new folder outside the database")
        command.set_defaults(**{"run": named, **defaults})
        return command

    for report in REPORTS:
        add(report, run=_report, report=report)
    add(_write_manifest)
    revise = add(
        _revise_manifest, reads="a folder whose documents.parquet has the new rows"
    )
    revise.add_argument(
        "--manifest", required=True, help="the folder of the earlier manifest"
    )
    revise.add_argument(
        "--withdrawn", help="Parquet with the doc_id of the documents that go"
    )
    prove = add(_prove_documents, reads="the folder of a manifest")
    prove.add_argument(
        "--ids", type=int, nargs="+", required=True, help="the documents to prove"
    )
    add(_unverified_documents).add_argument(
        "--manifest", required=True, help="its folder"
    )
    compare = add(_changed_documents, reads="the folder of the later manifest")
    compare.add_argument(
        "--since", required=True, help="the folder of the earlier manifest"
    )
    add(_format_chats).add_argument(
        "--table", default="chat_events", help="the event log"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    validate_output_path(spark, args.output, [args.database])
    with scratch_scope(spark):
        args.run(spark, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    args.report(spark, args.database).write.parquet(args.output, mode="errorifexists")


def _write_manifest(spark: SparkSession, args: Namespace) -> None:
    """The Merkle manifest of the documents; its root is printed."""
    manifest = Manifest.of(scan_table(spark, args.database, "documents"))
    manifest.write(args.output)
    print(manifest.root)


def _revise_manifest(spark: SparkSession, args: Namespace) -> None:
    """The manifest after a delivery, without reading the older texts; its root is printed."""
    withdrawn = spark.read.parquet(args.withdrawn) if args.withdrawn else None
    delivered = scan_table(spark, args.database, "documents")
    manifest = Manifest.read(spark, args.manifest).revised(delivered, withdrawn)
    manifest.write(args.output)
    print(manifest.root)


def _prove_documents(spark: SparkSession, args: Namespace) -> None:
    """The proofs that a few documents belong to a stored manifest."""
    wanted = spark.range(1).select(explode(lit(args.ids)).alias("doc_id"))
    proofs = Manifest.read(spark, args.database).proofs(wanted)
    proofs.write.parquet(args.output, mode="errorifexists")


def _unverified_documents(spark: SparkSession, args: Namespace) -> None:
    """Every document that was changed, lost or added since a manifest was written."""
    documents = scan_table(spark, args.database, "documents")
    failed = (
        Manifest.read(spark, args.manifest).verify(documents).filter("NOT verified")
    )
    failed.write.parquet(args.output, mode="errorifexists")


def _changed_documents(spark: SparkSession, args: Namespace) -> None:
    """Every document in which two stored manifests differ; neither corpus is read."""
    changes = Manifest.read(spark, args.database).changes_since(
        Manifest.read(spark, args.since)
    )
    changes.write.parquet(args.output, mode="errorifexists")


def _format_chats(spark: SparkSession, args: Namespace) -> None:
    """Every conversation of an event log as a training text, with its loss mask."""
    events = scan_table(spark, args.database, args.table)
    format_chat_log(events).write.parquet(args.output, mode="errorifexists")


if __name__ == "__main__":
    main()

"""The command line: one subcommand per job. Cluster settings come from ``spark-submit``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chartsweep.codes import changes, descriptions, notices, release
from chartsweep.functions.times import timestamp_ntz_literal
from chartsweep.integrity import archive, orphans
from chartsweep.integrity.comparison import compare_databases
from chartsweep.plans.cascade import Cascade
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.purge import id_folders
from chartsweep.purge.catalog import purge_database, resume_database
from chartsweep.purge.catalog_records import superseded_files
from chartsweep.purge.catalog_turns import find_abandoned_files
from chartsweep.purge.job import Purge, PurgeResult
from chartsweep.purge.journal import Journal
from chartsweep.purge.late_rows import sweep_late_rows
from chartsweep.purge.options import DEFAULT_BATCH_SIZE, MODES, NORMAL, PurgeOptions
from chartsweep.purge.queue import run_queue
from chartsweep.purge.restore import restore
from chartsweep.purge.retention import DOCUMENTS_BY_MONTH
from chartsweep.purge.retirement import STALE_WRITE_TIMEOUT, release_files
from chartsweep.purge.state import (
    PurgeState,
    UnfinishedPurge,
    progress_table_name,
    require_no_pending_purge,
)
from chartsweep.purge.summary import summarize_changes, compute_table_totals
from chartsweep.queries.catalog import QUERIES
from chartsweep.session import build_session
from chartsweep.sources import text_files
from chartsweep.sources.clustering import compact, get_file_ranges
from chartsweep.sources.database import open_database
from chartsweep.sources.inventory import UnusedFiles, rows_on_storage, find_unused_files
from chartsweep.sources.merging import merge_small_files
from chartsweep.sources.schemas import ID_COLUMNS, SCHEMAS
from chartsweep.sources.store import PublishConflict, Snapshot, TableStore
from chartsweep.sources.tables import PlainDatabase
from chartsweep.streaming import codes as code_streams
from chartsweep.streaming import purges as purge_streams
from chartsweep.streaming.portions import read_file_stream

DEFAULT_LOOKUP_TABLE = "diagnosis_codes"

_DATABASE_HELP = "a store, a folder of <table>.parquet, or catalog:<database>"

# Each streaming job with the table whose rows it reads.
_STREAM_INPUTS = {
    "purge-requests": "purge_requests",
    "late-rows": "doc_icd",
    "failure-bursts": "failure_log",
    "code-notices": "code_file_lines",
    "claim-validation": "doc_icd",
}

# Errors that a user can act on from their text alone.
_HANDLED_ERRORS = (
    ValueError,
    OSError,
    AnalysisException,
    PublishConflict,
    UnfinishedPurge,
    release.ReleaseOutOfStep,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chartsweep").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except _HANDLED_ERRORS as error:
        print(f"chartsweep: {error}", file=sys.stderr)
        return 1
    return 0


def _init(spark: SparkSession, args: Namespace) -> None:
    """Start a store from a folder of Parquet tables, without copying them."""
    names = args.tables or list(PlainDatabase(spark, args.database))
    TableStore.over(spark, args.store, args.database, names)
    print(f"Version 0 has the tables {', '.join(names)}")


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the current version, how many keys await their purge, and each table's totals."""
    store = TableStore(spark, args.store)
    current = store.snapshot()
    state = PurgeState.of(current)
    print(
        f"Version {current.version}, with {state.pending if state else 0} pending key(s)"
    )
    on_storage = {name: rows_on_storage(store, name) for name in current}
    _print_rows(compute_table_totals(current, current, rows_on_storage=on_storage))


def _unused_files(spark: SparkSession, args: Namespace) -> None:
    """List one kind of the files that the current tables do not use."""
    store = TableStore(spark, args.store)
    require_no_pending_purge(store.snapshot())
    for path in getattr(find_unused_files(store), args.kind):
        print(path)


def _release_files(spark: SparkSession, args: Namespace) -> None:
    """List the files that no table or job will need again; deleting them makes purges final."""
    for path in release_files(spark, args.store, timedelta(hours=args.patience)):
        print(path)


def _sort_into_folders(spark: SparkSession, args: Namespace) -> None:
    """Keep the tables in one folder per id range, so that purges open only their own ranges."""
    store = TableStore(spark, args.store)
    cascade = _cascade(args)
    after = id_folders.sort_into_folders(store, cascade, args.ranges)
    totals = id_folders.compute_partition_totals(cascade.tables, row_count=after)
    _print_rows(totals.orderBy(*totals.columns))


def _sort_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Move the rows that were appended since the last sorting into their id folders."""
    print(
        f"Version {id_folders.sort_arrivals(TableStore(spark, args.store)).version} is sorted"
    )


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Show the keys whose rows differ between two databases, or two versions of a store."""
    before = open_database(spark, args.before, args.before_version)
    after = open_database(spark, args.after, args.after_version)
    found = compare_databases(spark, before, after, dict(args.key))
    for mismatch in found.mismatches:
        print(mismatch)
    _write_or_show(found.differences, args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge tables into few files with separate id ranges."""
    _run_compaction(spark, args, compact)


def _merge_small_files(spark: SparkSession, args: Namespace) -> None:
    """Like compact, but rewrite only the files that are small or overlap."""
    _run_compaction(spark, args, merge_small_files)


def _run_compaction(
    spark: SparkSession, args: Namespace, job: Callable[..., Snapshot]
) -> None:
    store = TableStore(spark, args.store)
    declared = {
        name: ID_COLUMNS[name] for name in store.snapshot() if name in ID_COLUMNS
    }
    id_columns = dict(args.table) if args.table else declared
    ranges = get_file_ranges(job(store, id_columns, args.rows), id_columns)
    _print_rows(ranges.orderBy("table_name", "file_no"))


def _journal(spark: SparkSession, args: Namespace) -> None:
    """Show all that the latest purge has done so far, whether it is running or has ended."""
    store = TableStore(spark, args.store)
    journal = Journal(store, args.name) if args.name else Journal.latest(store)
    _print_rows(journal.history().orderBy("recorded_at"))


def _progress(spark: SparkSession, args: Namespace) -> None:
    """Show the finished batches of the store's purges, with their bounds and messages."""
    current = TableStore(spark, args.store).snapshot()
    name = progress_table_name(_cascade(args))
    if name not in current:
        raise FileNotFoundError(f"No purge has finished a batch in {args.store}")
    batches = current[name].orderBy("started_at", "done")
    _print_rows(
        batches.filter(batches["started_at"] >= timestamp_ntz_literal(args.since))
        if args.since
        else batches
    )


def _purge_range(spark: SparkSession, args: Namespace) -> None:
    """Purge the documents between two inclusive ids."""
    _show_summary(
        _build_purge(spark, args).purge_range(
            args.lo, args.hi, _build_purge_options(args)
        ),
        args,
    )


def _purge_one(spark: SparkSession, args: Namespace) -> None:
    """Purge one document."""
    _show_summary(
        _build_purge(spark, args).purge_one(args.id, _build_purge_options(args)), args
    )


def _purge_keys(spark: SparkSession, args: Namespace) -> None:
    """Purge the documents on a stored list."""
    _show_summary(
        _build_purge(spark, args).purge_keys(
            spark.read.parquet(args.keys), _build_purge_options(args)
        ),
        args,
    )


def _purge_marked(spark: SparkSession, args: Namespace) -> None:
    """Finish the documents that carry a purge mark, each in the mode of its mark."""
    _show_summary(
        _build_purge(spark, args).purge_marked(_build_purge_options(args)), args
    )


def _purge_queue(spark: SparkSession, args: Namespace) -> None:
    """Run a queue of purge requests in one pass."""
    requests = spark.read.schema(SCHEMAS["purge_requests"]).parquet(args.requests)
    _show_summary(run_queue(_build_purge(spark, args), requests).purge, args)


def _purge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Purge the documents on a stored list from a database of the catalog."""
    keys = spark.read.parquet(args.keys)
    cascade = _cascade(args)
    options = _build_purge_options(args)
    done = purge_database(
        spark, args.database, cascade, keys, options, args.now, _say, args.mark
    )
    for path in done.superseded:
        print(f"Superseded, but still holding purged rows: {path}")


def _resume_catalog(spark: SparkSession, args: Namespace) -> None:
    """Finish a purge of a catalog database that broke off, as it was ordered."""
    if not resume_database(spark, args.database, _say, args.take_over):
        print("No purge is pending")


def _superseded_files(spark: SparkSession, args: Namespace) -> None:
    """List the files that purges of a catalog database have replaced, or written in vain."""
    abandoned = [] if args.outside else find_abandoned_files(spark, args.database)
    for path in sorted(
        {*superseded_files(spark, args.database, args.outside), *abandoned}
    ):
        print(path)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Finish a purge that broke off, by the rules and options it was started with."""
    if state := PurgeState.of(TableStore(spark, args.store).snapshot()):
        _show_summary(_build_purge(spark, args, state.cascade).resume(args.limit), args)
    else:
        print("No purge is pending")


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Bring back documents that were purged with --keep-removed."""
    store = TableStore(spark, args.store)
    cascade = _cascade(args)
    _print_rows(
        compute_table_totals(
            restore(store, cascade, spark.read.parquet(args.keys)), cascade.tables
        )
    )


def _load_months(spark: SparkSession, args: Namespace) -> None:
    """Add documents, diagnoses and procedures to a store, new or not, in monthly folders."""
    store = TableStore(spark, args.store)
    if not store.exists():
        store = TableStore.create(spark, args.store)
    loaded = DOCUMENTS_BY_MONTH.load(store, PlainDatabase(spark, args.database))
    _print_rows(compute_table_totals(loaded, DOCUMENTS_BY_MONTH.tables))


def _expire_months(spark: SparkSession, args: Namespace) -> None:
    """Purge from a store of monthly folders what was received before a time."""
    store = TableStore(spark, args.store)
    before = store.snapshot()
    months = DOCUMENTS_BY_MONTH.changes(
        before, DOCUMENTS_BY_MONTH.expire(store, args.cutoff)
    )
    _print_rows(months.filter("action != 'kept'").orderBy(*months.columns))


def _sweep_orphans(spark: SparkSession, args: Namespace) -> None:
    """Remove the rows whose parent is gone, and the rows that depend on them."""
    store = TableStore(spark, args.store)
    before = store.snapshot()
    _print_rows(
        summarize_changes(
            before, orphans.sweep_orphans(store), orphans.ORPHAN_SWEEP_TABLES
        )
    )


def _sweep_late_rows(spark: SparkSession, args: Namespace) -> None:
    """Remove what writers have appended for the documents of the latest purge since it ended."""
    print(
        f"Version {sweep_late_rows(TableStore(spark, args.store)).version} has no late rows"
    )


def _sweep_audits(spark: SparkSession, args: Namespace) -> None:
    """Remove results of vanished documents, and unused audits and parameters older than a time."""
    store = TableStore(spark, args.store)
    before = store.snapshot()
    after = orphans.sweep_unused_audits(store, args.cutoff)
    _print_rows(summarize_changes(before, after, orphans.AUDIT_TABLES))


def _repair_stamps(spark: SparkSession, args: Namespace) -> None:
    """Stamp the archive log rows of documents that are gone."""
    repaired = archive.repair_deletion_timestamps(
        TableStore(spark, args.store), args.now
    )
    _print_rows(repaired.groupBy("finding").count())


def _release_codes(spark: SparkSession, args: Namespace) -> None:
    """Add the new codes of some notices to lookups and description files."""
    lookups = [
        release.Lookup(TableStore(spark, root)) for root in (args.store, *args.also)
    ]
    done = release.release_codes(
        args.notices, lookups, args.descriptions, args.output, args.date
    )
    for lookup, rows in zip(lookups, done.added):
        print(f"Added {rows.count()} code(s) to {lookup.store.root}")
    if done.descriptions:
        print(f"The new description files are in {done.descriptions.path}")


def _reword_codes(spark: SparkSession, args: Namespace) -> None:
    """Bring the lookup's descriptions into line with some notices, adding missing codes."""
    store = TableStore(spark, args.store)
    base = store.snapshot()
    announced = notices.announced_codes(text_files.read_lines(spark, args.notices))
    change = (
        changes.revise_versions if args.keep_history else changes.upsert_descriptions
    )
    changed = change(base[DEFAULT_LOOKUP_TABLE], announced, args.date)
    _print_rows(
        store.replace_labelled(base, DEFAULT_LOOKUP_TABLE, changed, "action")
        .groupBy("action")
        .count()
    )


def _merge_descriptions(spark: SparkSession, args: Namespace) -> None:
    """Write new description files with all codes of some notices merged in."""
    announced = notices.announced_codes(text_files.read_lines(spark, args.notices))
    merged = descriptions.merge_files(args.descriptions, announced, args.output)
    _print_rows(merged.changes.groupBy("file_name", "action").count())


def _export_descriptions(spark: SparkSession, args: Namespace) -> None:
    """Write the valid codes as a description file."""
    codes = TableStore(spark, args.store).snapshot()[DEFAULT_LOOKUP_TABLE]
    text_files.write_lines(
        descriptions.export_descriptions(codes), args.output, order="line_text"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Feed the Parquet files that arrive in a folder to a streaming job."""
    rows = read_file_stream(
        spark, args.inbox, SCHEMAS[_STREAM_INPUTS[args.job]], args.files_per_portion
    )
    store = TableStore(spark, args.store)
    every = args.every
    match args.job:
        case "purge-requests":
            stream = purge_streams.stream_purge_requests(
                rows, _build_purge(spark, args), every
            )
        case "late-rows":
            stream = purge_streams.stream_late_row_filter(rows, store, "doc_icd", every)
        case "failure-bursts":
            stream = purge_streams.stream_failure_bursts(rows, store, every)
        case "code-notices":
            stream = code_streams.stream_code_notices(rows, store, every)
        case _:
            stream = code_streams.stream_claim_validation(rows, store, every)
    stream.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a store or any other database, which stays as it is."""
    _write_or_show(QUERIES[args.name](spark, args.location), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _print_rows(rows)


def _show_summary(result: PurgeResult, args: Namespace) -> None:
    if args.totals:
        _print_rows(result.summary())


def _cascade(args: Namespace) -> Cascade:
    return Cascade.from_json(args.rules.read_text("utf-8")) if args.rules else DOCUMENTS


def _build_purge(
    spark: SparkSession, args: Namespace, cascade: Cascade | None = None
) -> Purge:
    store = TableStore(spark, args.store)
    cascade = cascade or _cascade(args)
    return Purge(
        store, cascade, lambda: args.now or datetime.now(), _say, each_batch=True
    )


def _build_purge_options(args: Namespace) -> PurgeOptions:
    return PurgeOptions(
        args.mode, args.batch_size, args.audit, not args.quiet, args.keep_removed
    )


def _say(message: str) -> None:
    """Print at once and in one piece, since tables report from several threads."""
    print(f"{message}\n", end="", flush=True)


def _print_rows(rows: DataFrame) -> None:
    """Print all rows, tab-separated, holding one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chartsweep", description="Purges and code-set upkeep on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., None], *parents: ArgumentParser
    ) -> Callable[..., object]:
        """Add the subcommand named like ``run``; the result adds arguments to it."""
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, parents=parents, help=run.__doc__)
        added.description = run.__doc__
        added.set_defaults(run=run)
        return added.add_argument

    store = ArgumentParser(add_help=False)
    store.add_argument("store", help="the store's folder")
    clock = ArgumentParser(add_help=False)
    clock.add_argument(
        "--now", type=datetime.fromisoformat, help="run time (default: the present)"
    )
    rules = ArgumentParser(add_help=False)
    rules.add_argument(
        "--rules", type=Path, help="cascade as JSON (default: the document tables)"
    )
    totals = ArgumentParser(add_help=False)
    totals.add_argument(
        "--totals", action="store_true", help="then scan and total every table"
    )
    switches = ArgumentParser(add_help=False, parents=[clock, rules])
    switches.add_argument("--mode", choices=MODES, default=NORMAL.name)
    switches.add_argument(
        "--audit", action="store_true", help="also apply the audit rules"
    )
    switches.add_argument(
        "--quiet", action="store_true", help="no progress and no closing count"
    )
    purge = ArgumentParser(add_help=False, parents=[store, switches, totals])
    purge.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)
    purge.add_argument(
        "--keep-removed", action="store_true", help="save the rows for a restore"
    )
    noticed = ArgumentParser(add_help=False)
    noticed.add_argument(
        "--notices", nargs="+", required=True, help="text files, oldest first"
    )
    dated = ArgumentParser(add_help=False, parents=[store, noticed])
    dated.add_argument(
        "--date", type=date.fromisoformat, required=True, help="start of new rows"
    )

    argument = command(_init, store)
    argument("database", help="a folder of <table>.parquet")
    argument("--tables", nargs="+", help="default: all")
    command(_status, store)
    kinds = [field.name for field in fields(UnusedFiles)]
    command(_unused_files, store)("--kind", choices=kinds, default=kinds[0])
    hours = STALE_WRITE_TIMEOUT / timedelta(hours=1)
    silence = "give up writes that are silent for so long"
    argument = command(_release_files, store)
    argument("--patience", type=float, default=hours, metavar="HOURS", help=silence)
    command(_sort_into_folders, store, rules)(
        "ranges", type=int, help="the number of id ranges"
    )
    command(_sort_arrivals, store)
    argument = command(_compare)
    for side in ("before", "after"):
        argument(side, help=_DATABASE_HELP)
        argument(
            f"--{side}-version", type=int, help="of a store (default: the current one)"
        )
    argument("--key", nargs=2, action="append", default=[], metavar=("TABLE", "COLUMN"))
    argument(
        "--output", help="write the differences as Parquet instead of printing them"
    )
    for rearranging in (_compact, _merge_small_files):
        argument = command(rearranging, store)
        argument("rows", type=int, help="the target size of a file")
        argument("--table", nargs=2, action="append", metavar=("NAME", "ID_COLUMN"))
    command(_journal, store)(
        "--name", help="an earlier run, as named in <store>/journal"
    )
    command(_progress, store, rules)(
        "--since", type=datetime.fromisoformat, help="a start time"
    )

    argument = command(_purge_range, purge)
    argument("lo", type=int)
    argument("hi", type=int)
    command(_purge_one, purge)("id", type=int)
    command(_purge_keys, purge)("keys", help="Parquet with one column of ids")
    command(_purge_marked, purge)
    command(_purge_queue, store, clock, rules, totals)(
        "requests", help="Parquet with requests"
    )
    unbatched = ArgumentParser(add_help=False, parents=[switches])
    unbatched.set_defaults(batch_size=DEFAULT_BATCH_SIZE, keep_removed=False)
    named = ArgumentParser(add_help=False)
    named.add_argument("database", help="its name in the catalog")
    argument = command(_purge_catalog, named, unbatched)
    argument("keys", help="Parquet with one column of ids")
    argument(
        "--mark", action="store_true", help="publish the status before any row goes"
    )
    argument = command(_resume_catalog, named)
    argument(
        "--take-over", action="store_true", help="from a purge whose process was killed"
    )
    argument = command(_superseded_files, named)
    argument(
        "--outside",
        action="store_true",
        help="instead, those beyond the database's folder",
    )
    command(_resume, store, clock, totals)(
        "--limit", type=int, help="only so many, smallest first"
    )
    command(_restore, store, rules)("keys", help="Parquet with one column of ids")
    command(_load_months, store)("database", help="a folder of <table>.parquet")
    command(_expire_months, store)("cutoff", type=datetime.fromisoformat)
    command(_sweep_orphans, store)
    command(_sweep_late_rows, store)
    command(_sweep_audits, store)("cutoff", type=datetime.fromisoformat)
    command(_repair_stamps, store, clock)

    argument = command(_release_codes, dated)
    argument("output", help="a new folder for the description files")
    argument(
        "--descriptions", nargs="+", default=[], help="the current description files"
    )
    argument(
        "--also",
        nargs="+",
        default=[],
        metavar="STORE",
        help="more stores with a lookup",
    )
    argument = command(_reword_codes, dated)
    argument(
        "--keep-history",
        action="store_true",
        help="end old rows instead of changing them",
    )
    argument = command(_merge_descriptions, noticed)
    argument("output", help="a new folder")
    argument(
        "--descriptions", nargs="+", required=True, help="the current description files"
    )
    command(_export_descriptions, store)("output", help="a new folder")

    argument = command(_stream, store, clock, rules)
    argument("job", choices=_STREAM_INPUTS)
    argument("inbox", help="the folder where files arrive")
    argument("--every", help="keep running at this interval, such as '1 minute'")
    argument("--files-per-portion", type=int)
    argument = command(_query)
    argument("location", help=_DATABASE_HELP)
    argument("name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s")
    argument("--output", help="write the result as Parquet instead of printing it")
    return parser

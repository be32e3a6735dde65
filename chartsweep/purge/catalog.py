"""Purge the tables of a catalog database so that all queries and views see only the retained rows.

A catalog has no multi-table transactions, so all retained rows are staged first, while every table
still serves its old data. The tables are then swapped in dependency order: each before the tables
its rules read, and the root last. An interrupted run, even one that stops between two partitions of
a table, is resumed from its record by ``resume_database`` or by the next purge. Purges are
serialized by a database lock. Other jobs must not write to the tables during the brief swap, and
other sessions see the change after ``REFRESH TABLE``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from chartsweep.functions import messages
from chartsweep.functions.messages import render_message
from chartsweep.operators.joins import (
    drop_matching_any,
    keep_matching,
    distinct_keys,
    shuffled,
)
from chartsweep.operators.keys import next_batch
from chartsweep.operators.updates import conform_to_schema, mark_status
from chartsweep.plans.cascade import Cascade, InvalidCascade
from chartsweep.purge.catalog_records import FINISHED, MARKED, STAMPED, PurgeRecord
from chartsweep.purge.catalog_turns import DatabaseLock
from chartsweep.purge.failures import (
    FAILURE_LOG_TABLE,
    describe_failed_batch,
    build_failure_entries,
)
from chartsweep.purge.marks import make_timestamp_change
from chartsweep.purge.options import ARCHIVE, MODES, PurgeOptions
from chartsweep.session import run_concurrently
from chartsweep.sources.catalog import CatalogDatabase
from chartsweep.sources.catalog_rewrites import (
    StagedReplacement,
    require_file_based_table,
    stage_replacement,
)
from chartsweep.sources.scratch import SharedCheckpoints, scratch_scope

log = logging.getLogger(__name__)

_DEFAULTS = PurgeOptions()


@dataclass(frozen=True)
class CatalogPurgeResult:
    """The number of keys ``cleaned`` and, per table, of rows ``changed`` (deleted or timestamped).

    No table references the ``superseded`` files, but they contain the purged rows until deleted.
    """

    cleaned: int
    changed: Mapping[str, int]
    superseded: list[str]


def purge_database(
    spark: SparkSession,
    name: str,
    cascade: Cascade,
    keys: DataFrame,
    options: PurgeOptions = _DEFAULTS,
    now: datetime | None = None,
    report: Callable[[str], None] = log.info,
    mark: bool = False,
) -> CatalogPurgeResult:
    """Purge single-column root ``keys`` from the database ``name``, resuming pending purges first.

    An unknown database, table or column is rejected before anything is written. Null, unknown and
    duplicate keys are ignored. In archive mode the log is timestamped with ``now``, which defaults
    to the current time. With ``mark``, readers see the mode's status on the keys before any row is
    deleted, at the cost of writing the root table twice. Rows are not backed up, because all old
    files are retained.

    Raises ``DatabaseLockedError`` if another purge holds the lock. Any later failure is reported,
    appended to ``failure_log`` if the database has that table, and re-raised.
    """
    database = CatalogDatabase(spark, name)
    record = PurgeRecord.new(database, cascade, options, now or datetime.now(), mark)
    attempt = _CatalogPurgeAttempt(database, record, report)
    requested_keys = shuffled(distinct_keys(keys.toDF(cascade.key), cascade.key))
    with DatabaseLock(database) as lock:
        _resume_pending_purges(database, lock, report)
        spark.catalog.refreshTable(database.full_name(cascade.root))
        existing_keys = keep_matching(
            database[cascade.root][[cascade.key]], requested_keys, even=True
        )
        return attempt.run(existing_keys, lock)


def resume_database(
    spark: SparkSession,
    name: str,
    report: Callable[[str], None] = log.info,
    take_over: bool = False,
) -> list[CatalogPurgeResult]:
    """Resume the interrupted purges of the database ``name``, each with its original settings.

    Rows inserted since the interruption are deleted if they belong to a purged key, and retained
    otherwise. Each result counts only this call's changes; the list is empty if nothing was pending.

    A purge whose process was killed keeps the lock until a call with ``take_over``.
    """
    database = CatalogDatabase(spark, name)
    with DatabaseLock(database, take_over) as lock:
        return _resume_pending_purges(database, lock, report)


def _resume_pending_purges(
    database: CatalogDatabase, lock: DatabaseLock, report: Callable[[str], None]
) -> list[CatalogPurgeResult]:
    return [
        _CatalogPurgeAttempt(database, record, report).run(record.work_list(), lock)
        for record in PurgeRecord.pending(database)
    ]


class _CatalogPurgeAttempt:
    """A single purge attempt. Construction validates the rules against the tables without writing."""

    def __init__(
        self,
        database: CatalogDatabase,
        record: PurgeRecord,
        report: Callable[[str], None],
    ):
        self._database = database
        self._record = record
        self._report = report
        self._cascade = cascade = record.cascade
        self._mode = MODES[record.options.mode]
        self._pins = SharedCheckpoints()
        cascade.check(database)
        if record.mark and cascade.status is None:
            raise InvalidCascade("The cascade declares no status column")
        self._log = (
            cascade.archive.table if cascade.archive and self._mode is ARCHIVE else None
        )
        if self._log in cascade.tables:
            raise InvalidCascade(f"The archive log {self._log} cannot also lose rows")
        pending_log_tables = (
            [self._log] if self._log and not record.has_passed(STAMPED) else []
        )
        self._order = [*pending_log_tables, *_get_table_swap_order(cascade)]
        for table in self._order:
            require_file_based_table(database, table)

    def run(self, keys: DataFrame, lock: DatabaseLock) -> CatalogPurgeResult:
        """Purge ``keys``, which must be distinct and non-null."""
        database = self._database
        started_at = datetime.now()
        for table in {*self._order, *self._cascade.evidence}:
            database.spark.catalog.refreshTable(database.full_name(table))
        with scratch_scope(database.spark):
            work = self._pins.pin(keys)
            key_count = self._pins.sizes[work]
            self._report(render_message(messages.LIST_TOTAL_TEMPLATE, key_count))
            try:
                marked = self._mark(work, lock)
                swapped = self._switch_all(work, lock)
            except Exception as error:
                # An error while logging the failure must not mask the original exception.
                try:
                    self._log_failure(work, started_at, error)
                except Exception:
                    log.exception(
                        "The failure of the purge could not be recorded in full"
                    )
                raise
        self._record.note_passed(FINISHED)
        self._tell(messages.COMPLETION_TEMPLATE, key_count, key_count)
        changed = {table: replacement.matched for table, replacement in swapped.items()}
        superseded = (
            path for staged in (*marked, *swapped.values()) for path in staged.old_files
        )
        return CatalogPurgeResult(key_count, changed, sorted(superseded))

    def _mark(self, work: DataFrame, lock: DatabaseLock) -> list[StagedReplacement]:
        if not self._record.mark or self._record.has_passed(MARKED):
            return []
        cascade = self._cascade

        def set_status(root_df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
            return mark_status(
                root_df, *key_sets, cascade.key, cascade.status, self._mode.mark
            )

        span = self._pins.spans[work]
        key_sets = [self._pins.for_joins(work)]
        stage = partial(
            stage_replacement, self._database, cascade.root, lock.new_folder
        )
        marked = stage(key_sets, set_status, [span], self._pins.plain_rows(key_sets))
        if marked is None:
            return []
        self._commit(work, [marked], lock)
        lock.switch(marked)
        self._record.note_passed(MARKED)
        return [marked]

    def _switch_all(
        self, work: DataFrame, lock: DatabaseLock
    ) -> dict[str, StagedReplacement]:
        tasks = [partial(self._stage, table, work, lock) for table in self._order]
        results = zip(self._order, run_concurrently(self._database.spark, tasks))
        staged = {table: replacement for table, replacement in results if replacement}
        if staged:
            self._commit(work, list(staged.values()), lock)
        for table, replacement in staged.items():
            lock.switch(replacement)
            if table == self._log:
                self._record.note_passed(STAMPED)
            else:
                self._tell(messages.TABLE_DONE_TEMPLATE, table, replacement.matched)
        return staged

    def _stage(
        self, table: str, work: DataFrame, lock: DatabaseLock
    ) -> StagedReplacement | None:
        database = self._database
        cascade = self._cascade
        record = self._record
        checkpoints = self._pins
        span = checkpoints.spans[work]
        key_count = checkpoints.sizes[work]
        root_keys = checkpoints.for_joins(work)
        stage = partial(stage_replacement, database, table, lock.new_folder)
        if table == self._log:
            keys = root_keys.toDF(cascade.archive.key)
            set_timestamp = make_timestamp_change(cascade.archive, record.now)
            return stage(
                [keys], set_timestamp, [span], checkpoints.plain_rows([keys], key_count)
            )
        audit_keys = root_keys if record.options.delete_audit == 1 else None
        delete_key_sets = cascade.doomed(
            table, database, root_keys, audit_keys, span=span, pin=checkpoints.pin
        )
        key_sets = [
            checkpoints.for_joins(df) if df in checkpoints.sizes else df
            for df in delete_key_sets
        ]
        key_sets += map(checkpoints.pin_for_joins, record.verdicts(table))
        if not key_sets:
            return None
        spans = [checkpoints.spans.get(df, span) for df in key_sets]
        staged = stage(
            key_sets,
            drop_matching_any,
            spans,
            checkpoints.plain_rows(key_sets, key_count),
        )
        # Partitions are swapped one at a time, so a current row can be deleted before the history
        # rows that it selects for deletion. Persist the delete keys for a resumed attempt.
        is_multi_partition = staged and len(staged.moves) > 1
        if is_multi_partition and table in cascade.evidence - cascade.relenting_tables:
            record.keep_verdicts(
                table, (df for df in delete_key_sets if df in checkpoints.sizes)
            )
        return staged

    def _commit(
        self,
        work: DataFrame,
        replacements: Sequence[StagedReplacement],
        lock: DatabaseLock,
    ) -> None:
        """Commit the record, checking for concurrent writes at the last point the purge can abort."""
        lock.require_held()
        self._record.keep_work_list(work)
        self._record.note_superseded(
            path for staged in replacements for path in staged.old_files
        )
        for replacement in replacements:
            replacement.require_current()
        self._record.commit()

    def _log_failure(
        self, work: DataFrame, started_at: datetime, error: Exception
    ) -> None:
        """Log the failure against the first batch, since all batches are processed together."""
        keys = next_batch(work, self._record.options.batch_size_in(self._mode)).drop(
            "place"
        )
        batch = self._pins.pin(describe_failed_batch(keys, self._mode))
        for row in batch.collect():
            self._report(
                render_message(
                    messages.FAILURE_TEMPLATE, row.min_doc_id, row.max_doc_id, error
                )
            )
        if FAILURE_LOG_TABLE in self._database:
            entries = build_failure_entries(
                batch, started_at, datetime.now(), str(error)
            )
            entries = conform_to_schema(
                entries, self._database[FAILURE_LOG_TABLE].schema
            )
            entries.write.insertInto(self._database.full_name(FAILURE_LOG_TABLE))

    def _tell(self, template: str, *values: object) -> None:
        emit = self._report if self._record.options.messages == 1 else log.debug
        emit(render_message(template, *values))


def _get_table_swap_order(cascade: Cascade) -> list[str]:
    """Order each table before those its rules read, root last. Cyclic dependencies are rejected."""
    *dependents, root = cascade.tables
    readers_by_table = {
        table: [other for other in dependents if table in cascade.sources_of(other)]
        for table in dependents
    }
    return [*TopologicalSorter(readers_by_table).static_order(), root]

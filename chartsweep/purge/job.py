"""The purge job: delete the keys of a work list, with progress reporting and a failure log.

A purge publishes these versions of its store, and can be resumed from any of them:

1. the work list, with the rules and the options;
2. the root table with the status mark set on the listed keys;
3. all tables without the purged rows, with the timestamped archive log and the progress rows;
4. the work list without the completed keys.

All batches are processed in one pass per table, so the batch count does not affect the cost. The
total, each completed table, any failure and the final count are reported and written to the journal
as they happen. In a store partitioned by id range, only the partitions for the keys are read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from chartsweep.functions import messages
from chartsweep.functions.messages import render_message
from chartsweep.operators.joins import (
    drop_matching,
    keep_matching,
    distinct_keys,
    shuffle_if_large,
    make_span,
    filter_to_span,
)
from chartsweep.operators.keys import select_key_range
from chartsweep.plans.cascade import Cascade
from chartsweep.purge.attempt import PurgeAttempt
from chartsweep.purge.id_folders import PartitionPruner
from chartsweep.purge.journal import (
    FAILED,
    FINISHED,
    STARTED,
    TABLE_DONE,
    Journal,
    generate_run_name,
)
from chartsweep.purge.options import ARCHIVE, MODES, PurgeOptions, status_to_mode
from chartsweep.purge.state import (
    PurgeState,
    UnfinishedPurge,
    pending_table_name,
    progress_table_name,
    require_no_pending_purge,
    backup_table_name,
)
from chartsweep.purge.summary import summarize_changes
from chartsweep.sources.scratch import SharedCheckpoints, scratch_scope
from chartsweep.sources.store import Edit, Premise, Snapshot, TableStore

log = logging.getLogger(__name__)

_DEFAULT_OPTIONS = PurgeOptions()


@dataclass(frozen=True)
class PurgeResult:
    """The snapshots before and after a run, with counts of keys ``found`` pending and ``cleaned``."""

    cascade: Cascade
    before: Snapshot
    after: Snapshot
    found: int
    cleaned: int

    def progress(self) -> DataFrame | None:
        """Return the progress rows of the run's completed batches in order, or ``None`` if none."""
        table = progress_table_name(self.cascade)
        new_parts = set(self.after.parts(table)) - set(self.before.parts(table))
        return self.after.read(table, new_parts).orderBy("done") if new_parts else None

    def summary(self) -> DataFrame:
        """Return ``summarize_changes`` for the run, with ``rows_stamped`` if there is an archive log."""
        archive = self.cascade.archive
        if archive is None:
            return summarize_changes(self.before, self.after, self.cascade.tables)
        stamped_rows = {}
        if self.cleaned:
            key = self.cascade.key
            pending_table = pending_table_name(self.cascade)
            remaining_df = shuffle_if_large(
                self.after[pending_table].select(key), self.found - self.cleaned
            )
            purged_df = shuffle_if_large(
                drop_matching(self.before[pending_table], remaining_df), self.cleaned
            )
            keys_df = purged_df.filter(col("mode") == ARCHIVE.name).select(
                col(key).alias(archive.key)
            )
            stamped_rows[archive.table] = keep_matching(
                self.after[archive.table], keys_df
            )
        table_names = dict.fromkeys([*self.cascade.tables, archive.table])
        return summarize_changes(
            self.before, self.after, table_names, rows_stamped=stamped_rows
        )


class Purge:
    """Runs purges on one store using one cascade.

    ``clock`` returns the current time. ``report`` receives status messages. With ``each_batch`` it
    also receives the progress message of every batch, which is otherwise only stored.
    """

    def __init__(
        self,
        store: TableStore,
        cascade: Cascade,
        clock: Callable[[], datetime] = datetime.now,
        report: Callable[[str], None] = log.info,
        each_batch: bool = False,
    ):
        self.store = store
        self.cascade = cascade
        self.clock = clock
        self.report = report
        self.each_batch = each_batch
        snapshot = store.snapshot()
        cascade.check_schemas({name: snapshot.schema(name) for name in snapshot})

    def purge_range(
        self, lo: Any, hi: Any, options: PurgeOptions = _DEFAULT_OPTIONS
    ) -> PurgeResult:
        """Purge the root keys between inclusive bounds; null or reversed bounds purge nothing."""
        root_df = self._root(PartitionPruner(None, make_span(lo, hi)))
        total = self.submit(
            select_key_range(root_df, self.cascade.key, lo, hi), options
        )
        self.report(render_message(messages.RANGE_TOTAL_TEMPLATE, lo, hi, total))
        return self._finish(options)

    def purge_one(
        self, key: Any, options: PurgeOptions = _DEFAULT_OPTIONS
    ) -> PurgeResult:
        """Purge one root key. An already deleted key is ignored; ``None`` raises ``ValueError``."""
        if key is None:
            raise ValueError("The id to purge is missing")
        return self.purge_range(key, key, options)

    def purge_keys(
        self, keys_df: DataFrame, options: PurgeOptions = _DEFAULT_OPTIONS
    ) -> PurgeResult:
        """Purge a single-column key list of any size, ignoring null, unknown and duplicate ids."""
        key = self.cascade.key
        root_keys_df = self._root(PartitionPruner(keys_df)).select(key)
        return self.run(
            keep_matching(
                root_keys_df, distinct_keys(keys_df.toDF(key), key), even=True
            ),
            options,
        )

    def purge_marked(self, options: PurgeOptions = _DEFAULT_OPTIONS) -> PurgeResult:
        """Purge keys that have a status mark but are on no work list, each in its marked mode."""
        if self.cascade.status is None:
            raise ValueError("The cascade declares no status column")
        mode = status_to_mode(col(self.cascade.status)).alias("mode")
        root_df = self.store.snapshot()[self.cascade.root]
        return self.run(root_df.select(self.cascade.key, mode).dropna(), options)

    def run(
        self, work_df: DataFrame, options: PurgeOptions = _DEFAULT_OPTIONS
    ) -> PurgeResult:
        """Submit a work list and purge all of it."""
        self.report(
            render_message(messages.LIST_TOTAL_TEMPLATE, self.submit(work_df, options))
        )
        return self._finish(options)

    def submit(
        self,
        work_df: DataFrame,
        options: PurgeOptions = _DEFAULT_OPTIONS,
        extra_edits: Sequence[Edit | Premise] = (),
    ) -> int:
        """Store a work list of distinct root keys without purging them, and return its row count.

        The optional columns ``mode`` and ``with_audit`` override ``options`` per key.
        ``extra_edits`` are published atomically with the work list.
        """
        with self.store.writing() as base:
            require_no_pending_purge(base)
            work_edit, state = self._stage_work_list(base, work_df, options)
            backup_edits = (
                self._stage_saved_root(base, work_edit, state)
                if options.keep_removed
                else []
            )
            self.store.publish(
                base, [work_edit, *extra_edits, *backup_edits], state.as_notes()
            )
        self._record_standing(state, state.pending)
        return state.total

    def resume(self, limit: int | None = None) -> PurgeResult:
        """Purge the pending keys, or only the ``limit`` smallest as a separate purge.

        A failure is logged once and re-raised, and its keys stay pending. Tables completed before
        the failure are published if no rule depends on them.
        """
        if limit is not None and limit < 0:
            raise ValueError(f"The limit must not be negative, but is {limit}")
        with self.store.writing() as before:
            return self._resume(before, limit)

    def _resume(self, before: Snapshot, limit: int | None) -> PurgeResult:
        after = before
        initial_state = PurgeState.of(before)
        if initial_state is None:
            return PurgeResult(self.cascade, before, after, found=0, cleaned=0)
        if initial_state.cascade.to_json() != self.cascade.to_json():
            raise UnfinishedPurge(
                "The pending keys were listed for a purge by other rules"
            )
        purged_count = 0
        target_count = (
            initial_state.pending
            if limit is None
            else min(initial_state.pending, limit)
        )
        while purged_count < target_count:
            key_count = PurgeState.of(after).deleted or target_count - purged_count
            with scratch_scope(self.store.spark):
                after = self._attempt(after, key_count)
            purged_count += key_count
        self._record_standing(initial_state, initial_state.pending - purged_count)
        result = PurgeResult(
            self.cascade, before, after, initial_state.pending, purged_count
        )
        if self.each_batch and (progress_df := result.progress()):
            for (message,) in progress_df.select("message").toLocalIterator():
                self.report(message)
        if initial_state.options.messages == 1:
            completed_count = initial_state.total - initial_state.pending + purged_count
            self.report(
                render_message(
                    messages.COMPLETION_TEMPLATE, completed_count, initial_state.total
                )
            )
        return result

    def _stage_saved_root(
        self, base: Snapshot, work_edit: Edit, state: PurgeState
    ) -> list[Edit]:
        """Stage backups of the work list and its root rows before their status is overwritten."""
        root, key = self.cascade.root, self.cascade.key
        keys_df = work_edit.written.select(key)
        candidates_df = filter_to_span(
            PartitionPruner(keys_df, state.span).rows(base, root, key), key, state.span
        )
        with scratch_scope(self.store.spark):
            matched_df = keep_matching(
                candidates_df, SharedCheckpoints().for_joins(keys_df, state.total)
            )
            backups = {root: matched_df, work_edit.table: work_edit.written}
            return [
                self.store.stage(backup_table_name(name), df)
                for name, df in backups.items()
            ]

    def _stage_work_list(
        self, base: Snapshot, work_df: DataFrame, options: PurgeOptions
    ) -> tuple[Edit, PurgeState]:
        key = self.cascade.key
        pending_table = pending_table_name(self.cascade)
        root_schema = base.schema(self.cascade.root)
        key_type = next(
            field.dataType for field in root_schema if field.name.lower() == key.lower()
        )
        defaults = {"mode": options.mode, "with_audit": options.delete_audit == 1}
        setting_cols = (
            setting if setting in work_df.columns else lit(value).alias(setting)
            for setting, value in defaults.items()
        )
        observation = Observation()
        work_df = work_df.select(col(key).cast(key_type), *setting_cols).observe(
            observation,
            count("*").alias("total"),
            count_if(isnotnull(key) & col("mode").isin(*MODES)).alias("sound"),
            count_if("with_audit").alias("audited"),
            count_if(col("mode") == ARCHIVE.name).alias("archived"),
            F.min(key).alias("smallest"),
            F.max(key).alias("largest"),
        )
        work_edit = self.store.stage(
            pending_table, work_df, replacing=base.files(pending_table)
        )
        metrics = observation.get
        if metrics["sound"] < metrics["total"]:
            raise ValueError("The work list has a null key or an unknown mode")
        return work_edit, PurgeState(
            self.cascade,
            options,
            total=metrics["total"],
            pending=metrics["total"],
            any_audit=metrics["audited"] > 0,
            any_archive=metrics["archived"] > 0,
            span=make_span(metrics["smallest"], metrics["largest"]),
            run=generate_run_name(base),
        )

    def _attempt(self, before: Snapshot, key_count: int) -> Snapshot:
        state = PurgeState.of(before)
        on_table_done = partial(self._table_done, state, key_count == state.pending)
        attempt = PurgeAttempt(
            self.store, before, key_count, self.clock(), on_table_done
        )
        try:
            return attempt.run()
        except Exception as error:
            # An error during failure handling must not mask the original exception.
            try:
                self._record_failure(state, attempt, error)
                attempt.keep_finished_tables()
            except Exception:
                log.exception("The failure of the purge could not be recorded in full")
            raise

    def _record_standing(self, state: PurgeState, pending_count: int) -> None:
        journal = Journal(self.store, state.run)
        root = self.cascade.root
        total = state.total
        journal.record(STARTED, root, total)
        if not pending_count:
            journal.record(
                FINISHED,
                root,
                total,
                render_message(messages.COMPLETION_TEMPLATE, total, total),
            )

    def _table_done(
        self, state: PurgeState, covers_all_keys: bool, table: str, row_count: int
    ) -> None:
        if covers_all_keys:
            Journal(self.store, state.run).record(TABLE_DONE, table, row_count)
        if state.options.messages == 1:
            template = (
                messages.TABLE_DONE_TEMPLATE
                if covers_all_keys
                else messages.TABLE_PROGRESS_TEMPLATE
            )
            self.report(render_message(template, table, row_count))

    def _record_failure(
        self, state: PurgeState, attempt: PurgeAttempt, error: Exception
    ) -> None:
        failure_row = attempt.log_failure(self.clock(), str(error))
        table = attempt.table_of(error)
        cause = f"{table}: {error}" if table else error
        message = render_message(
            messages.FAILURE_TEMPLATE,
            failure_row.min_doc_id,
            failure_row.max_doc_id,
            cause,
        )
        self.report(message)
        journal = Journal(self.store, state.run)
        journal.record(
            FAILED, table or self.cascade.root, failure_row.document_count, message
        )

    def _finish(self, options: PurgeOptions) -> PurgeResult:
        result = self.resume()
        if not result.found and options.messages == 1:
            self.report(render_message(messages.COMPLETION_TEMPLATE, 0, 0))
        return result

    def _root(self, pruner: PartitionPruner) -> DataFrame:
        return pruner.rows(self.store.snapshot(), self.cascade.root, self.cascade.key)

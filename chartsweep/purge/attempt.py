"""A single purge attempt: mark pending keys, delete their rows, and dequeue the keys."""

from __future__ import annotations

import logging
from collections import ChainMap, Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial
from itertools import chain, count

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from chartsweep.functions import messages
from chartsweep.functions.messages import format_message
from chartsweep.functions.times import format_datetime, timestamp_ntz_literal
from chartsweep.operators.batches import (
    assign_batches,
    compute_batch_bounds,
    add_batch_progress,
)
from chartsweep.operators.joins import exceeds_broadcast_limit, keep_matching_any
from chartsweep.operators.keys import drain_keys, next_batch
from chartsweep.operators.ordering import rank_rows
from chartsweep.plans.rules import Rule
from chartsweep.purge.failures import describe_failed_batch, log_failure
from chartsweep.purge.id_folders import PartitionPruner
from chartsweep.purge.marks import (
    stage_status_marks,
    stage_deletion_timestamps,
    filter_unmarked,
)
from chartsweep.purge.options import ARCHIVE, MODES, NORMAL
from chartsweep.purge.state import (
    PurgeState,
    pending_table_name,
    progress_table_name,
    backup_table_name,
)
from chartsweep.session import release_finished, run_concurrently
from chartsweep.sources.clustering import transform_preserving_files
from chartsweep.sources.rewrites import (
    find_matching_files,
    find_matching_files_by_table,
    read_file_per_task,
    stage_delete,
)
from chartsweep.sources.scratch import SharedCheckpoints
from chartsweep.sources.store import Edit, PublishConflict, Snapshot, TableStore
from chartsweep.sources.tables import Tables

log = logging.getLogger(__name__)

# Maximum number of times owner rules are evaluated while concurrent jobs keep adding members.
_MAX_EVALUATIONS = 10

# Minimum number of tables with the same key column for them to be searched in a single scan.
_SHARED_SEARCH_THRESHOLD = 4

# The key sets of the rows to delete from a table, and the number of matching rows per file.
_SearchResult = tuple[list[DataFrame], dict[str, int]]


class PurgeAttempt:
    """Purges the ``size`` smallest keys that are pending in ``snapshot``.

    As soon as a table's remaining rows are written, ``on_table_done`` is called with the table
    name and its cumulative deleted row count.
    """

    def __init__(
        self,
        store: TableStore,
        snapshot: Snapshot,
        size: int,
        started_at: datetime,
        on_table_done: Callable[[str, int], None],
    ):
        self._store = store
        self._before = snapshot
        self._size = size
        self._started = started_at
        self._table_done = on_table_done
        self._state = PurgeState.of(snapshot)
        self._cascade = self._state.cascade
        self._pins = SharedCheckpoints()
        self._joinable: dict[str, DataFrame] = {}
        self._unpublished: dict[str, list[Edit]] = {}
        self._failures: list[tuple[Exception, str]] = []

    def run(self) -> Snapshot:
        """Run the purge and return the snapshot in which the keys are no longer pending."""
        if self._state.deleted:
            base = self._store.snapshot(self._state.judged_on)
            later_snapshots = map(self._store.snapshot, count(base.version + 1))
            purged = next(
                snapshot
                for snapshot in later_snapshots
                if PurgeState.of(snapshot).deleted
            )
        else:
            self._make_room()
            base, search_results = self._mark_while_searching()
            self._make_room()
            purged = self._publish_survivors(
                base, self._stage_survivors(base, search_results)
            )
            self._make_room()
            self._state, self._unpublished = PurgeState.of(purged), {}
        edits = [*self._stage_catch_up(base, purged), self._stage_shorter_list()]
        pending_count = self._state.pending - self._size
        state = self._state_after(
            edits, pending=pending_count, deleted=0, judged_on=None
        )
        return self._store.publish(purged, edits, state.as_notes())

    def table_of(self, error: Exception) -> str | None:
        """Return the table being processed when ``error`` was raised, if it was table-specific."""
        return next(
            (table for raised, table in self._failures if raised is error), None
        )

    def log_failure(self, failed_at: datetime, error: str) -> Row:
        """Append the first pending batch to the failure log, and return the new row."""
        mode = MODES[self._work.orderBy(self._cascade.key).first()["mode"]]
        batch_size = self._state.options.batch_size_in(mode)
        keys = self._keys(f"mode = '{mode.name}'")
        batch = (
            next_batch(keys, batch_size).drop("place")
            if batch_size < self._size
            else keys
        )
        failure_df = log_failure(
            self._store,
            describe_failed_batch(batch, mode),
            self._started,
            failed_at,
            error,
        )
        return failure_df.first()

    def keep_finished_tables(self) -> None:
        """After a failure, publish the finished tables that late-arriving rows cannot invalidate.

        Tables that rules are evaluated against are deferred: without their rows, the retry could
        not find the child rows that concurrent jobs have appended.
        """
        deferred_tables = self._cascade.evidence | self._cascade.relenting_tables
        ready_tables = sorted(self._unpublished.keys() - deferred_tables)
        if edits := [edit for name in ready_tables for edit in self._unpublished[name]]:
            self._store.publish(
                self._before, edits, self._state_after(edits).as_notes()
            )

    @cached_property
    def _work(self) -> DataFrame:
        pending_df = self._before[pending_table_name(self._cascade)]
        if self._size == self._state.pending:
            return pending_df
        ranked_df = rank_rows(pending_df, [self._cascade.key])
        return ranked_df.filter(col("rank") < self._size).drop("rank")

    @cached_property
    def _reach(self) -> PartitionPruner:
        return PartitionPruner(self._keys(), self._state.span)

    def _files_with(
        self, base: Snapshot, table: str, keys: DataFrame
    ) -> dict[str, int]:
        """Find the files of ``table`` that match the pending ``keys``, joining by column name."""
        pruned_df = self._reach.rows(base, table, *keys.columns)
        return find_matching_files(pruned_df, [keys], [self._state.span])

    def _key_rows(self, key_sets: list[DataFrame]) -> int:
        return self._pins.plain_rows(key_sets, self._size)

    def _keys(self, condition: str = "true") -> DataFrame:
        return self._work.filter(condition).select(self._cascade.key)

    def _keys_to_join(self, condition: str = "true") -> DataFrame:
        if condition not in self._joinable:
            self._joinable[condition] = self._pins.for_joins(
                self._keys(condition), self._size
            )
        return self._joinable[condition]

    def _make_room(self) -> None:
        """Release the large broadcasts that each step or failed attempt leaves with many keys."""
        if exceeds_broadcast_limit(self._work, self._size):
            release_finished(self._store.spark)

    def _state_after(self, edits: Sequence[Edit], **changes: int | None) -> PurgeState:
        removed_counts = Counter(self._state.removed)
        for edit in edits:
            removed_counts[edit.table] += edit.matched
        return replace(self._state, removed=dict(+removed_counts), **changes)

    @contextmanager
    def _working_on(self, table: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._failures.append((error, table))
            raise

    def _mark_while_searching(self) -> tuple[Snapshot, Mapping[str, _SearchResult]]:
        """Publish the status marks while concurrently searching for the rows to delete.

        The search results are discarded if another job has published in the meantime.
        """
        before = self._before
        if self._cascade.status is None:
            return before, {}
        searches = (
            partial(self._search_group, names, before) for names in self._groups(before)
        )
        base, *search_results = run_concurrently(
            self._store.spark, [self._publish_marks, *searches]
        )
        return base, (
            ChainMap(*search_results) if base.version == before.version + 1 else {}
        )

    def _publish_marks(self) -> Snapshot:
        """Publish the status marks, skipping files already marked, e.g. by a failed attempt."""
        base, cascade = self._before, self._cascade
        with self._working_on(cascade.root):
            root_df = self._reach.rows(base, cascade.root, cascade.key)
            if not self._state.any_archive:
                root_df = filter_unmarked(root_df, cascade.status, NORMAL)
            matched_files = find_matching_files(
                root_df, [self._keys_to_join()], [self._state.span]
            )
            status_edit = stage_status_marks(
                self._store, base, cascade, self._work, matched_files, self._size
            )
        return self._store.publish(base, [status_edit])

    def _stage_survivors(
        self, base: Snapshot, search_results: Mapping[str, _SearchResult]
    ) -> list[Edit]:
        """Stage the deletes for all tables, root last, and return the accompanying log edits."""
        *dependents, root = self._cascade.tables

        def stage_table(name: str, search_result: _SearchResult | None) -> None:
            self._unpublished[name] = self._stage_table(name, base, base, search_result)

        search_root = partial(self._search, root, base, base)
        steps = [search_root, self._stage_progress, partial(self._stage_stamps, base)]
        steps += (
            partial(stage_table, name, search_results.get(name)) for name in dependents
        )
        root_result, progress_edits, timestamp_edits, *_ = run_concurrently(
            self._store.spark, steps
        )
        stage_table(root, root_result)
        return progress_edits + timestamp_edits

    def _publish_survivors(self, base: Snapshot, log_edits: list[Edit]) -> Snapshot:
        """Publish the staged deletes, provided no orphaned owner has since gained a member.

        If a concurrent write may have added one, re-evaluate the owner rules and retry.
        """
        cascade, eval_snapshot = self._cascade, base
        owner_tables = sorted(
            name for name in cascade.relenting_tables if self._unpublished[name]
        )
        watched_tables = set(owner_tables).union(*map(cascade.sources_of, owner_tables))
        for attempt in count(1):
            preconditions = [
                eval_snapshot.relying_on(name, may_grow=False)
                for name in watched_tables
            ]
            deletes = [
                edit for name in cascade.tables for edit in self._unpublished[name]
            ]
            state = self._state_after(
                deletes, deleted=self._size, judged_on=base.version
            )
            try:
                return self._store.publish(
                    base, [*log_edits, *deletes, *preconditions], state.as_notes()
                )
            except PublishConflict:
                eval_snapshot = self._store.snapshot()
                if attempt == _MAX_EVALUATIONS or all(
                    check.holds_in(eval_snapshot) for check in preconditions
                ):
                    raise
            for name in owner_tables:
                self._unpublished[name] = self._stage_table(
                    name, eval_snapshot, eval_snapshot
                )

    def _stage_catch_up(self, base: Snapshot, purged: Snapshot) -> list[Edit]:
        """Stage deletes for the rows that concurrent jobs added for these keys after ``base``.

        Rules are evaluated against the version just before ``purged``, which contains both the
        late-arriving rows and their parents. Shared owners have already been evaluated against it.
        """
        cascade = self._cascade
        current = self._store.snapshot()
        eval_snapshot = self._store.snapshot(purged.version - 1)
        changed_tables = {
            name
            for name, version in eval_snapshot.last_changes.items()
            if version > base.version
        }
        affected_tables = [
            name
            for name in cascade.tables
            if changed_tables & {name, *cascade.sources_of(name)}
        ]
        affected_tables = [
            name for name in affected_tables if name not in cascade.relenting_tables
        ]
        steps = [
            partial(self._stage_table, name, eval_snapshot, current)
            for name in affected_tables
        ]
        if cascade.archive and cascade.archive.table in changed_tables:
            steps.append(partial(self._stage_stamps, current))
        return list(chain.from_iterable(run_concurrently(self._store.spark, steps)))

    def _stage_shorter_list(self) -> Edit:
        name = pending_table_name(self._cascade)
        before = self._before
        if self._size == self._state.pending:
            return Edit(name, before.schema(name), removed=before.parts(name))
        pending_df = drain_keys(before[name], self._keys_to_join())
        return self._store.stage(name, pending_df, before.parts(name))

    def _doomed(self, name: str, tables: Tables) -> list[DataFrame]:
        audit_keys = self._keys_to_join("with_audit") if self._state.any_audit else None
        keys = self._keys_to_join()
        checkpoint = self._pins.pin_for_joins
        return self._cascade.doomed(
            name, tables, keys, audit_keys, span=self._state.span, pin=checkpoint
        )

    def _rules_of(self, name: str) -> list[Rule]:
        rules = self._cascade.rules_of(name)
        return [rule for rule in rules if self._state.any_audit or not rule.audit]

    def _groups(self, base: Snapshot) -> Iterator[list[str]]:
        """Yield the dependent tables in search groups, combining those with the same key column."""
        tables_by_key = defaultdict(list)
        for name in self._cascade.tables[:-1]:
            match self._rules_of(name):
                case [rule] if rule.is_direct:
                    key_field = next(
                        f
                        for f in base.schema(name)
                        if f.name.lower() == rule.key.lower()
                    )
                    tables_by_key[
                        key_field.simpleString(), rule.key, rule.audit
                    ].append(name)
                case _:
                    yield [name]
        for names in tables_by_key.values():
            yield from (
                [names]
                if len(names) >= _SHARED_SEARCH_THRESHOLD
                else ([name] for name in names)
            )

    def _search_group(
        self, names: Sequence[str], base: Snapshot
    ) -> dict[str, _SearchResult]:
        if len(names) > 1:
            try:
                key_sets = self._doomed(names[0], base)
                pruner = self._reach
                scans = {
                    name: pruner.tables_for(self._rules_of(name), base)[name]
                    for name in names
                }
                files_by_table = find_matching_files_by_table(
                    scans, *key_sets, self._state.span
                )
                return {name: (key_sets, files_by_table[name]) for name in names}
            except Exception as error:
                log.warning(
                    "Searching table by table, to tell which one is at fault: %s", error
                )
        return {name: self._search(name, base, base) for name in names}

    def _search(
        self, name: str, eval_snapshot: Snapshot, target: Snapshot
    ) -> _SearchResult:
        """Find the key sets to delete from a table and the matching files in ``target``.

        Each key set is either a checkpoint or the pending keys themselves, so its bounds are known.
        """
        rules = self._rules_of(name)
        with self._working_on(name):
            tables = self._reach.tables_for(rules, eval_snapshot)
            key_sets = self._doomed(name, tables)
            if not key_sets:
                return [], {}
            if target is not eval_snapshot:
                tables = self._reach.tables_for(rules, target)
            spans = [self._pins.spans.get(keys, self._state.span) for keys in key_sets]
            return key_sets, find_matching_files(tables[name], key_sets, spans)

    def _stage_table(
        self,
        name: str,
        eval_snapshot: Snapshot,
        target: Snapshot,
        search_result: _SearchResult | None = None,
    ) -> list[Edit]:
        """Stage a delete on ``target`` of the rows that the rules match in ``eval_snapshot``."""
        cascade, state = self._cascade, self._state
        key_sets, matched_files = search_result or self._search(
            name, eval_snapshot, target
        )
        if not key_sets:
            return []
        with self._working_on(name):
            key_count = self._key_rows(key_sets)
            delete_edit = stage_delete(
                self._store, target, name, key_sets, matched_files, key_count
            )
            needs_backup = state.options.keep_removed and name != cascade.root
            backup_edits = (
                [self._stage_saved(target, delete_edit, key_sets)]
                if needs_backup
                else []
            )
        self._table_done(name, state.removed.get(name, 0) + delete_edit.matched)
        return [*backup_edits, delete_edit]

    def _stage_saved(
        self, target: Snapshot, delete_edit: Edit, key_sets: list[DataFrame]
    ) -> Edit:
        """Stage a backup of the rows ``delete_edit`` removes, reading only the replaced files."""
        scan = read_file_per_task(target, delete_edit.table, delete_edit.removed)
        removed_df = transform_preserving_files(
            scan, keep_matching_any, key_sets, self._key_rows(key_sets)
        )
        return self._store.stage(backup_table_name(delete_edit.table), removed_df)

    def _stage_stamps(self, base: Snapshot) -> list[Edit]:
        archive = self._cascade.archive
        if archive is None or not self._state.any_archive:
            return []
        keys = self._keys_to_join(f"mode = '{ARCHIVE.name}'").toDF(archive.key)
        deleted_at = self._started
        key_count = self._key_rows([keys])
        with self._working_on(archive.table):
            matched_files = self._files_with(base, archive.table, keys)
            return [
                stage_deletion_timestamps(
                    self._store,
                    base,
                    archive,
                    keys,
                    deleted_at,
                    matched_files,
                    key_count,
                )
            ]

    def _stage_progress(self) -> list[Edit]:
        """Stage per-batch progress as a table, since there can be as many batches as keys."""
        state, options = self._state, self._state.options
        if options.messages != 1:
            return []
        batch_size = options.batch_size_in(MODES[options.mode])
        bounds = compute_batch_bounds(
            assign_batches(self._keys(), batch_size), self._cascade.key
        )
        total = lit(state.total).cast("bigint")
        started_at = timestamp_ntz_literal(self._started)
        message = format_message(
            messages.PROGRESS_TEMPLATE, col("done"), total, format_datetime(started_at)
        )
        progress_df = add_batch_progress(
            bounds, batch_size, state.total - state.pending
        ).withColumns({"total": total, "started_at": started_at, "message": message})
        return [self._store.stage(progress_table_name(self._cascade), progress_df)]

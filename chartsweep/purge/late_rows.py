"""Delete late-arriving rows that were appended for purged keys after their purge finished."""

from __future__ import annotations

from functools import partial

from chartsweep.operators.joins import drop_matching, shuffled, filter_to_span
from chartsweep.purge.state import (
    PurgeState,
    pending_table_name,
    require_no_pending_purge,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.rewrites import find_matching_files, stage_delete
from chartsweep.sources.scratch import SharedCheckpoints, scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore
from chartsweep.sources.tables import Tables


def sweep_late_rows(store: TableStore) -> Snapshot:
    """Delete late rows and publish the tables as if they had arrived before the latest purge.

    A late row is matched against every row its parent tables have held since that purge began, so
    it is deleted even if its parent already was. Keys reinserted into the root table and shared
    owners are left unchanged. The files of those versions must not have been cleaned up yet.
    """
    with store.writing() as current, scratch_scope(store.spark):
        require_no_pending_purge(current)
        snapshots = _get_snapshots_since_latest_purge(store, current)
        if not snapshots:
            return current
        state = PurgeState.of(snapshots[0])
        checkpoints = SharedCheckpoints()
        cascade, key = state.cascade, state.cascade.key
        span = state.span
        checkpoint_fn = checkpoints.pin_for_joins
        root_keys_df = shuffled(
            filter_to_span(current[cascade.root], key, span).select(key)
        )
        work_df = checkpoints.pin(
            drop_matching(
                snapshots[0][pending_table_name(cascade)], root_keys_df, even=True
            )
        )
        key_count = checkpoints.sizes[work_df]
        keys_df = checkpoints.for_joins(work_df[[key]], key_count)
        audit_keys_df = (
            checkpoints.for_joins(work_df.filter("with_audit")[[key]], key_count)
            if state.any_audit
            else None
        )
        historical_tables = _read_historical_rows(
            snapshots, {*cascade.tables, *cascade.evidence}
        )

        def stage_late_row_delete(name: str) -> Edit:
            delete_key_sets = cascade.doomed(
                name,
                historical_tables,
                keys_df,
                audit_keys_df,
                span=span,
                pin=checkpoint_fn,
            )
            if not delete_key_sets:
                return Edit(name, current.schema(name))
            spans = [
                checkpoints.spans.get(key_set, span) for key_set in delete_key_sets
            ]
            matching_files = find_matching_files(current[name], delete_key_sets, spans)
            key_row_count = checkpoints.plain_rows(delete_key_sets, key_count)
            return stage_delete(
                store, current, name, delete_key_sets, matching_files, key_row_count
            )

        table_names = (
            name for name in cascade.tables[:-1] if name not in cascade.relenting_tables
        )
        edits = run_concurrently(
            store.spark, [partial(stage_late_row_delete, name) for name in table_names]
        )
        return store.publish(current, edits)


def _get_snapshots_since_latest_purge(
    store: TableStore, current: Snapshot
) -> list[Snapshot]:
    """Return the snapshots from the one that stored the latest work list; empty if there is none."""
    snapshots, run_name = [], None
    for snapshot in map(store.snapshot, range(current.version, -1, -1)):
        state = PurgeState.of(snapshot)
        if run_name and (state is None or state.run != run_name):
            break
        snapshots.append(snapshot)
        run_name = state and state.run
    return snapshots[::-1] if run_name else []


def _read_historical_rows(snapshots: list[Snapshot], table_names: set[str]) -> Tables:
    """Read each part as of its earliest snapshot. Duplicates from rewrites do not affect key sets."""
    parts_by_table = {
        name: {
            part.path: part
            for snapshot in reversed(snapshots)
            for part in snapshot.parts(name)
        }
        for name in table_names
    }
    return {
        name: snapshots[-1].read(name, parts_by_table[name].values())
        for name in table_names
    }

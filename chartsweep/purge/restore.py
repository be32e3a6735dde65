"""Restore accidentally purged keys from the backup rows saved by ``keep_removed``."""

from __future__ import annotations

from collections import ChainMap
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame

from chartsweep.operators.joins import (
    drop_matching,
    keep_matching,
    keep_matching_any,
    distinct_keys,
)
from chartsweep.plans.cascade import Cascade
from chartsweep.purge.state import (
    pending_table_name,
    require_no_pending_purge,
    backup_table_name,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.clustering import in_ranges
from chartsweep.sources.rewrites import find_matching_files, stage_delete
from chartsweep.sources.schemas import ID_COLUMNS
from chartsweep.sources.scratch import SharedCheckpoints, scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore


def restore(store: TableStore, cascade: Cascade, keys: DataFrame) -> Snapshot:
    """Publish a snapshot of the tables as if ``keys`` had never been purged.

    Backup rows reachable from ``keys`` are restored, unless the cascade also reaches them from a
    key that remains purged. Only backup files containing such rows are rewritten, never live data,
    and the operation is idempotent. Archive stamps are not reverted, and keys purged without
    ``keep_removed`` do not prevent any backup row from being restored.
    """
    with store.writing() as base, scratch_scope(store.spark):
        require_no_pending_purge(base)
        if backup_table_name(pending_table_name(cascade)) not in base:
            raise ValueError("No purge of this store has kept its removed rows")
        edits = _stage_restore(
            store, base, cascade, distinct_keys(keys.toDF(cascade.key), cascade.key)
        )
        return store.publish(base, edits)


def _stage_restore(
    store: TableStore, base: Snapshot, cascade: Cascade, keys: DataFrame
) -> list[Edit]:
    key = cascade.key
    keys_table = backup_table_name(pending_table_name(cascade))
    checkpoints = SharedCheckpoints()
    checkpoint = checkpoints.pin_for_joins
    restore_keys = checkpoint(
        distinct_keys(keep_matching(base[keys_table], checkpoint(keys)), key)
    )
    remaining_df = checkpoints.pin(drop_matching(base[keys_table], restore_keys))
    restore_span = checkpoints.spans[restore_keys]
    remaining_span = checkpoints.spans[remaining_df]
    purged_keys, audit_keys = (
        checkpoints.for_joins(df.select(key), checkpoints.sizes[remaining_df])
        for df in (remaining_df, remaining_df.filter("with_audit"))
    )
    names = [name for name in cascade.tables if backup_table_name(name) in base]
    full_tables = ChainMap(
        {name: base[name].unionByName(base[backup_table_name(name)]) for name in names},
        base,
    )

    def stage_table_restore(name: str) -> list[Edit]:
        backup_table = backup_table_name(name)
        restore_key_dfs = cascade.widest().doomed(
            name,
            full_tables,
            restore_keys,
            restore_keys,
            span=restore_span,
            pin=checkpoint,
        )
        spans = [
            checkpoints.spans.get(key_df, restore_span) for key_df in restore_key_dfs
        ]
        matched_files = restore_key_dfs and find_matching_files(
            base[backup_table], restore_key_dfs, spans
        )
        if not matched_files:
            return []
        purged_key_dfs = cascade.doomed(
            name,
            full_tables,
            purged_keys,
            audit_keys,
            span=remaining_span,
            pin=checkpoint,
        )
        backup_df = base.read(backup_table, matched_files)
        matched_df = keep_matching_any(backup_df, restore_key_dfs)
        unmatched_df = reduce(drop_matching, restore_key_dfs, backup_df)
        id_column = ID_COLUMNS.get(name, restore_key_dfs[0].columns[0])
        cluster_by_id = partial(
            in_ranges, columns=[id_column], files=len(matched_files)
        )
        return [
            store.stage(
                name, cluster_by_id(reduce(drop_matching, purged_key_dfs, matched_df))
            ),
            store.stage(
                backup_table,
                cluster_by_id(
                    unmatched_df.union(keep_matching_any(matched_df, purged_key_dfs))
                ),
                matched_files,
            ),
        ]

    def stage_key_delete() -> Edit:
        matched_files = find_matching_files(
            base[keys_table], [restore_keys], [restore_span]
        )
        return stage_delete(
            store,
            base,
            keys_table,
            [restore_keys],
            matched_files,
            checkpoints.plain_rows([restore_keys]),
        )

    keys_edit, *table_edits = run_concurrently(
        store.spark,
        [stage_key_delete, *(partial(stage_table_restore, n) for n in names)],
    )
    return [keys_edit, *chain.from_iterable(table_edits)]

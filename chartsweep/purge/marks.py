"""The two updates of a purge: the status mark before the delete and the archive timestamp with it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chartsweep.operators.updates import mark_status, stamp_deleted
from chartsweep.plans.cascade import ArchiveLog, Cascade
from chartsweep.purge.options import PurgeMode, mode_to_status_mark
from chartsweep.sources.clustering import Transform
from chartsweep.sources.rewrites import find_matching_files, stage_rewrite
from chartsweep.sources.scratch import SharedCheckpoints
from chartsweep.sources.store import Edit, Snapshot, TableStore


def filter_unmarked(root_df: DataFrame, status_col: str, mode: PurgeMode) -> DataFrame:
    """Return the rows whose ``status_col`` is not already set to the status mark of ``mode``."""
    mark = lit(mode.mark).cast(root_df.select(status_col).schema[0].dataType)
    return root_df.filter(~col(status_col).eqNullSafe(mark))


def stage_status_marks(
    store: TableStore,
    base: Snapshot,
    cascade: Cascade,
    work_df: DataFrame,
    matching_files: Mapping[str, int] | None = None,
    key_row_count: int | None = None,
) -> Edit:
    """Stage a root table update that marks each key of ``work_df`` according to its ``mode``."""

    def apply_marks(root_df: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
        return mark_status(
            root_df, *key_sets, cascade.key, cascade.status, col("_mark")
        )

    if matching_files is None:
        matching_files = find_matching_files(
            base[cascade.root], [work_df.select(cascade.key)]
        )
    if not matching_files:
        return stage_rewrite(store, base, cascade.root, [], apply_marks, matching_files)
    marks_df = work_df.groupBy(cascade.key).agg(
        F.min(mode_to_status_mark(col("mode"))).alias("_mark")
    )
    checkpoints = SharedCheckpoints()
    key_sets = [checkpoints.for_joins(marks_df, key_row_count, labels=1)]
    return stage_rewrite(
        store,
        base,
        cascade.root,
        key_sets,
        apply_marks,
        matching_files,
        checkpoints.plain_rows(key_sets),
    )


def stage_deletion_timestamps(
    store: TableStore,
    base: Snapshot,
    archive: ArchiveLog,
    keys_df: DataFrame,
    now: datetime,
    matching_files: Mapping[str, int] | None = None,
    key_row_count: int | None = None,
) -> Edit:
    """Stage an archive log update that sets the deletion time to ``now`` for ``keys_df``."""
    keys_df = keys_df.toDF(archive.key)
    transform = make_timestamp_change(archive, now)
    return stage_rewrite(
        store, base, archive.table, [keys_df], transform, matching_files, key_row_count
    )


def make_timestamp_change(archive: ArchiveLog, now: datetime) -> Transform:
    """Return a transform that sets the deletion time on archive log rows matching one key set."""
    return lambda log_df, key_sets: stamp_deleted(
        log_df, *key_sets, archive.key, archive.stamp, now
    )

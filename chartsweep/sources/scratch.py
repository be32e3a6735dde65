"""Checkpoint intermediate results in the cluster's shared checkpoint directory.

An intermediate result that is reused, or whose lineage must be truncated, is written as Parquet.
This survives executor loss and gives Spark size statistics, so a small result is broadcast without
first shuffling the table it is joined to.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit

from chartsweep.operators.joins import (
    Span,
    exceeds_broadcast_limit,
    shuffled,
    make_span,
)
from chartsweep.operators.packed_keys import BLOCK_BYTES, can_pack, is_packed, pack_keys
from chartsweep.session import get_broadcast_threshold
from chartsweep.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_MAX_LOOKUP_ROWS = 10_000

_scope: ContextVar[files.ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartsweep-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession, label: str) -> files.ManagedFolder:
    scope = _scope.get()
    parent_dir = scope.path if scope else f"{_get_checkpoint_dir(spark)}/chartsweep"
    return files.ManagedFolder(spark, parent_dir, label)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that does not exist yet and is accessible to every executor."""
    return _create_scratch_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits.

    Jobs that persist their results use this so that a long-running stream does not accumulate
    temporary files. DataFrames checkpointed inside the block must not be used after it exits.
    """
    folder = _create_scratch_folder(spark, "job")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(files.literal(path))


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return them with truncated lineage."""
    return write_and_read(rows, scratch_path(rows.sparkSession, "pin"))


def pin_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``pin``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = (measure.alias(name) for name, measure in measures.items())
    return pin(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it is small enough."""
    checkpoint_df, metrics = pin_and_measure(rows, size=count("*"))
    return (
        broadcast(checkpoint_df)
        if metrics["size"] <= _MAX_LOOKUP_ROWS
        else checkpoint_df
    )


def checkpoint_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_df`` and delete the intermediate results it wrote."""
    path = scratch_path(spark, "pin")
    with scratch_scope(spark):
        return write_and_read(build_df(), path)


def load_or_materialize(
    spark: SparkSession, folder: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previous run's result from ``folder``, or call ``build_df`` and store it there.

    Each attempt writes to its own subfolder, so an incomplete one is neither read nor deleted.
    """
    files.make_folder(spark, folder)
    for attempt in files.list_entry_names(spark, folder):
        if files.exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return spark.read.parquet(files.literal(f"{folder}/{attempt}"))
    with scratch_scope(spark):
        return write_and_read(
            build_df(), files.ManagedFolder(spark, folder, "attempt").path
        )


class SharedCheckpoints:
    """Checkpoint cache shared by the threads of one job, so equivalent plans are computed once.

    For each returned checkpoint, ``spans`` holds the bounds of its first column and ``sizes`` holds
    its row count.
    """

    def __init__(self) -> None:
        self.spans: dict[DataFrame, Span] = {}
        self.sizes: dict[DataFrame, int] = {}
        self._locks: dict[int, Lock] = {}
        self._pins: dict[int, list[tuple[DataFrame, DataFrame, Span, int]]] = (
            defaultdict(list)
        )

    def pin(self, rows: DataFrame) -> DataFrame:
        """Like the module-level ``pin``, but reuse the checkpoint of a semantically equal plan."""
        plan_hash = rows.semanticHash()
        first_col = rows.columns[0]
        with self._locks.setdefault(plan_hash, Lock()):
            cached = next(
                (
                    entry
                    for entry in self._pins[plan_hash]
                    if entry[0].sameSemantics(rows)
                ),
                None,
            )
            if cached is None:
                span_col = lit(None).cast("bigint") if is_packed(rows) else first_col
                bound_aggs = {"smallest": F.min(span_col), "largest": F.max(span_col)}
                checkpoint_df, metrics = pin_and_measure(
                    rows, size=count("*"), **bound_aggs
                )
                cached = (
                    rows,
                    checkpoint_df,
                    make_span(*map(metrics.get, bound_aggs)),
                    metrics["size"],
                )
                self._pins[plan_hash].append(cached)
        _, checkpoint_df, span, row_count = cached
        renamed_df = checkpoint_df.toDF(*rows.columns)
        self.spans[renamed_df], self.sizes[renamed_df] = span, row_count
        return renamed_df

    def for_joins(
        self, keys: DataFrame, max_rows: int | None = None, labels: int = 0
    ) -> DataFrame:
        """Prepare a key set for the right side of a join without exhausting driver memory.

        Small key sets are returned unchanged. Large integer key sets are packed and broadcast if
        their blocks fit the session's broadcast threshold, and all others use a shuffle join. Keys
        of unknown size are counted unless ``max_rows`` gives an upper bound. The last ``labels``
        columns are low-cardinality columns that are not part of the join key.
        """
        if is_packed(keys):
            return keys
        row_count = self.sizes.get(keys, max_rows)
        prepared_df = keys
        if row_count is None:
            row_count = keys.count()
        if exceeds_broadcast_limit(keys, row_count):
            prepared_df = shuffled(keys)
            threshold = get_broadcast_threshold(keys.sparkSession)
            if threshold > 0 and len(keys.columns) == 1 + labels and can_pack(keys):
                packed_df = self.pin(pack_keys(keys))
                if self.sizes[packed_df] * BLOCK_BYTES <= threshold:
                    prepared_df = broadcast(packed_df)
        self.sizes[prepared_df] = row_count
        if keys in self.spans:
            self.spans[prepared_df] = self.spans[keys]
        return prepared_df

    def pin_for_joins(self, keys: DataFrame) -> DataFrame:
        """Checkpoint a key set and prepare it with ``for_joins``."""
        return self.for_joins(self.pin(keys))

    def plain_rows(self, key_sets: Iterable[DataFrame], max_rows: int = 0) -> int:
        """Sum the row counts of the unpacked key sets, using ``max_rows`` for unknown sizes."""
        return sum(
            self.sizes.get(keys, max_rows) for keys in key_sets if not is_packed(keys)
        )

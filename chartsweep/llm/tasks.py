"""Utilities for running vectorised text processing in Spark tasks with bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from functools import lru_cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from chartsweep.llm.documents import text_or_empty
from chartsweep.sources import files
from chartsweep.sources.scratch import scratch_path

# Approximate bytes of text a task processes at a time. A single long text can exceed this.
SLICE_BYTES = 4 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers via shared storage."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was submitted as an archive and workers already have it.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    # Executors added later also fetch the archive, so store it outside any scratch scope.
    archive_path = Context().run(scratch_path, spark, "code") + ".zip"
    files.write_bytes(spark, archive_path, zip_buffer.getvalue())
    sc.addPyFile(archive_path)
    _shipped_contexts.add(sc)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.StringArray], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF, treating nulls as empty strings."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _reset_worker_cache_on_type_change(returns)
        for batch in batches:
            yield from map(func, _iter_slices(batch, slice_bytes))
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, returns)(make_valid_utf8(text_or_empty()))


def apply_per_group(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], returns: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    The groups are compute-heavy for their size, so an explicit repartition stops Spark from
    coalescing them into a few tasks.
    """
    ship_library(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.repartition(num_partitions, *keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: func(group), returns)


def apply_per_small_group(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], returns: str
) -> DataFrame:
    """Like ``apply_per_group``, for cases where per-group transfer overhead exceeds compute cost.

    Multiple groups are sent to Python in each batch and split there. Keys must be non-null, and
    ``func`` must return exactly the columns of the ``returns`` schema, in the same order.
    """
    ship_library(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
            *complete_groups, last_group = (
                table[start:end]
                for start, end in pairwise(get_run_offsets(table, keys))
            )
            pending_batches = last_group.to_batches()
            if complete_groups:
                yield from pa.concat_tables(
                    map(func, complete_groups)
                ).combine_chunks().to_batches()
        if pending_batches:
            yield from func(pa.Table.from_batches(pending_batches)).to_batches()

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_batches, returns)
    )


def get_run_offsets(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the boundary offsets of each run of consecutive rows with equal ``keys``."""
    key_changed = np.any(
        [pc.not_equal(table[key][1:], table[key][:-1]) for key in keys], axis=0
    )
    return np.flatnonzero(np.r_[True, key_changed, True])


@lru_cache(maxsize=2)
def resident[Built](build: Callable[[str], Built], definition: str) -> Built:
    """Return ``build(definition)``, cached in the Python worker across tasks."""
    return build(definition)


@lru_cache(maxsize=1)
def _reset_worker_cache_on_type_change(returns: str) -> None:
    """Clear the worker's cache whenever the UDF return type changes."""
    resident.cache_clear()
    gc.collect()


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.StringArray]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].cast(pa.string())


def get_utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's UTF-8 bytes and each string's boundary offsets."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, strings.offset * 4
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to boundary offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

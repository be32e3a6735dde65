"""Read WARC files of any size in parallel by verifying chains of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
tasks only emit candidates, each with the offset of its successor. The real records are the
candidates reachable from offset 0. Pointer jumping finds that chain in a logarithmic number of
steps, using joins across byte ranges and array operations within each range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartsweep.llm.tasks import ship_library
from chartsweep.llm.warc_files import ByteRange, open_range
from chartsweep.operators.joins import repartition_for_fanout
from chartsweep.sources import files
from chartsweep.sources.scratch import pin, pin_and_measure, checkpoint_result

RANGE_BYTES = 8 << 20

_BATCH_BYTES = 4 << 20
_OFFSETS_TYPE = pa.list_(pa.int64())
_RANGES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | {"offsets": _OFFSETS_TYPE, "successors": _OFFSETS_TYPE, "exits": _OFFSETS_TYPE}
)
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | {"fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records ends before the end of a file."""


def read_records(
    spark: SparkSession,
    location: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the WARC files under ``location``, returning one row per record.

    The columns are ``path``, ``offset``, ``length``, ``fields`` and ``payload``. ``fields`` maps
    lowercase header names to their values. For an HTTP message, the payload is its raw body.

    Files may be uncompressed or gzipped per record; empty files and folders produce no rows. A
    corrupt file fails the job, unless ``strict`` is false, in which case the records before the
    corruption are returned. A gzip member containing several records counts as corrupt. Each task
    holds ``range_bytes`` plus one record in memory at a time.
    """
    ship_library(spark)

    def find_verified_ranges() -> DataFrame:
        candidates = _split_into_byte_ranges(spark, location, range_bytes).mapInArrow(
            _scan_candidates, from_arrow_schema(_RANGES_SCHEMA)
        )
        ranges, metrics = pin_and_measure(candidates, last=F.max("start"))
        num_iterations = ((metrics["last"] or 0) // range_bytes).bit_length()
        entries = _find_entry_offsets(ranges, num_iterations).selectExpr(
            "path", f"offset - offset % {range_bytes} AS start", "offset AS entry"
        )
        return (
            ranges.drop("exits").join(entries, ["path", "start"]).where("entry < `end`")
        )

    verified_ranges = repartition_for_fanout(
        checkpoint_result(spark, find_verified_ranges), "path", "start"
    )
    return verified_ranges.mapInArrow(
        partial(_fetch_records, strict=strict), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _split_into_byte_ranges(
    spark: SparkSession, location: str, range_bytes: int
) -> DataFrame:
    listing = spark.read.load(
        files.literal(location), "binaryFile", recursiveFileLookup=True
    )
    start_expr = f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    ranges = listing.where("length > 0").selectExpr(
        "_metadata.file_path AS path", "length", start_expr
    )
    end_expr = f"least(start + {range_bytes}, length) AS `end`"
    return repartition_for_fanout(
        ranges.selectExpr("path", "start", end_expr), "path", "start"
    )


def _find_entry_offsets(ranges: DataFrame, num_iterations: int) -> DataFrame:
    """Return the offsets at which each file's record chain enters each byte range.

    An edge links a candidate to the offset at which its chain exits the range. Each iteration
    follows the edges from all offsets reached so far, and edge lengths double between iterations.
    """
    join_keys = ["path", "offset"]
    reached = ranges.where("start = 0").selectExpr("path", "0L AS offset")
    if not num_iterations:
        return reached
    edges = ranges.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    edges = edges.where("target >= 0")
    targets = edges.selectExpr("path", "target AS offset").union(reached).distinct()
    edges = pin(edges.join(pin(targets), join_keys, "left_semi"))
    for iteration in range(num_iterations):
        if iteration:
            next_edges = edges.selectExpr(
                "path", "offset AS target", "target AS beyond"
            )
            doubled = edges.join(next_edges, ["path", "target"])
            edges = pin(doubled.selectExpr(*join_keys, "beyond AS target"))
        newly_reached = edges.join(reached, join_keys, "left_semi").selectExpr(
            "path", "target AS offset"
        )
        reached = pin(reached.union(newly_reached))
    return reached


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with open_range(row["path"], row["start"], row["end"]) as reader:
            offsets, successors = (
                np.array(list(reader.candidates()), np.int64).reshape(-1, 2).T
            )
        tails = _get_successor_indices(offsets, successors)
        while not np.array_equal(tails, next_tails := tails[tails]):
            tails = next_tails
        exits = np.where(successors[tails] >= row["end"], successors[tails], -1)
        candidates = {"offsets": offsets, "successors": successors, "exits": exits}
        yield pa.RecordBatch.from_pylist([row | candidates], _RANGES_SCHEMA)


def _fetch_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        path, entry = row["path"], row["entry"]
        offsets, successors = (
            np.array(row[name], np.int64) for name in ("offsets", "successors")
        )
        pointers = _get_successor_indices(offsets, successors)
        reached = offsets == entry
        for _ in range(len(offsets).bit_length()):
            reached[pointers[reached]] = True
            pointers = pointers[pointers]
        if (
            strict
            and (chain_end := successors[reached].max(initial=entry)) < row["end"]
        ):
            raise CorruptArchiveError(
                f"No whole record starts at offset {chain_end} of {path}"
            )
        with open_range(path, entry, row["end"]) as reader:
            yield from _read(
                path, reader, offsets[reached].tolist(), successors[reached].tolist()
            )


def _read(
    path: str, reader: ByteRange, offsets: list[int], successors: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the records at verified offsets, batching by decompressed size to bound memory."""
    records, batch_bytes = [], 0
    for offset, successor in zip(offsets, successors):
        fields, payload = reader.record(offset, successor)
        values = path, offset, successor - offset, fields, payload
        records.append(dict(zip(_RECORDS_SCHEMA.names, values)))
        batch_bytes += len(payload)
        if batch_bytes >= _BATCH_BYTES or offset == offsets[-1]:
            yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
            records, batch_bytes = [], 0


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index in ``offsets`` of each candidate's successor, or its own index if absent."""
    indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()

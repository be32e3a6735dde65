"""Filter and annotate wide Parquet rows at scan time, without shuffling them.

A row's location, the ``place`` column, is a 64-bit hash of its file path plus its row index in that
file. Results are computed on narrow tables that carry the location, then joined back as one
annotation, such as a bitmap, per block of consecutive rows. Annotations are counted and broadcast.
If they exceed ``BROADCAST_BYTES``, the files are processed in batches, each of which broadcasts the
annotations for a subset of the files and scans only those. One batch of bitmaps covers up to half a
billion rows. The selection is therefore exact at any scale.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    call_function,
    col,
    conv,
    count,
    expr,
    lit,
    struct,
    substring,
    xxhash64,
)

from chartsweep.operators.ordering import rank_rows
from chartsweep.sources import files
from chartsweep.sources.scratch import pin, pin_and_measure, scratch_path

BROADCAST_BYTES = 64 << 20

# Matches the number of bits in Spark's built-in bitmaps.
BLOCK_ROWS = 1 << 15

_FILE = "_stored_file"
_ROW = "_stored_row"
_NOTE = "_stored_note"
_BLOCK = ["_noted_file", "_noted_block"]

# Per-row overhead of a broadcast table, excluding the annotation itself.
_ROW_BYTES = 64


class ParquetRowScan:
    """Wraps a Parquet scan that returns each stored row exactly once."""

    def __init__(self, scan_df: DataFrame):
        metadata = scan_df.metadataColumn("_metadata")
        location_cols = {
            _FILE: xxhash64(metadata["file_path"]),
            _ROW: metadata["row_index"],
        }
        self._rows = scan_df.withColumns(location_cols)
        self.place = struct(col(_FILE).alias("file"), col(_ROW).alias("row")).alias(
            "place"
        )

    @classmethod
    def of(cls, df: DataFrame) -> ParquetRowScan:
        """Wrap any DataFrame, materializing it unless it has each row of its files exactly once.

        After ``distinct``, for example, a row's location could change between reads.
        """
        with suppress(AnalysisException):
            if (paths := files.input_files(df)) and (scan := cls(df))._is_all_of(paths):
                return scan
        return cls(pin(df))

    def describe(self, *columns: Column | str) -> DataFrame:
        """Select each row's location (``place``) along with ``columns``."""
        return self._rows.select(self.place, *columns)

    def at(self, locations_df: DataFrame, *columns: Column) -> DataFrame:
        """Return the rows whose ``place`` is in ``locations_df``, with only ``columns`` if given."""
        return self._marked(locations_df, True, columns)

    def except_at(self, locations_df: DataFrame, *columns: Column) -> DataFrame:
        """Return the rows whose ``place`` is not in ``locations_df``: the complement of ``at``."""
        return self._marked(locations_df, False, columns)

    def annotated(
        self,
        annotations_df: DataFrame,
        annotation_bytes: int,
        transform: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Join each row to its block's annotation (possibly null) and apply a row-wise ``transform``.

        ``annotations_df`` has the two columns from ``get_file_and_block``, followed by an
        annotation of at most ``annotation_bytes`` bytes.
        """
        annotations_df, metrics = pin_and_measure(
            annotations_df.toDF(*_BLOCK, _NOTE), blocks=count("*")
        )
        blocks_per_batch = max(1, BROADCAST_BYTES // (annotation_bytes + _ROW_BYTES))
        scan_keys = get_file_and_block(self.place)
        annotation_keys = list(map(col, _BLOCK))

        def process_batch(start: Row | None, end: Row | None) -> DataFrame:
            broadcast_df = broadcast(
                annotations_df.filter(_in_block_range(*annotation_keys, start, end))
            )
            join_condition = [
                left == right for left, right in zip(scan_keys, annotation_keys)
            ]
            joined_df = self._rows.filter(_in_block_range(*scan_keys, start, end)).join(
                broadcast_df, join_condition, "left"
            )
            return transform(joined_df, col(_NOTE)).drop(_FILE, _ROW, _NOTE, *_BLOCK)

        if metrics["blocks"] <= blocks_per_batch:
            return process_batch(None, None)
        ranked_df = rank_rows(annotations_df.select(*_BLOCK), _BLOCK)
        split_points = (
            ranked_df.filter(f"rank > 0 AND rank % {blocks_per_batch} = 0")
            .drop("rank")
            .collect()
        )
        spark = annotations_df.sparkSession
        output_dir = scratch_path(annotations_df.sparkSession, "waves")
        for bounds in pairwise([None, *sorted(split_points), None]):
            batch_df = process_batch(*bounds)
            batch_df.write.parquet(output_dir, mode="append")
        return spark.read.schema(batch_df.schema).parquet(files.literal(output_dir))

    def _marked(
        self, locations_df: DataFrame, keep_matches: bool, columns: tuple[Column, ...]
    ) -> DataFrame:
        def filter_by_bitmap(df: DataFrame, bitmap: Column) -> DataFrame:
            byte = substring(bitmap, expr(f"int({_ROW} % {BLOCK_ROWS} div 8 + 1)"), 1)
            bit = bit_get(
                conv(F.hex(byte), 16, 10).cast("int"), expr(f"int({_ROW} % 8)")
            )
            filtered_df = df.filter(bit.eqNullSafe(1) == keep_matches)
            return filtered_df.select(*columns) if columns else filtered_df

        # Repartition first, or every task would shuffle a full-size bitmap for each block it sees.
        bits_by_block = (
            _to_bitmap_positions(locations_df)
            .repartition("file", "block")
            .groupBy("file", "block")
        )
        return self.annotated(
            bits_by_block.agg(bitmap_construct_agg("bit")),
            BLOCK_ROWS // 8,
            filter_by_bitmap,
        )

    def _is_all_of(self, paths: tuple[str, ...]) -> bool:
        count_cols = count("*").alias("rows"), bitmap_count(
            bitmap_construct_agg("bit")
        ).alias("n")
        block_counts_df = (
            _to_bitmap_positions(self.describe())
            .groupBy("file", "block")
            .agg(*count_cols)
        )
        row_count, distinct_count = block_counts_df.groupBy().sum("rows", "n").first()
        reader = block_counts_df.sparkSession.read.schema(f"{_NOTE} int").option(
            "ignoreCorruptFiles", True
        )
        return (
            row_count == distinct_count
            and (row_count or 0) == reader.parquet(*map(files.literal, paths)).count()
        )


def get_file_and_block(location: Column) -> tuple[Column, Column]:
    """Return the ``file`` hash and ``block`` index columns for a row location."""
    block = call_function("div", location["row"], lit(BLOCK_ROWS))
    return location["file"].alias("file"), block.alias("block")


def _to_bitmap_positions(locations_df: DataFrame) -> DataFrame:
    return locations_df.select(
        *get_file_and_block(col("place")), (col("place.row") % BLOCK_ROWS).alias("bit")
    )


def _in_block_range(
    file: Column, block: Column, start: Row | None, end: Row | None
) -> Column:
    """Check whether a block is in ``[start, end)``. The file-only predicates enable file pruning."""
    condition = lit(True)
    if start:
        condition &= (file >= start[0]) & ((file > start[0]) | (block >= start[1]))
    if end:
        condition &= (file <= end[0]) & ((file < end[0]) | (block < end[1]))
    return condition

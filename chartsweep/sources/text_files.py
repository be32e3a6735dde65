"""Read and write UTF-8 text files as DataFrames of ``file_name``, ``line_id`` and ``line_text``.

A text file is either a single file or a ``file_name=<name>`` partition directory of part files
ordered by name. Output is always written as part files, so that no single task has to hold a
whole file.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)

from chartsweep.operators.joins import union_all
from chartsweep.sources import files

_FOLDER_PREFIX = "file_name="

# The partition value Spark writes for an empty file name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_lines(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write ``line_text`` to a new directory, sorted by the column ``order`` if given."""
    if order:
        lines = lines.orderBy(order)
    lines.select("line_text").write.mode("errorifexists").text(path)


def write_files(lines: DataFrame, path: str, order: str) -> None:
    """Write lines to a new directory, partitioned by ``file_name`` and sorted by ``order``."""
    sorted_df = lines.orderBy("file_name", order).select("file_name", "line_text")
    sorted_df.write.mode("errorifexists").partitionBy("file_name").text(path)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files, or directories of them, preserving line order.

    ``line_id`` is an opaque sort key: index in ``paths``, then file, then position in the file,
    even when Spark splits a large file. Lines are delimited by LF; any CR stays in the text.
    """
    return union_all(_read_path(spark, path, index) for index, path in enumerate(paths))


def list_file_names(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the names of the text files at ``paths``, including empty files; raise on duplicates."""
    names = [
        name
        for path in paths
        for name in set(map(_parse_file_name, _list_part_files(spark, path)))
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Text files must have distinct names, but these are {sorted(names)}"
        )
    return sorted(names)


def _list_part_files(spark: SparkSession, path: str) -> tuple[str, ...]:
    return files.input_files(spark.read.text(files.literal(path)))


def _parse_file_name(part: str) -> str:
    _, parent_dir, base_name = part.rsplit("/", 2)
    if not parent_dir.startswith(_FOLDER_PREFIX):
        return base_name
    return unquote(
        parent_dir.removeprefix(_FOLDER_PREFIX).removeprefix(_NULL_PARTITION)
    )


def _read_path(spark: SparkSession, path: str, path_index: int) -> DataFrame:
    lines = spark.read.text(files.literal(path), lineSep="\n")
    if "file_name" in lines.columns:
        # Use an explicit schema: partition type inference would parse a name like 007 as a number.
        reader = spark.read.schema("value string, file_name string")
        lines = reader.text(files.literal(path), lineSep="\n")
        file_name = coalesce("file_name", lit(""))
    else:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line_id = struct(
        lit(path_index).alias("place"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    )
    return lines.select(
        file_name.alias("file_name"),
        line_id.alias("line_id"),
        col("value").alias("line_text"),
    )

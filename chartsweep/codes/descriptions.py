"""Parse, merge and export description files, which have one ``code|UPPERCASE TEXT`` line per code."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    instr,
    isnull,
    left,
    lit,
    max_by,
    nullif,
    substr,
    upper,
    when,
)

from chartsweep.codes.lookup import CODE_COLUMN, get_current_descriptions
from chartsweep.functions.text import collapse_newlines, trim_whitespace
from chartsweep.session import run_concurrently
from chartsweep.sources import files, text_files
from chartsweep.sources.scratch import pin, scratch_scope, write_and_read

SEPARATOR = "|"
ENTRY_KEY = ["file_name", CODE_COLUMN]


def _format_line(text: Column) -> Column:
    return concat(CODE_COLUMN, lit(SEPARATOR), text).alias("line_text")


def _split(lines: DataFrame) -> DataFrame:
    """Split each line into code and ``text`` columns. The code is null for malformed lines."""
    separator_pos = instr("line_text", SEPARATOR)
    code = trim_whitespace(left("line_text", separator_pos - 1))
    text = trim_whitespace(substr("line_text", separator_pos + 1))
    return lines.withColumns({CODE_COLUMN: nullif(code, lit("")), "text": text})


def parse_file_entries(lines: DataFrame) -> DataFrame:
    """Parse lines and deduplicate by file and code, keeping the ``text`` of the last line."""
    entries = _split(lines).filter(col(CODE_COLUMN).isNotNull())
    return entries.groupBy(*ENTRY_KEY).agg(max_by("text", "line_id").alias("text"))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are missing the separator or the code."""
    return _split(lines).filter(col(CODE_COLUMN).isNull()).select(*lines.columns)


def cross_join_file_names(df: DataFrame, file_names: list[str] | Column) -> DataFrame:
    """Replicate ``df`` for each description file, adding a ``file_name`` column.

    There is one file per downstream tool, so the number of files stays small as the data grows.
    """
    return df.withColumn("file_name", explode(lit(file_names).cast("array<string>")))


def export_descriptions(codes: DataFrame) -> DataFrame:
    """Format each active code as an unquoted ``line_text``, replacing line breaks with spaces."""
    return get_current_descriptions(codes).select(
        _format_line(collapse_newlines(upper("description")))
    )


def merge_descriptions(
    lines: DataFrame, announced: DataFrame, file_names: list[str]
) -> DataFrame:
    """Upsert the announced codes into each file's entries, recording the ``action`` per entry."""
    updates = announced.select(CODE_COLUMN, upper("description").alias("new_text"))
    action = (
        when(isnull("text"), "added")
        .when(col("new_text") != col("text"), "changed")
        .otherwise("kept")
    )
    merged = parse_file_entries(lines).join(
        cross_join_file_names(updates, file_names), ENTRY_KEY, "full"
    )
    return merged.select(
        *ENTRY_KEY, _format_line(coalesce("new_text", "text")), action.alias("action")
    )


def detect_description_drift(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare each file to the lookup and report ``missing``, ``not_active`` or ``different`` codes."""
    file_names = lines.agg(collect_set("file_name")).scalar()
    expected_text = trim_whitespace(collapse_newlines(upper("description"))).alias(
        "expected_text"
    )
    expected = cross_join_file_names(
        get_current_descriptions(codes).select(CODE_COLUMN, expected_text), file_names
    )
    finding = (
        when(isnull("text"), "missing")
        .when(isnull("expected_text"), "not_active")
        .otherwise("different")
    )
    return (
        parse_file_entries(lines)
        .join(expected, ENTRY_KEY, "full")
        .filter("text IS DISTINCT FROM expected_text")
        .select(
            *ENTRY_KEY,
            finding.alias("finding"),
            col("text").alias("file_text"),
            "expected_text",
        )
    )


@dataclass(frozen=True)
class MergedFiles:
    """Merged description files in the ``path`` directory, with the persisted ``changes`` table."""

    path: str
    names: list[str]
    changes: DataFrame

    def read(self) -> DataFrame:
        """Read back the ``file_name``, code and ``line_text`` of every written line."""
        lines = text_files.read_lines(self.changes.sparkSession, [self.path])
        return _split(lines).select(*ENTRY_KEY, "line_text")


def merge_files(
    paths: Sequence[str], announced: DataFrame, output_path: str
) -> MergedFiles:
    """Merge the announced codes with the description files at ``paths``, leaving the inputs unchanged.

    Writes the ``merged`` files, each file's ``rejected`` lines and a ``changes`` table under
    ``output_path``, which must be a new directory.
    """
    spark = announced.sparkSession
    files.validate_output_path(spark, output_path, paths)
    file_names = text_files.list_file_names(spark, paths)
    lines = text_files.read_lines(spark, paths)
    with scratch_scope(spark):
        merged = pin(merge_descriptions(lines, announced, file_names))
        changed_entries = merged.filter("action != 'kept'").drop("line_text")
        rejected_lines = find_malformed_lines(lines)
        changes, *_ = run_concurrently(
            spark,
            [
                partial(write_and_read, changed_entries, f"{output_path}/changes"),
                partial(
                    text_files.write_files,
                    merged,
                    f"{output_path}/merged",
                    order=CODE_COLUMN,
                ),
                partial(
                    text_files.write_files,
                    rejected_lines,
                    f"{output_path}/rejected",
                    order="line_id",
                ),
            ],
        )
    return MergedFiles(f"{output_path}/merged", file_names, changes)

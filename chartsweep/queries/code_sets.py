"""Queries that read, validate and update the code lookup table and its description files."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from chartsweep.codes import changes, descriptions, lookup, notices, release
from chartsweep.codes.complication_class import suggest_classes
from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.operators.updates import conform_to_schema
from chartsweep.queries.common import create_scratch_store
from chartsweep.session import run_concurrently
from chartsweep.sources import text_files
from chartsweep.sources.database import open_database
from chartsweep.sources.scratch import scratch_path
from chartsweep.sources.tables import Tables

log = logging.getLogger(__name__)

LOOKUP = "diagnosis_codes"

# The start date assigned to the pending release's codes, and its official effective date.
RELEASE_START = date(2022, 1, 21)
RELEASE_EFFECTIVE = date(2022, 4, 1)

PREVIOUS_RELEASE = date(2021, 4, 1)
REVISION_DAY = date(2024, 4, 1)


def get_file_lines(tables: Tables, kind: str) -> DataFrame:
    """Return the stored lines for one file kind, either ``notice`` or ``descriptions``."""
    return tables["code_file_lines"].filter(col("file_kind") == kind)


def active_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return the active diagnosis codes."""
    tables = open_database(spark, location)
    return lookup.filter_active_codes(tables[LOOKUP])


def code_period_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find codes whose validity periods overlap, have gaps or are unusable."""
    tables = open_database(spark, location)
    return lookup.find_period_conflicts(tables[LOOKUP])


def code_set_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return the codes added, removed or reworded between the previous and pending release dates."""
    tables = open_database(spark, location)
    codes_df = tables[LOOKUP]
    return lookup.diff_code_sets(codes_df, PREVIOUS_RELEASE, RELEASE_EFFECTIVE)


def parse_code_notice(spark: SparkSession, location: str) -> DataFrame:
    """Parse the code and description from each code line in the notices."""
    tables = open_database(spark, location)
    return notices.parse_code_notice(get_file_lines(tables, "notice"))


def notice_dates(spark: SparkSession, location: str) -> DataFrame:
    """Parse the effective date from the free text of each notice."""
    tables = open_database(spark, location)
    return notices.extract_effective_dates(get_file_lines(tables, "notice"))


def notice_start_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Compare each announced code's start date in the lookup with its notice's effective date."""
    tables = open_database(spark, location)
    notice_lines = get_file_lines(tables, "notice")
    return notices.find_start_date_mismatches(notice_lines, tables[LOOKUP])


def append_code_rows(spark: SparkSession, location: str) -> DataFrame:
    """Append a row for every code line without deduplicating; return the stored lookup table."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, LOOKUP)
    code_lines = notices.parse_code_notice(get_file_lines(tables, "notice"))
    new_df = changes.build_lookup_rows(code_lines, RELEASE_START.isoformat())
    return store.append(
        LOOKUP, conform_to_schema(new_df, store.snapshot().schema(LOOKUP))
    )[LOOKUP]


def upsert_code_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the announced codes into the lookup; return the stored rows with their action."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, LOOKUP)
    base = store.snapshot()
    announced_df = notices.announced_codes(get_file_lines(tables, "notice"))
    merged_df = changes.upsert_descriptions(base[LOOKUP], announced_df, RELEASE_START)
    return store.replace_labelled(base, LOOKUP, merged_df, "action")


def revise_code_versions(spark: SparkSession, location: str) -> DataFrame:
    """Apply the notices as an SCD Type 2 update; return the stored lookup with each row's action."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, LOOKUP)
    base = store.snapshot()
    announced_df = notices.announced_codes(get_file_lines(tables, "notice"))
    revised_df = changes.revise_versions(base[LOOKUP], announced_df, REVISION_DAY)
    return store.replace_labelled(base, LOOKUP, revised_df, "action")


def release_codes(spark: SparkSession, location: str) -> DataFrame:
    """Release the new codes into the lookup and the description files; return the stored lookup."""
    tables = open_database(spark, location)
    store = create_scratch_store(spark, tables, LOOKUP)
    existing_df = store.snapshot()[LOOKUP]
    write_tasks = [
        partial(write_fn, spark, tables)
        for write_fn in (_write_notice_files, _write_description_files)
    ]
    notices_path, descriptions_path = run_concurrently(spark, write_tasks)
    output_path = scratch_path(spark, "release")
    (added_df,) = release.release_codes(
        [notices_path],
        [release.Lookup(store, LOOKUP)],
        [descriptions_path],
        output_path,
        RELEASE_START,
    ).added
    return existing_df.withColumn("added", lit(False)).unionByName(
        added_df.withColumn("added", lit(True))
    )


def export_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Export the active codes to a description file, then read back and return its lines."""
    tables = open_database(spark, location)
    path = scratch_path(spark, "descriptions")
    lines_df = descriptions.export_descriptions(tables[LOOKUP])
    text_files.write_lines(lines_df, path)
    return text_files.read_lines(spark, [path]).select("line_text")


def merge_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Merge the notices into every description file; return the written lines and their action."""
    tables = open_database(spark, location)
    announced_df = notices.announced_codes(get_file_lines(tables, "notice"))
    paths = [_write_description_files(spark, tables)]
    merge_result = descriptions.merge_files(
        paths, announced_df, scratch_path(spark, "merge")
    )
    lines_df = merge_result.read().join(
        merge_result.changes, descriptions.ENTRY_KEY, "left"
    )
    return lines_df.fillna("kept", ["action"])


def description_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find mismatches between the description files and the lookup table's active codes."""
    tables = open_database(spark, location)
    description_lines = get_file_lines(tables, "descriptions")
    return descriptions.detect_description_drift(description_lines, tables[LOOKUP])


def suggest_cc_type(spark: SparkSession, location: str) -> DataFrame:
    """Predict the complication class for unlabeled codes and for a roughly 20% holdout set."""
    tables = open_database(spark, location)
    is_holdout = substring(CODE_COLUMN, 3, 1).isin("0", "5")
    suggestions = suggest_classes(tables[LOOKUP], is_holdout)
    log.info(
        "Held-out accuracy %s; the commonest class alone reaches %s",
        suggestions.accuracy,
        suggestions.commonest_class_accuracy,
    )
    return suggestions.rows


def _write_notice_files(spark: SparkSession, tables: Tables) -> str:
    """Write the stored notices as concatenated text and return the output directory."""
    path = scratch_path(spark, "notices")
    text_files.write_lines(get_file_lines(tables, "notice"), path, order="line_id")
    return path


def _write_description_files(spark: SparkSession, tables: Tables) -> str:
    """Write the stored description files as text and return the output directory."""
    path = scratch_path(spark, "descriptions")
    text_files.write_files(
        get_file_lines(tables, "descriptions"), path, order="line_id"
    )
    return path

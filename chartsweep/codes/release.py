"""Release job that adds new codes from notices to every lookup table and description file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from chartsweep.codes.changes import build_lookup_rows, filter_new_codes
from chartsweep.codes.descriptions import (
    ENTRY_KEY,
    MergedFiles,
    cross_join_file_names,
    merge_files,
)
from chartsweep.codes.lookup import CODE_COLUMN, filter_active_codes
from chartsweep.codes.notices import announced_codes
from chartsweep.operators.joins import drop_matching, union_all
from chartsweep.operators.updates import conform_to_schema
from chartsweep.session import run_concurrently
from chartsweep.sources import files, text_files
from chartsweep.sources.scratch import pin, scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore


class ReleaseOutOfStep(RuntimeError):
    """Raised if a new code would be inactive in a lookup or missing from a description file."""


@dataclass(frozen=True)
class Lookup:
    """A code lookup table in a store."""

    store: TableStore
    table: str = "diagnosis_codes"


@dataclass(frozen=True)
class Release:
    """Release result: the stored rows ``added`` to each lookup and any merged description files."""

    added: Sequence[DataFrame]
    descriptions: MergedFiles | None


def release_codes(
    notice_paths: Sequence[str],
    lookups: Sequence[Lookup],
    description_files: Sequence[str],
    output_path: str,
    start_date: date,
) -> Release:
    """Add announced codes to each lookup that is missing them, and to all description files.

    ``notice_paths`` are text files or directories of text files, in order of issue. The merged
    description files are written to ``output_path`` by ``merge_files``. No lookup is published
    until every new code is confirmed to be active in each lookup and listed in each file.
    """
    if not isinstance(start_date, date):
        raise ValueError(f"A release needs a start date, not {start_date!r}")
    if not (notice_paths and lookups):
        raise ValueError("A release needs at least one notice and one lookup")
    spark = lookups[0].store.spark
    files.validate_output_path(spark, output_path, [*notice_paths, *description_files])
    base_snapshots = [lookup.store.snapshot() for lookup in lookups]
    with scratch_scope(spark):
        announced = pin(announced_codes(text_files.read_lines(spark, notice_paths)))
        stage_rows = partial(_stage_new_rows, announced, start_date)
        edits = run_concurrently(
            spark,
            [partial(stage_rows, *target) for target in zip(lookups, base_snapshots)],
        )
    added = [edit.written for edit in edits]
    new_codes = union_all(
        df.selectExpr(CODE_COLUMN, "long_desc AS description") for df in added
    ).distinct()
    merged_files = (
        merge_files(description_files, new_codes, output_path)
        if description_files
        else None
    )
    updated_lookups = {
        f"{lookup.table} in {lookup.store.root}": base[lookup.table].unionByName(df)
        for lookup, base, df in zip(lookups, base_snapshots, added)
    }
    _validate_release_consistency(
        new_codes.select(CODE_COLUMN), updated_lookups, merged_files
    )
    for lookup, base, edit in zip(lookups, base_snapshots, edits):
        # The metadata entry makes concurrent releases conflict instead of adding a code twice.
        lookup.store.publish(base, [edit], {f"release of {lookup.table}": base.version})
    return Release(added, merged_files)


def _stage_new_rows(
    announced: DataFrame, start_date: date, lookup: Lookup, base: Snapshot
) -> Edit:
    new_rows = build_lookup_rows(
        filter_new_codes(announced, base[lookup.table]), start_date
    )
    return lookup.store.stage(
        lookup.table, conform_to_schema(new_rows, base.schema(lookup.table))
    )


def _validate_release_consistency(
    new_codes: DataFrame,
    lookups: Mapping[str, DataFrame],
    merged_files: MergedFiles | None,
) -> None:
    violations = [
        filter_new_codes(new_codes, filter_active_codes(codes)).withColumn(
            "target", lit(name)
        )
        for name, codes in lookups.items()
    ]
    if merged_files:
        unlisted = drop_matching(
            cross_join_file_names(new_codes, merged_files.names),
            merged_files.read().select(*ENTRY_KEY),
        )
        violations.append(unlisted.withColumnRenamed("file_name", "target"))
    count, example = (
        union_all(violations)
        .agg(F.count("*"), F.min(struct(CODE_COLUMN, "target")))
        .first()
    )
    if count:
        raise ReleaseOutOfStep(
            f"{count} new code(s) would be inactive or unlisted, such as {example[CODE_COLUMN]} in "
            f"{example['target']}; no lookup was changed"
        )

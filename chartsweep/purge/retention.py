"""Retention for tables partitioned by the month in which the document was received.

With this layout, expired partitions are dropped without being read, later partitions are left
untouched, and only the partition containing the cutoff is rewritten.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_format, lit, when

from chartsweep.functions.times import timestamp_ntz_literal
from chartsweep.operators.joins import drop_matching_any, join_lookup, union_all
from chartsweep.session import run_concurrently
from chartsweep.sources.clustering import transform_preserving_files
from chartsweep.sources.parts import Part
from chartsweep.sources.rewrites import find_matching_files, read_file_per_task
from chartsweep.sources.scratch import pin, scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore
from chartsweep.sources.tables import Tables

MONTH_COLUMN = "received_month"

# Partition value for rows with a null month. It sorts after every month, so it never expires.
NULL_MONTH_PARTITION = "none"

_MONTH_PATH_PATTERN = f"/{MONTH_COLUMN}=([^/]+)$"


@dataclass(frozen=True)
class MonthlyLayout:
    """A ``root`` table and its direct ``children``, partitioned by the root's ``received`` month."""

    root: str
    key: str
    received: str
    children: Sequence[str]

    @property
    def tables(self) -> list[str]:
        """All table names in the layout, with the root last."""
        return [*self.children, self.root]

    def load(self, store: TableStore, tables: Tables) -> Snapshot:
        """Append rows to ``store``; those without a dated root row go to the ``none`` partition.

        Child rows in that partition move to their root row's partition once it is loaded.
        """
        with store.writing() as base:
            return store.publish(base, self._stage_load(store, base, tables))

    def expire(self, store: TableStore, cutoff: datetime) -> Snapshot:
        """Delete the keys received before ``cutoff`` and their child rows, and publish the result."""
        with store.writing() as base:
            return store.publish(base, self._stage_expiry(store, base, cutoff))

    def _stage_load(
        self, store: TableStore, base: Snapshot, tables: Tables
    ) -> list[Edit]:
        month = date_format(col(self.received).cast("date"), "yyyy-MM")
        root_df = tables[self.root].withColumn(MONTH_COLUMN, month)
        # Late-arriving child rows take their month from a previously loaded root row.
        root_dfs = (
            source[self.root] for source in (base, tables) if self.root in source
        )
        month_lookup = union_all(
            df.select(self.key, month.alias(MONTH_COLUMN)) for df in root_dfs
        )
        new_root_keys = root_df.dropna(subset=[MONTH_COLUMN]).select(self.key)

        def stage_table(name: str) -> Edit:
            df, replaced_files = root_df, {}
            if name != self.root:
                df = tables[name]
                if null_month_parts := _group_parts_by_month(base.parts(name)).get(
                    NULL_MONTH_PARTITION
                ):
                    replaced_files = find_matching_files(
                        base.read(name, null_month_parts), [new_root_keys]
                    )
                    df = df.unionByName(base.read(name, replaced_files))
                df = join_lookup(df, month_lookup, self.key)
            # Rebalance to write small partitions as one file and split large ones across tasks.
            df = df.fillna(NULL_MONTH_PARTITION, [MONTH_COLUMN]).hint(
                "rebalance", MONTH_COLUMN
            )
            return store.stage(name, df, replaced_files, folder_by=MONTH_COLUMN)

        return run_concurrently(
            store.spark, [partial(stage_table, name) for name in self.tables]
        )

    def _stage_expiry(
        self, store: TableStore, base: Snapshot, cutoff: datetime
    ) -> list[Edit]:
        cutoff_month = f"{cutoff.year:04}-{cutoff.month:02}"
        partitions_by_table = {
            name: _group_parts_by_month(base.parts(name)) for name in self.tables
        }

        def stage_table(name: str, keys: DataFrame) -> list[Edit]:
            partitions = partitions_by_table[name]
            expired_partitions = (
                partitions[month]
                for month in partitions
                if month and month < cutoff_month
            )
            edits = [
                Edit(
                    name,
                    base.schema(name),
                    removed=tuple(chain.from_iterable(expired_partitions)),
                )
            ]
            for month in partitions.keys() & {cutoff_month, None}:
                if matched_files := find_matching_files(
                    base.read(name, partitions[month]), [keys]
                ):
                    df = transform_preserving_files(
                        read_file_per_task(base, name, matched_files),
                        drop_matching_any,
                        [keys],
                    )
                    df = df.withColumn(MONTH_COLUMN, lit(month)) if month else df
                    edits.append(
                        store.stage(
                            name, df, matched_files, MONTH_COLUMN if month else None
                        )
                    )
            return edits

        # Files written by other jobs are unpartitioned and may contain any expired key.
        if any(None in partitions for partitions in partitions_by_table.values()):
            root_df = base[self.root]
        else:
            root_df = base.read(
                self.root, partitions_by_table[self.root].get(cutoff_month, ())
            )
        with scratch_scope(store.spark):
            expired_keys = pin(
                root_df.filter(
                    col(self.received) < timestamp_ntz_literal(cutoff)
                ).select(self.key)
            )
            table_edits = run_concurrently(
                store.spark,
                [partial(stage_table, name, expired_keys) for name in self.tables],
            )
        return list(chain.from_iterable(table_edits))

    def changes(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return before and after row counts per table and month, with the inferred ``action``."""
        month_sql = f"substring_index(substring_index(_metadata.file_path, '/{MONTH_COLUMN}=', -1), '/', 1)"
        combined_df = union_all(
            snapshot[name].selectExpr(
                f"{name!r} AS table_name",
                f"{month_sql} AS {MONTH_COLUMN}",
                f"{is_after} AS is_after",
            )
            for is_after, snapshot in ((False, before), (True, after))
            for name in self.tables
        )
        action = (
            when(col("rows_after") == 0, "dropped")
            .when(col("rows_after") == col("rows_before"), "kept")
            .otherwise("rewritten")
        )
        # A path without a month partition yields only its URI scheme, e.g. "hdfs:".
        partition_month = when(~col(MONTH_COLUMN).endswith(":"), col(MONTH_COLUMN))
        return (
            combined_df.groupBy("table_name", MONTH_COLUMN)
            .agg(
                count_if(~col("is_after")).alias("rows_before"),
                count_if("is_after").alias("rows_after"),
            )
            .withColumns({MONTH_COLUMN: partition_month, "action": action})
        )


DOCUMENTS_BY_MONTH = MonthlyLayout(
    "doc_master", "doc_id", "received_at", ("doc_icd", "doc_cpt")
)


def _group_parts_by_month(parts: Sequence[Part]) -> dict[str | None, list[Part]]:
    parts_by_month = defaultdict(list)
    for part in parts:
        match = re.search(_MONTH_PATH_PATTERN, part.path)
        parts_by_month[match[1] if match else None].append(part)
    return dict(parts_by_month)

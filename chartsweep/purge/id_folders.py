"""Id-range partitioning: each row is stored in the partition for the range of its root key.

Rows that reference their key only through parent tables are co-located with those parents, so a
purge of one document lists and reads a single partition per table. Purges prune partitions
automatically and write the remaining rows back to them. Rows appended later are *unpartitioned*:
every purge scans them too, until ``sort_arrivals`` moves them. The layout assumes that the id of a
parent row is never reused for a row with a different root key.
"""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property, partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType

from chartsweep.operators.joins import Span, join_lookup, union_all
from chartsweep.operators.keys import compute_key_quantiles
from chartsweep.plans.cascade import Cascade
from chartsweep.plans.rules import Child, Rule
from chartsweep.purge.state import require_no_pending_purge
from chartsweep.purge.summary import exact_sum, first_column_as_number
from chartsweep.session import run_concurrently
from chartsweep.sources.clustering import in_ranges
from chartsweep.sources.id_ranges import (
    NO_RANGE,
    RANGE_COL,
    IdRanges,
    parse_range_number,
    stored_range_column,
)
from chartsweep.sources.parts import Part
from chartsweep.sources.schemas import ID_COLUMNS
from chartsweep.sources.scratch import scratch_scope
from chartsweep.sources.store import Edit, Snapshot, TableStore
from chartsweep.sources.tables import Tables

_METADATA_KEY = "id folders"


@dataclass(frozen=True)
class IdPartitionLayout:
    """The id ``ranges`` of a store and the ``cascade`` whose rules were used to partition it."""

    ranges: IdRanges
    cascade: Cascade

    @classmethod
    def of(cls, snapshot: Snapshot) -> IdPartitionLayout | None:
        """Return the layout of a snapshot, or ``None`` if it is not partitioned."""
        metadata = snapshot.notes.get(_METADATA_KEY)
        return metadata and cls(
            IdRanges(tuple(metadata["cuts"])), Cascade.from_json(metadata["cascade"])
        )

    def as_notes(self, base: Snapshot) -> dict[str, Any]:
        """Return the commit metadata for partitioning ``base``. Concurrent runs conflict on it."""
        layout = {"cuts": list(self.ranges.cuts), "cascade": self.cascade.to_json()}
        return {_METADATA_KEY: {**layout, "sorted": base.version}}

    @property
    def tables(self) -> list[str]:
        """The partitioned tables: those of the cascade, plus its archive log."""
        return list(dict.fromkeys(rule.table for rule in self._rules))

    @cached_property
    def _rules(self) -> list[Rule]:
        cascade = self.cascade
        archive = self.cascade.archive
        archive_rules = [Child(archive.table, archive.key)] if archive else []
        return [Child(cascade.root, cascade.key), *cascade.rules, *archive_rules]

    def route(self, table: str) -> Child | None:
        """Return the join path from ``table`` to the root key; ``None`` if a row may have many keys."""
        routes = (
            route
            for rule in self._rules
            if rule.table == table
            for route in rule.confined_to()
        )
        unique_routes = (
            route for route in routes if all(link.unique for link in route.path)
        )
        return next((route for route in unique_routes if route.table == table), None)

    def parts_in(
        self, snapshot: Snapshot, route: Child, range_numbers: set[int]
    ) -> tuple[Part, ...]:
        """Return the parts of a partitioned table that may hold rows for keys in ``range_numbers``."""
        partitions = {*range_numbers, None}
        # The parent of a row that was orphaned at partitioning time may have arrived since.
        if any(_has_unpartitioned_parts(snapshot, link.table) for link in route.path):
            partitions.add(NO_RANGE)
        return tuple(
            part
            for part in snapshot.parts(route.table)
            if parse_range_number(part.path) in partitions
        )

    def stage(
        self, store: TableStore, base: Snapshot, table: str, parts: Sequence[Part]
    ) -> Edit:
        """Stage the rows of ``parts`` in their partitions, in files with disjoint id ranges."""
        if not parts:
            return Edit(table, base.schema(table))
        df = base.scan(table, parts)
        route = self.route(table)
        if route is None:
            numbered_df = df.withColumn(RANGE_COL, lit(NO_RANGE))
            cluster_col = df.columns[0]
        else:
            numbered_df = self._numbered(df, route, base)
            cluster_col = route.path[0].hop(base).near[0] if route.path else route.key
        cluster_col = (
            ID_COLUMNS[table] if ID_COLUMNS.get(table) in df.columns else cluster_col
        )
        return store.stage(
            table, in_ranges(numbered_df, [RANGE_COL, cluster_col]), parts, RANGE_COL
        )

    def _numbered(self, df: DataFrame, route: Child, tables: Tables) -> DataFrame:
        if not route.path:
            return df.select("*", self.ranges.number(col(route.key)))
        hop = route.path[0].hop(tables)
        parents_df = self._numbered(
            hop.table, replace(route, path=route.path[1:]), tables
        )
        # Deduplicate on the join key so a parent that violates uniqueness cannot fan out rows.
        range_lookup_df = parents_df.groupBy(*hop.far).agg(
            F.min(RANGE_COL).alias(RANGE_COL)
        )
        return join_lookup(df, range_lookup_df, *hop.near).fillna(NO_RANGE, [RANGE_COL])


def sort_into_folders(store: TableStore, cascade: Cascade, num_ranges: int) -> Snapshot:
    """Partition the cascade's tables into ``num_ranges`` ranges with equal root key counts.

    Rows with a null key or a missing parent go to partition -1, as do entire tables whose rows can
    belong to several keys, such as memberships and owners. Rerunning recomputes the boundaries.
    """
    with store.writing() as base, scratch_scope(store.spark):
        require_no_pending_purge(base)
        cascade.check_schemas({name: base.schema(name) for name in base})
        keys_df = base[cascade.root].select(cascade.key)
        if num_ranges < 1 or not isinstance(keys_df.schema[0].dataType, IntegralType):
            raise ValueError(
                "Id folders need at least one range, and whole numbers as keys"
            )
        if any(
            RANGE_COL in map(str.lower, base.schema(name).names)
            for name in cascade.tables
        ):
            raise ValueError(f"A table in id folders cannot have a column {RANGE_COL}")
        boundaries = compute_key_quantiles(
            keys_df.dropna(), [Fraction(i, num_ranges) for i in range(1, num_ranges)]
        )
        layout = IdPartitionLayout(
            IdRanges(tuple(bound for bound in boundaries if bound is not None)), cascade
        )
        return _publish_layout(
            store, base, layout, {name: base.parts(name) for name in layout.tables}
        )


def sort_arrivals(store: TableStore) -> Snapshot:
    """Move unpartitioned rows into their partitions and publish, leaving other rows unchanged.

    Orphaned rows in partition -1 move to their parent's partition if the parent has since arrived.
    """
    with store.writing() as base:
        require_no_pending_purge(base)
        layout = IdPartitionLayout.of(base)
        if layout is None:
            raise ValueError("The store has not been sorted into id folders")
        routes = filter(None, map(layout.route, layout.tables))
        pending_parts = {
            route.table: layout.parts_in(base, route, set()) for route in routes
        }
        return _publish_layout(store, base, layout, pending_parts)


class PartitionPruner:
    """Prunes partitions for a set of root keys: the single-column ``keys_df``, or all in ``span``."""

    def __init__(self, keys_df: DataFrame | None, span: Span = None):
        self._keys = keys_df
        self._span = span
        self._lock = Lock()
        self._numbers: dict[IdRanges, set[int]] = {}

    def tables_for(self, rules: Sequence[Rule], snapshot: Snapshot) -> Tables:
        """Return the snapshot's tables, skipping partitions where ``rules`` cannot match the keys."""
        layout = IdPartitionLayout.of(snapshot)
        if layout is None:
            return snapshot
        with self._lock:
            if layout.ranges not in self._numbers:
                self._numbers[layout.ranges] = layout.ranges.numbers_of(
                    self._keys, self._span
                )
        pruned_tables = {}
        for table, pruning_rules in _get_pruning_rules(rules).items():
            route = layout.route(table)
            if route and all(rule and rule.goes_like(route) for rule in pruning_rules):
                parts = layout.parts_in(snapshot, route, self._numbers[layout.ranges])
                pruned_tables[table] = snapshot.scan(table, parts)
        return ChainMap(pruned_tables, snapshot)

    def rows(self, snapshot: Snapshot, table: str, column: str) -> DataFrame:
        """Return a superset of the rows of ``table`` whose ``column`` matches one of the keys."""
        return self.tables_for([Child(table, column)], snapshot)[table]


def compute_partition_totals(
    table_names: Iterable[str], **snapshots: Snapshot
) -> DataFrame:
    """Count rows per ``table_name`` and ``range_no`` in each of the named ``snapshots``.

    ``id_sum`` sums the first column in the last snapshot. Unpartitioned rows have a null range.
    """
    combined_df = union_all(
        snapshot[name].select(
            lit(name).alias("table_name"),
            stored_range_column().try_cast("int").alias(RANGE_COL),
            lit(index).alias("place"),
            first_column_as_number(snapshot[name]).alias("id"),
        )
        for name in table_names
        for index, snapshot in enumerate(snapshots.values())
    )
    counts = (
        expr(f"count_if(place = {index}) AS {name}")
        for index, name in enumerate(snapshots)
    )
    id_sum = exact_sum(f"if(place = {len(snapshots) - 1}, id, NULL)", "id_sum")
    return combined_df.groupBy("table_name", RANGE_COL).agg(*counts, id_sum)


def _publish_layout(
    store: TableStore,
    base: Snapshot,
    layout: IdPartitionLayout,
    parts: Mapping[str, Sequence[Part]],
) -> Snapshot:
    """Partition and publish ``parts``. Parents must be unchanged, or child rows could be misplaced."""
    write_tasks = [
        partial(layout.stage, store, base, name, parts[name]) for name in parts
    ]
    edits = run_concurrently(store.spark, write_tasks)
    return store.publish(
        base, [*edits, *map(base.relying_on, parts)], layout.as_notes(base)
    )


def _has_unpartitioned_parts(snapshot: Snapshot, table: str) -> bool:
    return any(parse_range_number(part.path) is None for part in snapshot.parts(table))


def _get_pruning_rules(rules: Sequence[Rule]) -> dict[str, list[Child | None]]:
    """Map each table to the rules that restrict each read of it; ``None`` means a full scan."""
    rules_by_table = defaultdict(list)
    for rule in rules:
        for table in rule.tables:
            rules_by_table[table] += [
                child for child in rule.confined_to() if child.table == table
            ] or [None]
    return rules_by_table

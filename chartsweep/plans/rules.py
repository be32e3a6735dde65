"""Delete rule types. Rules reference tables and columns by name and hold no data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame

from chartsweep.operators import paths
from chartsweep.operators.joins import Span, filter_to_span
from chartsweep.sources.tables import Tables

# A qualified column name: (table, column).
ColumnName = tuple[str, str]
Comparison = tuple[ColumnName, ColumnName]

_NO_ROOT = "", ""


@dataclass(frozen=True)
class Link:
    """A declarative ``JoinStep``: a join to ``table`` on column names or left-to-right pairs."""

    table: str
    on: paths.JoinColumns
    unique: bool = False

    def __post_init__(self) -> None:
        if not self.on:
            raise ValueError(f"The link to {self.table} names no columns")

    def hop(self, tables: Tables, key: str = "", span: Span = None) -> paths.JoinStep:
        """Resolve this link to a ``JoinStep``, keeping only the rows with ``key`` in ``span``."""
        return paths.JoinStep(
            filter_to_span(tables[self.table], key, span), self.on, self.unique
        )

    def comparisons(self, left_table: str) -> Iterator[Comparison]:
        """Yield the join key pairs between ``left_table`` and the linked table."""
        for left_column, right_column in paths.normalize_join_columns(self.on).items():
            yield (left_table, left_column), (self.table, right_column)


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for rules that select the rows of ``table`` to delete for a purged key.

    ``audit`` rules apply only when the audit option is enabled.
    """

    table: str
    _: KW_ONLY
    audit: bool = False

    @abstractmethod
    def doomed(
        self, tables: Tables, keys: DataFrame, span: Span = None
    ) -> DataFrame | None:
        """Return the key set of the rows to delete, or ``None`` if the rule never deletes any.

        ``span``, the bounds of ``keys``, enables data skipping; it does not change the result.
        """

    @abstractmethod
    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        """Yield every column pair that the rule joins on, given the root's key column."""

    @property
    def tables(self) -> set[str]:
        """The rule's target table and the tables it is evaluated against."""
        return {table for pair in self.comparisons(_NO_ROOT) for table, _ in pair} - {
            _NO_ROOT[0]
        }

    def confined_to(self) -> list[Child]:
        """Return a ``Child`` rule for each table that can be pruned to the purged keys' rows."""
        return []

    @property
    def is_direct(self) -> bool:
        """Whether the rule's key set is just the purged keys, so no join is needed."""
        return False

    @property
    def can_relent(self) -> bool:
        """Whether an insert elsewhere can prevent the rule from deleting a row."""
        return False

    def widest(self) -> Rule:
        """Return the rule without its conditions, matching every row that a key could affect."""
        return self


@dataclass(frozen=True)
class Child(Rule):
    """Deletes rows that reference a purged key, directly or through the parents in ``path``.

    ``key`` is the column that holds the purged key in the last table of the path. A junction
    table whose rows are deleted with either parent needs one such rule per parent.
    """

    key: str
    path: Sequence[Link] = ()

    def doomed(self, tables: Tables, keys: DataFrame, span: Span = None) -> DataFrame:
        path = [link.hop(tables) for link in self.path[:-1]]
        path += [link.hop(tables, self.key, span) for link in self.path[-1:]]
        return paths.keys_via_parent(path, keys.toDF(self.key))

    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        return _iter_path_comparisons(self.table, self.path, self.key, root_key)

    def confined_to(self) -> list[Child]:
        tables = self.table, *(link.table for link in self.path)
        return [
            Child(table, self.key, self.path[depth:])
            for depth, table in enumerate(tables)
        ]

    def goes_like(self, other: Child) -> bool:
        """Return whether both rules start from the same table and use the same join keys."""
        return set(self.comparisons(_NO_ROOT)) == set(other.comparisons(_NO_ROOT))

    @property
    def is_direct(self) -> bool:
        return not self.path


@dataclass(frozen=True)
class Guarded(Rule):
    """Deletes rows whose ``key`` is purged, but only if each of ``guards`` has a matching row."""

    key: str
    guards: Sequence[Link]

    def doomed(self, tables: Tables, keys: DataFrame, span: Span = None) -> DataFrame:
        guards = [guard.hop(tables) for guard in self.guards]
        candidates_df = filter_to_span(tables[self.table], self.key, span)
        return paths.find_guarded_keys(candidates_df, keys.toDF(self.key), guards)

    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        yield (self.table, self.key), root_key
        for guard in self.guards:
            yield from guard.comparisons(self.table)

    def confined_to(self) -> list[Child]:
        has_self_join = any(guard.table == self.table for guard in self.guards)
        return [] if has_self_join else [Child(self.table, self.key)]

    def widest(self) -> Rule:
        return Child(self.table, self.key, audit=self.audit)


@dataclass(frozen=True)
class Pair(Rule):
    """Deletes junction rows whose two ``parents`` hold the same purged key in column ``key``."""

    key: str
    parents: Sequence[Link]

    def __post_init__(self) -> None:
        if len(self.parents) != 2:
            raise ValueError(f"The pair rule of {self.table} needs exactly two parents")

    def doomed(self, tables: Tables, keys: DataFrame, span: Span = None) -> DataFrame:
        left, right = (parent.hop(tables, self.key, span) for parent in self.parents)
        return paths.keys_via_pair(tables[self.table], left, right, keys.toDF(self.key))

    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        for parent in self.parents:
            yield from _iter_path_comparisons(self.table, [parent], self.key, root_key)

    def confined_to(self) -> list[Child]:
        parent_rules = (Child(parent.table, self.key) for parent in self.parents)
        return [Child(self.table, self.key, self.parents[:1]), *parent_rules]


@dataclass(frozen=True)
class Owner(Rule):
    """Applies the delete ``policy`` to rows shared by many keys and joined through ``path``."""

    key: str
    path: Sequence[Link]
    policy: str = "keep"

    def __post_init__(self) -> None:
        if self.policy not in paths.OWNER_POLICIES:
            raise ValueError(
                f"The owner rule of {self.table} has no policy {self.policy!r}"
            )

    def doomed(
        self, tables: Tables, keys: DataFrame, span: Span = None
    ) -> DataFrame | None:
        if self.policy == "keep":
            return None
        path = [link.hop(tables) for link in self.path]
        return paths.find_owner_keys(path, keys.toDF(self.key), self.policy)

    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        return _iter_path_comparisons(self.table, self.path, self.key, root_key)

    @property
    def can_relent(self) -> bool:
        return self.policy == "orphaned"

    def widest(self) -> Rule:
        return replace(self, policy="any") if self.can_relent else self


@dataclass(frozen=True)
class Membership(Rule):
    """Deletes all rows of each ``member_id`` that references a purged key in any ``via`` column.

    Memberships are read from ``source``, which defaults to the table itself. If that table also
    holds history rows, ``ended`` names the column that is null only on current rows.
    """

    member_id: str
    via: Sequence[str]
    source: str | None = None
    ended: str | None = None

    def __post_init__(self) -> None:
        if not self.via:
            raise ValueError(
                f"The membership rule of {self.table} names no key columns"
            )

    def doomed(self, tables: Tables, keys: DataFrame, span: Span = None) -> DataFrame:
        members_df = tables[self.source or self.table]
        if self.ended:
            members_df = members_df.filter(members_df[self.ended].isNull())
        return paths.expand_group_keys(members_df, keys, self.member_id, self.via, span)

    def comparisons(self, root_key: ColumnName) -> Iterator[Comparison]:
        source = self.source or self.table
        yield (self.table, self.member_id), (source, self.member_id)
        for column in self.via:
            yield (source, column), root_key
        if self.ended:
            yield (source, self.ended), (source, self.ended)


def _iter_path_comparisons(
    table: str, path: Sequence[Link], key: str, root_key: ColumnName
) -> Iterator[Comparison]:
    for link in path:
        yield from link.comparisons(table)
        table = link.table
    yield (table, key), root_key

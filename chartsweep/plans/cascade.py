"""Cascade definition: a root table and the delete rules for its dependent tables.

Every rule is evaluated against the tables as they were before the purge. As a result, rule order
does not matter, multiple rules on one table delete the union of their matches, and all tables can
be processed concurrently.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, StructType

from chartsweep.operators.joins import Span, drop_matching_any, keep_matching_any
from chartsweep.plans.rules import (
    Child,
    ColumnName,
    Guarded,
    Link,
    Membership,
    Owner,
    Pair,
    Rule,
)
from chartsweep.sources.tables import Tables

_RULE_KINDS = {
    kind.__name__.lower(): kind for kind in (Child, Guarded, Pair, Owner, Membership)
}
_LINK_FIELDS = ("path", "guards", "parents")


class InvalidCascade(ValueError):
    """Raised when the rules cannot be parsed or do not match the table schemas."""


@dataclass(frozen=True)
class ArchiveLog:
    """The table whose ``stamp`` column records when keys were purged in archive mode."""

    table: str
    key: str
    stamp: str


@dataclass(frozen=True)
class Cascade:
    """A root table and its delete rules.

    ``key`` is unique in ``root``; ``status`` is the root column that flags a purge in progress.
    """

    root: str
    key: str
    rules: tuple[Rule, ...] = ()
    status: str | None = None
    archive: ArchiveLog | None = None

    @classmethod
    def from_json(cls, text: str) -> Cascade:
        """Parse a cascade in the ``to_json`` format; fields with defaults may be omitted."""
        try:
            config = dict(json.loads(text))
            rules = tuple(map(_read_rule, config.pop("rules", ())))
            archive = config.pop("archive", None)
            return cls(**config, rules=rules, archive=archive and ArchiveLog(**archive))
        except (KeyError, TypeError, ValueError) as error:
            raise InvalidCascade(f"Cannot read the rules: {error!r}") from error

    def to_json(self) -> str:
        """Serialize the cascade to JSON, tagging each rule with its ``kind``."""
        rules = [
            {"kind": type(rule).__name__.lower(), **asdict(rule)} for rule in self.rules
        ]
        return json.dumps({**asdict(self), "rules": rules}, indent=2)

    @property
    def tables(self) -> list[str]:
        """The tables that have a rule, with the root last."""
        dependents = (rule.table for rule in self.rules if rule.table != self.root)
        return [*dict.fromkeys(dependents), self.root]

    def restricted_to(self, table_names: Collection[str]) -> Cascade:
        """Return a copy of the cascade for a database that contains only ``table_names``."""
        rules = tuple(rule for rule in self.rules if rule.table in table_names)
        archive = (
            self.archive if self.archive and self.archive.table in table_names else None
        )
        return replace(self, rules=rules, archive=archive)

    def rules_of(self, table: str) -> list[Rule]:
        """Return the distinct delete rules for ``table``, including the root's implicit rule."""
        rules = [rule for rule in self._all_rules if rule.table == table]
        return [rule for index, rule in enumerate(rules) if rule not in rules[:index]]

    def sources_of(self, table: str) -> set[str]:
        """Return the other tables that the rules for ``table`` are evaluated against."""
        comparisons = (
            pair
            for rule in self.rules_of(table)
            for pair in rule.comparisons(self._key)
        )
        return {name for pair in comparisons for name, _ in pair} - {table}

    @property
    def evidence(self) -> set[str]:
        """The tables whose rows determine which other rows are deleted.

        This includes membership tables, whose current rows determine the history rows to delete.
        """
        membership_tables = {
            rule.source or rule.table
            for rule in self.rules
            if isinstance(rule, Membership)
        }
        return membership_tables.union(*map(self.sources_of, self.tables))

    @property
    def relenting_tables(self) -> set[str]:
        """The tables in which an insert elsewhere can prevent a row from being deleted."""
        return {rule.table for rule in self.rules if rule.can_relent}

    def widest(self) -> Cascade:
        """Return a relaxed cascade that matches every row whose deletion could depend on a key."""
        return replace(self, rules=tuple(rule.widest() for rule in self.rules))

    def check(self, tables: Tables) -> None:
        """Reject unknown tables or columns, key type mismatches and paths not reaching the root."""
        referenced_tables = set().union(*(rule.tables for rule in self._all_rules))
        referenced_tables |= {self.archive.table} if self.archive else set()
        self.check_schemas(
            {name: tables[name].schema for name in referenced_tables if name in tables}
        )

    def check_schemas(self, schemas: Mapping[str, StructType]) -> None:
        """Validate like ``check``, but against known schemas, so no table has to be listed."""
        comparisons = [
            pair for rule in self._all_rules for pair in rule.comparisons(self._key)
        ]
        updated_columns = [(self.root, self.status)] if self.status else []
        if self.archive:
            comparisons.append(((self.archive.table, self.archive.key), self._key))
            updated_columns.append((self.archive.table, self.archive.stamp))
        comparisons += [(column, column) for column in updated_columns]
        errors = dict.fromkeys(
            filter(None, (self._fault(schemas, *pair) for pair in comparisons))
        )
        if errors:
            raise InvalidCascade("; ".join(errors))

    def doomed(
        self,
        table: str,
        tables: Tables,
        keys: DataFrame,
        audit_keys: DataFrame | None = None,
        *,
        span: Span = None,
        pin: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[DataFrame]:
        """Return the key sets of the rows to delete from ``table``; audit rules use ``audit_keys``.

        Key sets that require joins are passed to ``pin``, if given, so they are computed only once.
        """
        key_sets = []
        for rule in self.rules_of(table):
            purge_keys = audit_keys if rule.audit else keys
            delete_keys = (
                None if purge_keys is None else rule.doomed(tables, purge_keys, span)
            )
            if delete_keys is not None:
                key_sets.append(
                    pin(delete_keys) if pin and not rule.is_direct else delete_keys
                )
        return key_sets

    def survivors(
        self, tables: Tables, keys: DataFrame, audit_keys: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return each table's remaining rows after purging the root ``keys``. Evaluated lazily."""
        return {
            name: drop_matching_any(
                tables[name], self.doomed(name, tables, keys, audit_keys)
            )
            for name in self.tables
        }

    def removed(
        self, tables: Tables, keys: DataFrame, audit_keys: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return each table's deleted rows, the exact complement of ``survivors``."""
        return {
            name: keep_matching_any(
                tables[name], self.doomed(name, tables, keys, audit_keys)
            )
            for name in self.tables
        }

    @property
    def _key(self) -> ColumnName:
        return self.root, self.key

    @property
    def _all_rules(self) -> list[Rule]:
        return [*self.rules, Child(self.root, self.key)]

    def _fault(
        self, schemas: Mapping[str, StructType], left: ColumnName, right: ColumnName
    ) -> str | None:
        types = {}
        for table, column in (right, left):
            if table not in schemas:
                return f"unknown table {table}"
            fields = {field.name.lower(): field.dataType for field in schemas[table]}
            if column.lower() not in fields:
                root_hint = (
                    ", so the rule misses the root" if self._key in types else ""
                )
                return f"unknown column {table}.{column}{root_hint}"
            types[table, column] = fields[column.lower()]
        if _comparable(types[left], types[right]):
            return None
        return " but ".join(
            f"{'.'.join(column_ref)} is {types[column_ref].simpleString()}"
            for column_ref in types
        )


def _comparable(left: DataType, right: DataType) -> bool:
    """Return whether two join key types can be compared safely.

    Integral types of any width compare exactly; other casts can make distinct keys equal.
    """
    return left == right or (
        isinstance(left, IntegralType) and isinstance(right, IntegralType)
    )


def _read_rule(declared: dict[str, Any]) -> Rule:
    fields = {
        name: tuple(Link(**link) for link in value) if name in _LINK_FIELDS else value
        for name, value in declared.items()
        if name != "kind"
    }
    return _RULE_KINDS[declared["kind"]](**fields)

"""Traverse table relationships from the purged keys to their dependent rows.

Every dependency type reduces to a key set over some columns of the dependent table. Computing
that set reads only id columns, so the wide rows go through a single join. The ids of guard tables
and of a pair's parents are never counted, so they are shuffled rather than broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col

from chartsweep.operators.joins import (
    Span,
    flag_matching,
    keep_matching,
    distinct_keys,
    join_lookup,
    shuffled,
    union_all,
    filter_to_span,
)
from chartsweep.operators.packed_keys import is_packed

OWNER_POLICIES = ("keep", "any", "orphaned")

JoinColumns = str | Sequence[str] | Mapping[str, str]


def normalize_join_columns(on: JoinColumns) -> dict[str, str]:
    """Convert ``on`` to a source-to-target column mapping; plain names map to themselves."""
    if isinstance(on, Mapping):
        return dict(on)
    return {column: column for column in ([on] if isinstance(on, str) else on)}


@dataclass(frozen=True)
class JoinStep:
    """A join from a source table to the target ``table``, one step closer to the purged keys.

    Set ``unique`` if the join columns are a unique key of ``table``, which avoids a shuffle.
    """

    table: DataFrame
    on: JoinColumns
    unique: bool = False

    @property
    def near(self) -> list[str]:
        """The join columns of the source table."""
        return list(normalize_join_columns(self.on))

    @property
    def far(self) -> list[Column]:
        """The join columns of ``table``, aliased to their names in the source table."""
        return [
            col(target_col).alias(source_col)
            for source_col, target_col in normalize_join_columns(self.on).items()
        ]

    def keys_of(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return the key set by which the source table references ``df``, a subset of ``table``."""
        return (
            df.select(*self.far, *extra_cols)
            if self.unique
            else distinct_keys(df, *self.far, *extra_cols)
        )


def keys_via_parent(path: Sequence[JoinStep], keys: DataFrame) -> DataFrame:
    """Return the parent ids that join along ``path`` to ``keys``, a key set of its last table."""
    for step in reversed(path):
        keys = step.keys_of(keep_matching(step.table, keys))
    return keys


def find_purged_parents(step: JoinStep, keys: DataFrame) -> DataFrame:
    """Return the ids of the parents that match ``keys``, with the matched key as ``_root``."""
    (key,) = keys.columns
    return step.keys_of(keep_matching(step.table, keys), col(key).alias("_root"))


def keys_via_pair(
    link_table: DataFrame, left: JoinStep, right: JoinStep, keys: DataFrame
) -> DataFrame:
    """Return the id pairs in ``link_table`` whose two parents belong to the same purged key.

    Starts from the link table, because joining the parents to each other is quadratic per key.
    """
    columns = list(dict.fromkeys([*left.near, *right.near]))
    left_parents, right_parents = (
        shuffled(find_purged_parents(step, keys)) for step in (left, right)
    )
    links_with_root = join_lookup(
        link_table.select(*columns), left_parents, *left.near, how="inner"
    )
    return distinct_keys(keep_matching(links_with_root, right_parents), *columns)


def find_guarded_keys(
    table: DataFrame, keys: DataFrame, guards: Sequence[JoinStep]
) -> DataFrame:
    """Return the key and guard column values that have a match in every guard table."""
    columns = list(
        dict.fromkeys([*keys.columns, *(c for guard in guards for c in guard.near)])
    )
    guard_keys = [guard.keys_of(guard.table) for guard in guards]
    key_sets = [keys, *map(shuffled, guard_keys)]
    if columns == keys.columns:
        if guard_keys and is_packed(keys):
            key_sets[:2] = guard_keys[0], keys
        return reduce(partial(keep_matching, even=True), key_sets)
    return distinct_keys(reduce(keep_matching, key_sets, table), *columns)


def find_owner_keys(
    path: Sequence[JoinStep], keys: DataFrame, policy: str
) -> DataFrame | None:
    """Return the keys of the shared owners to delete, or ``None`` if ``policy`` never deletes any.

    ``keep`` retains all owners, ``any`` deletes those with a purged member, and ``orphaned``
    deletes those whose members are all purged. On a multi-step path, each owner is a member of the
    next.
    """
    if policy not in OWNER_POLICIES:
        raise ValueError(
            f"Unknown owner policy {policy!r}; use one of {OWNER_POLICIES}"
        )
    if policy == "keep":
        return None
    if policy == "any":
        return keys_via_parent(path, keys)
    for step in reversed(path):
        members = flag_matching(step.table, keys, "_goes")
        owners = members.groupBy(*step.far).agg(bool_and("_goes").alias("_all_go"))
        keys = owners.filter("_all_go").select(*step.near)
    return keys


def expand_group_keys(
    members: DataFrame,
    keys: DataFrame,
    member_id_col: str,
    via_cols: Sequence[str],
    span: Span = None,
) -> DataFrame:
    """Return the membership ids that reference a purged key in any of ``via_cols``.

    The expansion is a single hop and is not transitive.
    """
    references = union_all(
        members.select(member_id_col, col(column).alias("_root")) for column in via_cols
    )
    return distinct_keys(
        keep_matching(filter_to_span(references, "_root", span), keys.toDF("_root")),
        member_id_col,
    )

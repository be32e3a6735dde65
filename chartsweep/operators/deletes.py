"""Delete operators, one per dependency type. Each returns the retained rows.

Retained rows keep all their columns and are not deduplicated. A null or dangling foreign key
matches nothing, so its row is retained. For operators that take a join path, the column in
``keys`` must be named after the column that holds the purged key in the path's last table.

These functions only build a query plan. The purge job materializes each key set from ``paths``
before the final join, so Spark knows its size and shuffles the wide rows only when necessary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from chartsweep.operators.joins import drop_matching, join_lookup
from chartsweep.operators.paths import (
    JoinStep,
    JoinColumns,
    find_guarded_keys,
    keys_via_pair,
    keys_via_parent,
    find_owner_keys,
    find_purged_parents,
)


def delete_by_key(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Remove rows whose ``on`` column matches one of ``keys``."""
    return drop_matching(table, keys.toDF(on))


def delete_via_parent(
    table: DataFrame, path: Sequence[JoinStep], keys: DataFrame
) -> DataFrame:
    """Remove rows whose parent joins to a purged key along ``path``."""
    return drop_matching(table, keys_via_parent(path, keys))


def delete_via_composite(
    table: DataFrame, parent: DataFrame, on: JoinColumns, keys: DataFrame
) -> DataFrame:
    """Remove rows that match a purged ``parent`` row on the composite key ``on``."""
    return delete_via_parent(table, [JoinStep(parent, on)], keys)


def delete_via_any(
    link_table: DataFrame, paths: Sequence[Sequence[JoinStep]], keys: DataFrame
) -> DataFrame:
    """Remove link rows that join to a purged key along at least one of ``paths``.

    Each path uses its own equi-join; a single join on an OR condition would be a nested loop join.
    """
    return reduce(
        drop_matching, (keys_via_parent(path, keys) for path in paths), link_table
    )


def delete_via_pair(
    link_table: DataFrame, left: JoinStep, right: JoinStep, keys: DataFrame
) -> DataFrame:
    """Remove link rows whose two parents belong to the same purged key.

    Joining to a unique parent adds its key without fan-out, so the link table is read only once.
    """
    first, second = (left, right) if left.unique else (right, left)
    if not first.unique:
        return drop_matching(link_table, keys_via_pair(link_table, left, right, keys))
    links_with_root = join_lookup(
        link_table, find_purged_parents(first, keys), *first.near
    )
    return drop_matching(links_with_root, find_purged_parents(second, keys)).drop(
        "_root"
    )


def delete_guarded(
    table: DataFrame, keys: DataFrame, on: str, guards: Sequence[JoinStep]
) -> DataFrame:
    """Remove a purged key's rows that have a match in every guard table.

    The matching guard row does not have to belong to the purged key.
    """
    return drop_matching(table, find_guarded_keys(table, keys.toDF(on), guards))


def delete_owner(
    owner_table: DataFrame,
    path: Sequence[JoinStep],
    keys: DataFrame,
    policy: str = "keep",
) -> DataFrame:
    """Remove owners shared by multiple keys according to ``policy``; see ``find_owner_keys``."""
    keys_to_delete = find_owner_keys(path, keys, policy)
    return (
        owner_table
        if keys_to_delete is None
        else drop_matching(owner_table, keys_to_delete, even=True)
    )


def delete_group_members(table: DataFrame, member_ids: DataFrame, on: str) -> DataFrame:
    """Remove the current and history rows of the memberships from ``expand_group_keys``."""
    return delete_by_key(table, member_ids, on)

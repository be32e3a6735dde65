"""Build and traverse many Merkle trees at once, level by level, using window functions.

A *level* has one row per node: its ``tree``, its zero-based ``position``, the ``width`` of its tree
at that level and its ``digest``. Consecutive nodes with the same parent form a *sibling group*.
Siblings are read with lag and lead at fixed offsets, masked by the node's index in the group and
the group size, and the first node of each group computes the parent hash. Each window partition
holds only a few complete groups, so even a tree with a third of all leaves is distributed across
all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    sha2,
    when,
)

from chartsweep.operators.joins import keep_matching, distinct_keys, union_all
from chartsweep.sources.scratch import pin

_NODE = ("tree", "position", "width", "digest")
_RUNS_PER_WINDOW = 16


@dataclass(frozen=True)
class MerkleTrees:
    """Materialised ``levels`` of Merkle trees, leaves first, with ``fanout`` children per parent."""

    levels: Sequence[DataFrame]
    fanout: int

    @classmethod
    def over(cls, leaves: DataFrame, widest: int, fanout: int) -> MerkleTrees:
        """Build the trees bottom-up from ``leaves``; ``widest`` is the largest tree's leaf count.

        A trailing single-node group is hashed like any other, but a node that is alone on its
        level of a tree is the root.
        """
        windows = _LevelWindows(fanout)
        levels = [pin(leaves)]
        while widest > 1:
            levels.append(pin(windows.parents(levels[-1].filter("width > 1"))))
            widest = (widest - 1) // fanout + 1
        return cls(levels, fanout)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` and ``height`` of each ``tree``."""
        return union_all(
            level.filter("width = 1").select(
                "tree", "digest", lit(height).alias("height")
            )
            for height, level in enumerate(self.levels)
        )

    def with_paths(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` to ``leaves``, the leaf level with any extra columns.

        ``root_proofs`` holds both columns for the root of each ``tree`` at its ``height``. Leaves
        inherit them, and each level prepends one step to the proof: the concatenated ``left`` and
        ``right`` sibling digests. Only the proofs of internal nodes are shuffled.
        """
        windows, parents = _LevelWindows(self.fanout), []
        internal_levels = (level.select(*_NODE) for level in self.levels[1:])
        for height, level in reversed(list(enumerate([leaves, *internal_levels]))):
            level_roots = root_proofs.filter(col("height") == height).withColumn(
                "position", lit(0)
            )
            parents = [windows.descend(union_all([level_roots, *parents]), level)]
        return parents[0]

    def around(self, leaves: DataFrame) -> MerkleTrees:
        """Prune the trees to what the proofs of ``leaves`` need: one group per leaf and level."""

        def prune_level(height: int, level: DataFrame) -> DataFrame:
            group_id = expr(f"position div {self.fanout ** (height + 1)} AS run")
            nodes = level.withColumn("run", expr(f"position div {self.fanout}"))
            return pin(
                keep_matching(
                    nodes, distinct_keys(leaves, "tree", group_id), even=True
                ).drop("run")
            )

        return MerkleTrees(
            [prune_level(*args) for args in enumerate(self.levels)], self.fanout
        )

    def unshared_leaves(self, other: MerkleTrees) -> DataFrame:
        """Return the symmetric difference of the leaves, compared by position and digest.

        ``side`` is 1 for leaves only in these trees and -1 for leaves only in ``other``. Both
        sides are traversed top-down, skipping identical subtrees. They must have the same fanout,
        and no two trees on the same side may share a leaf.
        """
        levels_by_side = {1: self.levels, -1: other.levels}
        diff = None
        parent = expr(f"position div {self.fanout}")
        match_count = count("*").over(Window.partitionBy("position", "digest"))
        for height in reversed(range(max(map(len, levels_by_side.values())))):
            active_sides = (
                side for side, levels in levels_by_side.items() if height < len(levels)
            )
            nodes = union_all(
                levels_by_side[n][height].withColumn("side", lit(n))
                for n in active_sides
            )
            if diff is not None:
                parents = diff.selectExpr("side", "tree", "position AS parent")
                children = keep_matching(nodes.withColumn("parent", parent), parents)
                nodes = nodes.filter("width = 1").unionByName(children.drop("parent"))
            diff = pin(
                nodes.withColumn("twins", match_count).filter("twins = 1").drop("twins")
            )
        return diff


def empty_proof() -> Column:
    """Return the empty proof of a root node."""
    return array().cast("array<struct<left: string, right: string>>")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from ``leaf`` and its ``proof``; null if ``leaf`` is null."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_with_siblings)


class _LevelWindows:
    """Window expressions over the sibling groups of one tree level."""

    def __init__(self, fanout: int):
        self._fanout = fanout
        block = expr(f"position div {fanout * _RUNS_PER_WINDOW}")
        # A parent unioned with its children has a null digest, so it sorts just before the first.
        self._window = window = Window.partitionBy("tree", block).orderBy(
            "position", "digest"
        )
        self._slot = slot = col("position") % fanout
        group_size = least(lit(fanout), col("width") - col("position") + slot)
        offsets = range(1, fanout)
        left = (when(slot >= n, lag("digest", n).over(window)) for n in offsets[::-1])
        right = (
            when(slot + n < group_size, lead("digest", n).over(window)) for n in offsets
        )
        self._siblings = {"left": concat_ws("", *left), "right": concat_ws("", *right)}

    def parents(self, level: DataFrame) -> DataFrame:
        return (
            level.withColumns(self._siblings)
            .filter(self._slot == 0)
            .selectExpr(
                "tree",
                f"position div {self._fanout} AS position",
                f"(width - 1) div {self._fanout} + 1 AS width",
                "sha2(digest || right, 256) AS digest",
            )
        )

    def descend(self, parents: DataFrame, level: DataFrame) -> DataFrame:
        """Forward-fill each parent's proof to its children within the window, avoiding a join."""
        parent_rows = parents.selectExpr(
            "tree",
            f"position * {self._fanout} AS position",
            "struct(subroot, proof) AS above",
        )
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        parent_path = last("above", ignorenulls=True).over(running_window)
        proof = "if(width = 1, above.proof, array(struct(left, right)) || above.proof) AS proof"
        return (
            union_all([level, parent_rows])
            .withColumns({**self._siblings, "above": parent_path})
            .filter("digest IS NOT NULL")
            .select(*level.columns, "above.subroot", expr(proof))
        )

"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node splits its points by their distance to one of them, the vantage point. By the triangle
inequality, the distances of two points to the vantage point differ by at most the distance between
them. The inner branch therefore also includes the points just beyond the split threshold, so the
two branches never need to be compared.

Over all 64 bits, that overlap would replicate a quarter of the points at each level. However, a
pair within radius r is within r // 2 on at least one half of the bits, so we build one tree per
half, each with that smaller overlap. A node that splits poorly on its half falls back to all bits.

The upper tree levels partition the points into overlapping shards, and the lower levels are built
inside each shard's task. Sampling affects only the shape of the trees, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from chartsweep.llm.forest import UnionFind
from chartsweep.llm.tasks import apply_per_group
from chartsweep.operators.joins import drop_matching, join_lookup, union_all
from chartsweep.sources.scratch import pin, pin_and_measure

MAX_SHARD_SIZE = 1 << 20

_HALF_MASKS = (np.uint64(2**32 - 1), np.uint64(2**64 - 2**32))
_FULL_MASK = np.uint64(2**64 - 1)

# Leaf size for brute-force comparison, and sample size for building a shard's subtree.
_LEAF_SIZE = 256
_TREE_SAMPLE_SIZE = 4096

# Node ids use binary heap numbering with the root at 1. Children of larger ids would overflow.
_MAX_PARENT_NODE_ID = 2**62 - 1


def find_close_pairs(
    fingerprints: DataFrame, radius: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of fingerprints that differ in at most ``radius`` bits.

    ``fingerprints`` must be a single column of distinct longs. No task holds more than about
    twice ``max_shard_size`` points.
    """
    pairs = _search_shards(fingerprints, radius, max_shard_size, spanning=False)
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return edges that form the same connected components as ``find_close_pairs``.

    Each shard emits at most one edge per point.
    """
    return _search_shards(fingerprints, radius, max_shard_size, spanning=True)


@dataclass(frozen=True)
class _VantagePointTree:
    """Vantage-point tree covering the pairs that are close on one ``half`` of the bits."""

    half: int
    radius: int

    def shards(
        self, points: np.ndarray, sample: np.ndarray, node_id: int, max_samples: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(node_id, points)`` per shard, splitting nodes whose sample exceeds ``max_samples``."""
        branches = (
            len(sample) > max_samples
            and node_id <= _MAX_PARENT_NODE_ID
            and self._branch(sample, points)
        )
        if not branches:
            yield node_id, points
            return
        for side, (child_sample, child_points) in enumerate(branches):
            yield from self.shards(
                child_points, child_sample, 2 * node_id + side, max_samples
            )

    def pairs(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield close pairs as two parallel arrays. Pairs in an overlap region are duplicated."""
        if branches := len(points) > _LEAF_SIZE and self._branch(points):
            for (child_points,) in branches:
                yield from self.pairs(child_points)
            return
        chunk_size = max(1, _LEAF_SIZE**2 // len(points))
        for start in range(0, len(points), chunk_size):
            remaining = points[start:]
            is_close = (
                np.bitwise_count(remaining[:chunk_size, None] ^ remaining)
                <= self.radius
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(remaining))
            yield remaining[left[left < right]], remaining[right[left < right]]

    def _branch(
        self, sample: np.ndarray, *arrays: np.ndarray
    ) -> list[list[np.ndarray]] | None:
        """Split ``sample`` and each of ``arrays`` into an inner and an outer branch.

        Return None if no candidate split saves enough comparisons on ``sample``.
        """
        metrics = (_HALF_MASKS[self.half], self.radius // 2), (_FULL_MASK, self.radius)
        best_split = None
        best_cost = 0.95 * len(sample) ** 2
        for mask, overlap in metrics:
            for vantage in sample[len(sample) // 8 :: max(1, len(sample) // 4)]:
                if best_cost < 0.7 * len(sample) ** 2:
                    break
                distances = np.bitwise_count((sample ^ vantage) & mask)
                cum_counts = np.bincount(distances, minlength=65 + overlap).cumsum()
                costs = cum_counts[overlap:] ** 2 + (len(sample) - cum_counts[:65]) ** 2
                if costs.min() < best_cost:
                    best_split = (vantage, mask, overlap, int(costs.argmin()))
                    best_cost = costs.min()
        if best_split is None:
            return None
        vantage, mask, overlap, threshold = best_split
        with_distances = [
            (arr, np.bitwise_count((arr ^ vantage) & mask)) for arr in (sample, *arrays)
        ]
        return [
            [
                arr[distances <= threshold + overlap]
                for arr, distances in with_distances
            ],
            [arr[distances > threshold] for arr, distances in with_distances],
        ]


def _search_shards(
    points: DataFrame, radius: int, max_shard_size: int, spanning: bool
) -> DataFrame:
    if not 0 <= radius <= 64:
        raise ValueError(f"The radius must be from 0 to 64 bits, not {radius}")
    shards = _partition_into_shards(points.toDF("point"), radius, max_shard_size)
    search_fn = partial(_search, radius=radius, spanning=spanning)
    return apply_per_group(
        shards, ["half", "node", "block"], search_fn, "a long, b long"
    )


def _partition_into_shards(
    points: DataFrame, radius: int, max_shard_size: int
) -> DataFrame:
    """Split oversized shards, several tree levels per pass, until they fit or stop shrinking."""
    largest_size = points.count()
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = max(
        1, min(max_shard_size // 2, max(_LEAF_SIZE, largest_size // num_partitions))
    )
    pending = points.selectExpr(
        "explode(array(0, 1)) AS half",
        "1L AS node",
        "point",
        f"{largest_size}L AS size",
    )
    finished = []
    while True:
        routed = pin(_route_to_subtrees(pending, radius, target))
        sizes = routed.groupBy("half", "node").agg(count("*").alias("size"))
        oversized, metrics = pin_and_measure(
            sizes.filter(sizes.size > max_shard_size), size=F.max("size")
        )
        small_shards = drop_matching(routed, oversized.drop("size"))
        finished.append(
            small_shards.withColumn("block", lit([0, 0]).cast("array<long>"))
        )
        pending = join_lookup(routed, oversized, "half", "node", how="inner")
        if metrics["size"] is None or metrics["size"] >= largest_size:
            return union_all(
                [*finished, _split_into_block_pairs(pending, max_shard_size)]
            )
        largest_size = metrics["size"]


def _route_to_subtrees(shards: DataFrame, radius: int, target: int) -> DataFrame:
    """Assign each shard's points to the nodes of a new subtree.

    The sample is replicated to every slice of a shard so that all slices build the same subtree.
    """
    num_slices = f"ceil(size / {max(target, 4 * _TREE_SAMPLE_SIZE)})"
    points = shards.selectExpr(
        "*", f"pmod(xxhash64(point), {num_slices}) AS slice", "false AS guides"
    )
    sample = shards.filter(
        f"pmod(xxhash64(node, point), size) < {_TREE_SAMPLE_SIZE}"
    ).selectExpr(
        "*", f"explode(sequence(0, {num_slices} - 1)) AS slice", "true AS guides"
    )
    descend_fn = partial(_descend_tree, radius=radius, target=target)
    combined = points.unionByName(sample)
    output_schema = "half int, node long, point long"
    return apply_per_group(
        combined, ["half", "node", "slice"], descend_fn, output_schema
    )


def _split_into_block_pairs(shards: DataFrame, max_shard_size: int) -> DataFrame:
    """Hash-partition shards that no vantage point can split, with one group per pair of blocks."""
    num_blocks = f"ceil(size / {max_shard_size})"
    block_pair = (
        f"sort_array(array(other, pmod(xxhash64(point), {num_blocks}))) AS block"
    )
    return shards.selectExpr(
        "*", f"explode(sequence(0, {num_blocks} - 1)) AS other"
    ).selectExpr("half", "node", "point", block_pair)


def _descend_tree(rows: pa.Table, radius: int, target: int) -> pa.Table:
    half, node_id, size = (rows[name][0].as_py() for name in ("half", "node", "size"))
    points = rows["point"].to_numpy().view(np.uint64)
    is_sample = rows["guides"].to_numpy()
    sample = np.sort(points[is_sample])
    max_samples = max(32, len(sample) * target / size)
    node_ids, shards = zip(
        *_VantagePointTree(half, radius).shards(
            points[~is_sample], sample, node_id, max_samples
        )
    )
    routed = np.concatenate(shards).view(np.int64)
    halves = np.full(len(routed), half, np.int32)
    node_ids = np.repeat(node_ids, list(map(len, shards)))
    return pa.table({"half": halves, "node": node_ids, "point": routed})


def _search(rows: pa.Table, radius: int, spanning: bool) -> pa.Table:
    points = np.sort(rows["point"].to_numpy().view(np.uint64))
    pairs = _VantagePointTree(rows["half"][0].as_py(), radius).pairs(points)
    if spanning:
        union_find = UnionFind(len(points))
        for left, right in pairs:
            union_find.link(points.searchsorted(left), points.searchsorted(right))
        roots = points[union_find.roots()]
        pairs = [(points[roots != points], roots[roots != points])]
    left, right = (
        np.concatenate(endpoints).view(np.int64) for endpoints in zip(*pairs)
    )
    return pa.table({"a": left, "b": right})

"""Random-hyperplane LSH signatures, and pairwise comparison within one tile of a sorted pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartsweep.llm.forest import UnionFind
from chartsweep.llm.pass_plans import SIGNATURE_BITS, LshPlan
from chartsweep.llm.tasks import (
    lengths_to_offsets,
    get_run_offsets,
    make_struct_array,
    get_utf8_buffers,
)

NO_BALL = -1

# Columns that identify an LSH bucket, which is a contiguous run of rows in a sorted pass.
LSH_BUCKET_KEY = ("pass", "group", "prefix")

# The group and pivot vector of each ball (the cluster of vectors within a fixed angle of a pivot).
Pivots = Sequence[tuple[str, list[float]]]

# Batches of pairs, as arrays of left and right row indices.
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]

# Number of vectors projected, or compared with their candidates, per matrix multiplication.
_STRIP_SIZE = 256


@dataclass(frozen=True)
class LshPasses(LshPlan):
    """An LSH plan with seeded hyperplanes, to find pairs with cosine similarity >= ``threshold``."""

    threshold: float
    seed: int

    def project(
        self, vectors: pa.Array, centres: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each vector with random hyperplanes into one signature per pass and a sketch.

        The hyperplanes pass through each vector's centre, or the origin if that is null. Both
        operands are rounded to integers, so the products are exact and the signs are identical on
        every machine.
        """
        signatures = np.zeros((len(vectors), self.count), np.int64)
        sketches = np.zeros((len(vectors), self.sketch_bits // 8), np.uint8)
        dims = vectors.value_lengths().to_numpy()
        byte_weights = 1 << np.arange(0, SIGNATURE_BITS, 8)[::-1]
        for dim in np.unique(dims).tolist():
            planes = _generate_hyperplanes(
                self.seed, dim, self.sketch_bits + self.count * SIGNATURE_BITS
            )
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.split(
                dim_rows, range(_STRIP_SIZE, len(dim_rows), _STRIP_SIZE)
            ):
                centred = to_unit_vectors(vectors.take(rows))
                shifts = centres.take(rows)
                centred[np.flatnonzero(shifts.is_valid())] -= np.reshape(
                    shifts.flatten(), (-1, dim)
                )
                sign_bits = np.packbits(np.rint(centred * 2**24) @ planes > 0, axis=1)
                sketches[rows], signature_bytes = np.hsplit(
                    sign_bits, [self.sketch_bits // 8]
                )
                signatures[rows] = (
                    signature_bytes.reshape(len(rows), self.count, -1) @ byte_weights
                )
        return signatures, sketches

    def place(
        self, groups: pa.Array, vectors: pa.Array, centres: pa.Array, pivots: Pivots
    ) -> pa.StructArray:
        """Compute each vector's ``signatures``, ``sketch`` and ``ball``.

        ``ball`` is the index of the first pivot in the same group within half the threshold angle,
        or ``NO_BALL``. This guarantees that any two members of a ball meet the threshold.
        """
        signatures, sketches = self.project(vectors, centres)
        ball_ids = np.full(len(vectors), NO_BALL, np.int32)
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9
        for group in {group for group, _ in pivots} & set(groups.unique().to_pylist()):
            rows = np.flatnonzero(pc.equal(groups, group))
            pivot_ids = np.flatnonzero(
                [pivot_group == group for pivot_group, _ in pivots]
            )
            centres = to_unit_vectors(
                pa.array([pivots[pivot_id][1] for pivot_id in pivot_ids])
            )
            in_ball = to_unit_vectors(vectors.take(rows)) @ centres.T >= min_cosine
            ball_ids[rows] = np.where(
                in_ball.any(axis=1), pivot_ids[in_ball.argmax(axis=1)], NO_BALL
            )
        offsets = lengths_to_offsets(np.full(len(vectors), self.count))
        signature_lists = pa.ListArray.from_arrays(offsets, signatures.ravel())
        sketch = pa.array(map(bytes, sketches), pa.binary())
        return make_struct_array(
            signatures=signature_lists, sketch=sketch, ball=ball_ids
        )

    def sift(
        self, batch: pa.RecordBatch, window: int, max_bucket_size: int
    ) -> pa.RecordBatch:
        """Filter a batch of the sorted passes to rows whose sketch is close to a candidate's.

        Rows are kept unchecked if they may have candidates outside the batch, or if their bucket
        is too large to compare here, so batch boundaries do not affect the final result.
        """
        num_rows = len(batch)
        indices = np.arange(len(batch))
        offsets = get_run_offsets(batch, LSH_BUCKET_KEY)
        bucket_start, bucket_end = (
            bounds.repeat(np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
        )
        oversized = bucket_end - bucket_start > max_bucket_size
        at_boundary = (
            (bucket_start == 0)
            | (bucket_end == num_rows)
            | (indices < window)
            | (indices + window >= num_rows)
        )
        sketch_words = _pack_sketches(batch["sketch"])
        ball_ids = batch["ball"].to_numpy()
        last_index = np.where(oversized, indices, bucket_end - 1)
        keep_mask = oversized | at_boundary
        for left, right in self._close_successors(sketch_words, window, last_index):
            needs_check = _not_in_same_ball(ball_ids, left, right)
            keep_mask[left[needs_check]] = keep_mask[right[needs_check]] = True
        return batch.filter(keep_mask)

    def _close_successors(
        self, sketch_words: np.ndarray, window: int, last_index: np.ndarray
    ) -> Pairs:
        """Yield close sketch pairs within each row's next ``window`` rows or up to ``last_index``.

        All rows advance by one offset at a time, so no unnecessary pairs are compared.
        """
        for offset in range(1, window + 1):
            rows = np.flatnonzero(
                self._close(sketch_words[:, :-offset], sketch_words[:, offset:])
            )
            yield rows, rows + offset
        rows = np.arange(len(last_index))
        offset = window + 1
        while len(rows := rows[rows + offset <= last_index[rows]]):
            matches = rows[
                self._close(
                    sketch_words.take(rows, axis=1),
                    sketch_words.take(rows + offset, axis=1),
                )
            ]
            yield matches, matches + offset
            offset += 1

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to rows whose sketch is close to a candidate's; only these need vectors."""
        tile = tile.sort_by("rank")
        sketch_words = _pack_sketches(tile["sketch"].combine_chunks())
        keep_mask = np.zeros(len(tile), bool)

        def is_similar(rows: np.ndarray, candidates: slice) -> np.ndarray:
            return self._close(
                sketch_words.take(rows, axis=1)[:, :, None],
                sketch_words[:, None, candidates],
            )

        for left, right in _find_similar_pairs(tile, is_similar):
            keep_mask[left] = keep_mask[right] = True
        return tile.filter(keep_mask)

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Bit counts are uint8, which would overflow when summed over a long sketch.
        return (
            np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint16)
            <= self.sketch_distance
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return a tile's edges as rows of ``node``, a connected ``other`` and a ``links`` count.

        A pair that shares a prefix in any pass is counted only in the first such pass, so a dense
        cluster needs just one row per member. A pair found only by the sliding window may appear
        in several passes; it gets a ``stray`` row per endpoint, to be deduplicated downstream.
        """
        tile = tile.sort_by("rank").combine_chunks()
        vectors = tile["vector"].chunk(0)
        centres = tile["centre"].chunk(0)
        unit_vectors = to_unit_vectors(vectors)
        weights = tile["weight"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        window_edges = []
        prefixes = np.full((len(tile), self.count), -1)

        def is_similar(rows: np.ndarray, candidates: slice) -> np.ndarray:
            return unit_vectors[rows] @ unit_vectors[candidates].T >= self.threshold

        for left, right in _find_similar_pairs(tile, is_similar):
            rows_to_hash = np.flatnonzero(np.bincount(np.concatenate([left, right])))
            rows_to_hash = rows_to_hash[prefixes[rows_to_hash, 0] < 0]
            signatures, _ = self.project(
                vectors.take(rows_to_hash), centres.take(rows_to_hash)
            )
            prefixes[rows_to_hash] = signatures >> SIGNATURE_BITS - self.prefix_bits
            first_pass = _first_matching_column(prefixes, left, right)
            in_this_pass = first_pass == tile["pass"][0].as_py()
            window_only = first_pass == self.count
            union_find.link(left[in_this_pass], right[in_this_pass])
            for src, dst in ((left, right), (right, left)):
                np.add.at(degrees, src[in_this_pass], weights[dst[in_this_pass]])
                window_edges.append(
                    (src[window_only], dst[window_only], weights[dst[window_only]])
                )
        linked_rows = np.flatnonzero(degrees)
        root_edges = linked_rows, union_find.roots()[linked_rows], degrees[linked_rows]
        src, dst, counts = map(np.concatenate, zip(root_edges, *window_edges))
        endpoints = {"node": tile["node"].take(src), "other": tile["node"].take(dst)}
        return pa.table(
            {
                **endpoints,
                "links": counts,
                "stray": np.arange(len(src)) >= len(linked_rows),
            }
        )


def _pack_sketches(sketches: pa.Array) -> np.ndarray:
    """Pack equal-length sketches into a matrix of 64-bit words, one column per sketch."""
    data, _ = get_utf8_buffers(sketches.cast(pa.binary()))
    return np.ascontiguousarray(data.view(np.uint64).reshape(len(sketches), -1).T)


def _first_matching_column(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first column in which each pair of rows matches, or the column count if none."""
    num_columns = prefixes.shape[1]
    first_match = np.full(len(left), num_columns)
    unmatched = np.arange(len(left))
    block_size = max(1, _STRIP_SIZE**2 // len(left))
    for start in range(0, num_columns, block_size):
        block = prefixes[:, start : start + block_size]
        matches = block[left[unmatched]] == block[right[unmatched]]
        has_match = matches.any(axis=1)
        first_match[unmatched[has_match]] = start + matches[has_match].argmax(axis=1)
        unmatched = unmatched[~has_match]
    return first_match


def _not_in_same_ball(
    ball_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (ball_ids[left] == NO_BALL) | (ball_ids[left] != ball_ids[right])


def _find_similar_pairs(
    tile: pa.Table, is_similar: Callable[[np.ndarray, slice], np.ndarray]
) -> Pairs:
    """Yield index pairs of similar rows, comparing each query row with its later candidates."""
    rank, min_rank, max_rank, ball_ids = (
        tile[name].to_numpy() for name in ("rank", "next_first", "next_last", "ball")
    )
    query_rows = np.flatnonzero(tile["asks"].to_numpy())
    first_candidate = np.argmax(np.append(tile["answers"].to_numpy(), True))
    for start in range(0, len(query_rows), _STRIP_SIZE):
        rows = query_rows[start : start + _STRIP_SIZE]
        low = max(first_candidate, rank.searchsorted(min_rank[rows].min()))
        high = rank.searchsorted(max_rank[rows].max(), side="right")
        left, right = np.nonzero(is_similar(rows, slice(low, high)))
        left, right = rows[left], right + low
        in_range = (min_rank[left] <= rank[right]) & (rank[right] <= max_rank[left])
        keep_mask = in_range & _not_in_same_ball(ball_ids, left, right)
        if keep_mask.any():
            yield left[keep_mask], right[keep_mask]


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a matrix of L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1:])


@lru_cache(maxsize=4)
def _generate_hyperplanes(seed: int, size: int, count: int) -> np.ndarray:
    normals = np.random.default_rng([seed, size]).standard_normal((count, size))
    return np.rint(normals.T * 2**10)

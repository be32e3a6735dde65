"""Choose the number of sorted LSH passes and the prefix length from the vector distribution.

A random hyperplane separates two vectors with probability angle / pi. Text embeddings share a
common direction, so even unrelated ones are rarely separated, and a prefix sized for uniformly
distributed vectors would put most of them in one bucket. Hyperplanes through a label's centroid
separate them better, but also separate true matches more often. Both effects are estimated from a
sample and used to configure the passes.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cache

import numpy as np

SIGNATURE_BITS = 48

# Discretised probabilities that a hyperplane separates a pair of vectors.
PROBABILITY_GRID = np.linspace(0, 1, 513)

_SKETCH_BITS = (128, 256, 384, 512)
_MAX_PASSES = 1 << 40

# The fraction of the false-negative budget allocated to the sketch filter, and the target fraction
# of rows per pass that leave the sort task because of a false-positive sketch match.
_SKETCH_MISSES, _SKETCH_LEAK = 0.1, 0.1

# Limit on the mean miss rate, as a multiple of the budget, when miss rates vary between vectors.
_SKEW_FACTOR = 10


@dataclass(frozen=True)
class LshPlan:
    """``count`` LSH passes in which vectors sharing the first ``prefix_bits`` are always paired.

    A candidate pair is compared if at most ``sketch_distance`` of its ``sketch_bits`` differ.
    ``work`` estimates the number of bits compared per vector.
    """

    count: int
    prefix_bits: int
    sketch_bits: int
    sketch_distance: int
    work: float


@dataclass(frozen=True, eq=False)
class AngleDistribution:
    """Two histograms over the separation probabilities in ``PROBABILITY_GRID``.

    ``partners`` is the fraction of vectors separated with each probability from a match exactly at
    the similarity threshold. ``strangers`` is the number of non-matching vectors separated with
    each probability from an average vector.
    """

    partners: np.ndarray
    strangers: np.ndarray

    @classmethod
    def of(
        cls,
        unit_vectors: np.ndarray,
        num_vectors: int,
        threshold: float,
        centroid: np.ndarray,
    ) -> AngleDistribution:
        """Estimate the distribution of ``num_vectors`` vectors from the sample ``unit_vectors``.

        Hyperplanes are assumed to pass through ``centroid``.
        """
        centred = unit_vectors - centroid
        norms = np.maximum(np.linalg.norm(centred, axis=1), 1e-12)
        half_chord = math.sqrt((1 - threshold) / 2)
        match_histogram = _angle_histogram(
            2 * np.arcsin(np.minimum(half_chord / norms, 1)), len(unit_vectors)
        )
        non_match_mask = np.triu(unit_vectors @ unit_vectors.T < threshold, 1)
        cosines = (centred @ centred.T / np.outer(norms, norms))[non_match_mask]
        num_pairs = max(1, math.comb(len(unit_vectors), 2))
        return cls(
            match_histogram,
            (num_vectors - 1)
            * _angle_histogram(np.arccos(np.clip(cosines, -1, 1)), num_pairs),
        )

    def plan(self, recall: float, window: int) -> LshPlan:
        """Return the cheapest plan that finds a pair at the threshold with probability ``recall``.

        With hyperplanes through the origin, this holds for every vector. With hyperplanes through
        a centroid, recall is lower for vectors near it: the target holds for the median vector,
        and the mean miss rate is at most ten times the allowed rate.
        """
        options = []
        for bits in range(SIGNATURE_BITS + 1):
            collision_prob = (1 - PROBABILITY_GRID) ** bits
            num_passes = self._passes(
                1 - collision_prob, (1 - _SKETCH_MISSES) * (1 - recall)
            )
            bucket_size = self.strangers @ collision_prob
            options.append((num_passes * max(window, bucket_size), bits, num_passes))
            if bucket_size <= window:
                break
        num_pairs, prefix_bits, num_passes = min(options)
        false_candidates = self.strangers * (1 - PROBABILITY_GRID) ** prefix_bits
        for sketch_bits in _SKETCH_BITS:
            cdf = _binomial_cdf(sketch_bits)
            distance = int(
                np.argmax(self._tolerable(1 - cdf, _SKETCH_MISSES * (1 - recall)))
            )
            if 2 * false_candidates @ cdf[:, distance] <= _SKETCH_LEAK:
                break
        return LshPlan(
            num_passes, prefix_bits, sketch_bits, distance, num_pairs * sketch_bits
        )

    def _passes(self, miss_rates: np.ndarray, max_miss_rate: float) -> int:
        def meets_recall(num_passes: int) -> bool:
            return self._tolerable(miss_rates**num_passes, max_miss_rate)

        return bisect_left(range(_MAX_PASSES), True, 1, key=meets_recall)

    def _tolerable(self, miss_rates: np.ndarray, max_miss_rate: float) -> np.ndarray:
        median_bin = np.argmax(self.partners.cumsum() >= 0.5)
        return (miss_rates[median_bin] <= max_miss_rate) & (
            self.partners @ miss_rates <= _SKEW_FACTOR * max_miss_rate
        )


def _angle_histogram(angles: np.ndarray, total: int) -> np.ndarray:
    bins = np.ceil(angles / math.pi * (len(PROBABILITY_GRID) - 1) - 1e-9).astype(int)
    return np.bincount(bins, minlength=len(PROBABILITY_GRID)) / total


@cache
def _binomial_cdf(bits: int) -> np.ndarray:
    """Return the CDF of how many of ``bits`` bits differ, for each ``PROBABILITY_GRID`` value."""
    pmf = np.eye(1, bits + 1).repeat(len(PROBABILITY_GRID), axis=0)
    for _ in range(bits):
        pmf += PROBABILITY_GRID[:, None] * (np.roll(pmf, 1, axis=1) - pmf)
    cdf = pmf.cumsum(axis=1)
    return cdf / cdf[:, -1:]

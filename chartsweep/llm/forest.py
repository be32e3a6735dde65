"""Union-find for reducing the edges found in one task to a single edge per node."""

from __future__ import annotations

import numpy as np

_MAX_PENDING_EDGES = 1 << 18


class UnionFind:
    """Vectorized union-find over node ids in ``range(size)``, with edges added in batches."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._pending_links = 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union each node in ``src`` with the node at the same index in ``dst``."""
        if len(src):
            self._pending.append((src, dst))
            self._pending_links += len(src)
        if self._pending_links >= _MAX_PENDING_EDGES:
            self._settle()

    def roots(self) -> np.ndarray:
        """Return the smallest node id in each node's connected component."""
        if self._pending:
            self._settle()
        return self._roots

    def _settle(self) -> None:
        src, dst = map(np.concatenate, zip(*self._pending))
        self._pending, self._pending_links = [], 0
        while len(src):
            src, dst = self._roots[src], self._roots[dst]
            roots_differ = src != dst
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

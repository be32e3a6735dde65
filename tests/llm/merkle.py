"""A manifest worked out row by row, to hold the real one against."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from itertools import batched


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_tree(nodes, fanout):
    """The root, and for each node the siblings to its left and right on every level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = list(batched(nodes, fanout))
        for proof, place in zip(proofs, places):
            run, slot = runs[place // fanout], place % fanout
            proof.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, places = [digest("".join(run)) for run in runs], [
            each // fanout for each in places
        ]
    return nodes[0], proofs


def build_proofs(rows, fanout=16):
    """For rows that start with id and source: each row, its leaf, subroot, root and proof."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_tree(list(map(leaf_of, by_source[name])), fanout) for name in sources
    ]
    root, upper = build_tree([subroot for subroot, _ in trees], fanout)
    for name, (subroot, proofs), above in zip(sources, trees, upper):
        for row, proof in zip(by_source[name], proofs):
            yield row, leaf_of(row), subroot, root, (*proof, *above)


def compute_root_from_proof(leaf, proof):
    for left, right in proof:
        leaf = digest(left + leaf + right)
    return leaf

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chartsweep.llm import vantage
from chartsweep.llm.queries import near_duplicate_texts
from chartsweep.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    prose,
    sample_rows,
    smallest,
)
from tests.support import NO_BROADCAST, to_multiset, configured, create_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )
    return [
        (
            doc_id,
            fingerprint,
            smallest(rows[index][0] for index in cluster),
            frozenset(cluster),
        )
        for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters)
    ]


def near_duplicate_chain_rows():
    words = prose(1, 700).split()
    chain = [
        (500 - offset, " ".join(words[offset : offset + 600])) for offset in range(60)
    ]
    return [*EDGE_CASE_ROWS, *chain, (20, "É a"), (21, "é A"), (22, "é\na")]


def test_clusters_match_brute_force_on_edge_cases_and_chains(spark):
    rows = near_duplicate_chain_rows()
    with configured(spark, NO_BROADCAST):
        actual = find_near_duplicates(documents(spark, rows)).collect()
    actual = Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.group_size) for r in actual
    )
    assert actual == Counter(
        (*rest, len(cluster)) for *rest, cluster in brute_force_clusters(rows)
    )


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    report = near_duplicate_texts(spark, str(data_dir / "sf0.001"))
    expected = (
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id, _ in brute_force_clusters(sample_rows(data_dir))
    )
    assert to_multiset(report, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = near_duplicate_chain_rows()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    min_id_by_cluster = {
        cluster: min_id for _, _, min_id, cluster in brute_force_clusters(rows)
    }
    assert to_multiset(deduped_df, "doc_id") == Counter(min_id_by_cluster.values())


def random_fingerprints(count):
    """Generate fingerprints with neighbours 1-5 bit flips away and a dense cluster sharing the low 32 bits."""
    rng = np.random.default_rng(3)
    points = [rng.integers(2**64, size=count, dtype=np.uint64)]
    for _ in range(5):
        points.append(points[-1] ^ 1 << rng.integers(64, size=count, dtype=np.uint64))
    points.append(points[0][0] ^ np.arange(512, dtype=np.uint64) << 40)
    return np.unique(np.concatenate(points).view(np.int64))


@pytest.mark.parametrize(
    ("count", "radius", "max_shard"),
    [(3500, 3, vantage.MAX_SHARD_SIZE), (150, 3, 40), (150, 4, 300)],
)
def test_vp_tree_pairs_match_brute_force(spark, count, radius, max_shard):
    points = random_fingerprints(count)
    expected = Counter(
        (point, neighbour)
        for index, point in enumerate(points.tolist())
        for candidates in [points[index + 1 :]]
        for neighbour in candidates[
            np.bitwise_count((candidates ^ point).view(np.uint64)) <= radius
        ].tolist()
    )
    points_df = create_df(spark, "point long", points.tolist())
    assert (
        to_multiset(vantage.find_close_pairs(points_df, radius, max_shard)) == expected
    )

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import posexplode, shiftright

from chartsweep.llm import embedding_dedup
from chartsweep.llm.embedding_dedup import find_similar_vectors
from chartsweep.llm.pass_plans import SIGNATURE_BITS
from chartsweep.llm.projections import NO_BALL, LshPasses
from tests.llm.corpora import connected_components
from tests.support import NO_BROADCAST, to_multiset, configured, create_df

SCHEMA = "vec_id long, embedding array<float>, label int, node string, `group` string, kept int"


def random_cluster(rng, count, noise, dim=32):
    return rng.normal(size=dim) + noise * rng.normal(size=(count, dim))


def table_of(spark, vectors, labels):
    return create_df(
        spark, SCHEMA, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = connected_components(range(len(vectors)), lambda i, j: adjacency[i, j])
    return Counter(
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            min(component),
            min(component) == vec_id,
        )
        for vec_id, component in enumerate(components)
    )


def test_finds_all_pairs_in_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    dense_cluster = random_cluster(rng, 300, 0.03)
    border_points = dense_cluster[:80] + 0.38 * rng.normal(size=(80, 32))
    clusters = [
        dense_cluster,
        border_points,
        random_cluster(rng, 200, 0.25),
        random_cluster(rng, 40, 0),
        random_cluster(rng, 400, 50),
    ]
    vectors = rng.permutation(np.concatenate(clusters)).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = table_of(spark, vectors, labels)
    with configured(spark, NO_BROADCAST):
        result_df = find_similar_vectors(df, window=16, block=64, recall=1 - 1e-8)
    assert to_multiset(result_df) == brute_force_dedup(vectors, labels)


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(3000, 64, 2))).Q
    cosines = np.where(np.arange(3000) < 2000, 0.9301, 0.9299)[:, None]
    neighbours = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = np.concatenate([bases[..., 0], 7 * neighbours]).astype(np.float32)
    result_df = find_similar_vectors(table_of(spark, vectors, np.zeros(6000, int)))
    link_counts = to_multiset(result_df.selectExpr("vec_id % 3000 < 2000", "n_links"))
    assert link_counts[False, 0] == 2000
    assert (
        link_counts[True, 1] >= 0.995 * 4000
        and link_counts[True, 0] + link_counts[True, 1] == 4000
    )


def make_anisotropic_vectors(count, planted):
    """Generate vectors with a mean cosine similarity of 0.75.

    Each of the first ``planted`` vectors has a neighbour at similarity 0.9301.
    """
    rng = np.random.default_rng(count)
    vectors = 0.75**0.5 / 8 + rng.normal(size=(count, 64)) / 16
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    bases = np.linalg.qr(
        np.stack([vectors[:planted], vectors[planted : 2 * planted]], axis=2)
    ).Q
    vectors[planted : 2 * planted] = (
        0.9301 * vectors[:planted] + (1 - 0.9301**2) ** 0.5 * bases[..., 1]
    )
    return vectors.astype(np.float32)


def test_maintains_recall_on_anisotropic_vectors(spark):
    vectors = make_anisotropic_vectors(5000, planted=1000)
    exact_counts = (vectors.astype(float) @ vectors.astype(float).T >= 0.93).sum(
        axis=1
    ) - 1
    result_df = find_similar_vectors(
        table_of(spark, vectors, np.zeros(5000, int))
    ).orderBy("vec_id")
    link_counts = result_df.toArrow()["n_links"].to_numpy()
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.99 * exact_counts.sum() >= 1980


def test_comparisons_grow_subquadratically_on_anisotropic_vectors(spark, monkeypatch):
    def count_pairs_and_stop(vectors_df, passes, window, block):
        signatures_df = vectors_df.select(posexplode("signatures"))
        buckets = signatures_df.groupBy(
            "pos", shiftright("col", SIGNATURE_BITS - passes.prefix_bits)
        )
        (bucket_pair_count,) = (
            buckets.count().selectExpr("sum(count * (count - 1) / 2)").first()
        )
        raise StopIteration(
            bucket_pair_count / vectors_df.count() + passes.count * window
        )

    def count_pairs_per_vector(count):
        df = table_of(spark, make_anisotropic_vectors(count, 0), np.zeros(count, int))
        with pytest.raises(StopIteration) as exc_info:
            find_similar_vectors(df)
        return exc_info.value.value

    monkeypatch.setattr(embedding_dedup, "_sorted_passes", count_pairs_and_stop)
    assert count_pairs_per_vector(40_000) <= min(
        2 * count_pairs_per_vector(10_000), 0.7 * 40_000 / 2
    )


def test_shortlist_excludes_long_sketches_differing_in_half_their_bits():
    passes = LshPasses(
        1, 0, sketch_bits=512, sketch_distance=180, work=0, threshold=0.93, seed=0
    )
    rows = [
        {
            "rank": rank,
            "sketch": bytes([byte]) * 64,
            "next_first": rank + 1,
            "next_last": 2,
        }
        | {"ball": NO_BALL, "asks": True, "answers": True}
        for rank, byte in enumerate([0b0000_0000, 0b1111_0000, 0b0000_0001])
    ]
    assert passes.shortlist(pa.Table.from_pylist(rows))["rank"].to_pylist() == [0, 2]


@pytest.mark.parametrize("size", [1, 3, 900])
def test_prefilter_keeps_exactly_the_candidate_rows(size):
    rng = np.random.default_rng(size)
    window = 5
    max_bucket_size = 40
    prefixes = np.sort(rng.geometric(0.06, size))
    bits = rng.integers(2, size=(size, 512))
    ball_ids = rng.integers(NO_BALL, 2, size)
    sketches = list(map(bytes, np.packbits(bits, axis=1)))
    columns = {
        "rank": range(size),
        "prefix": prefixes,
        "ball": ball_ids,
        "sketch": sketches,
    }
    batch = pa.record_batch({"pass": [0] * size, "group": ["a"] * size, **columns})

    bucket_sizes = Counter(prefixes)
    unfiltered_prefixes = {
        prefixes[0],
        prefixes[-1],
        *(prefix for prefix in bucket_sizes if bucket_sizes[prefix] > max_bucket_size),
    }
    expected = {*range(size)[:window], *range(size)[-window:]}
    expected.update(i for i in range(size) if prefixes[i] in unfiltered_prefixes)
    for i, j in combinations(range(size), 2):
        same_small_bucket = (
            prefixes[i] == prefixes[j] and bucket_sizes[prefixes[i]] <= max_bucket_size
        )
        is_candidate = (
            same_small_bucket or j - i <= window
        ) and not NO_BALL != ball_ids[i] == ball_ids[j]
        if is_candidate and (bits[i] != bits[j]).sum() <= 232:
            expected |= {i, j}

    passes = LshPasses(
        1, 0, sketch_bits=512, sketch_distance=232, work=0, threshold=0.93, seed=0
    )
    assert passes.sift(batch, window, max_bucket_size)["rank"].to_pylist() == sorted(
        expected
    )


def test_large_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(ranges_df, block):
        row_counts.extend([ranges_df.count(), original_tiles(ranges_df, block).count()])
        return original_tiles(ranges_df, block)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    rng = np.random.default_rng(2)
    vectors = np.concatenate(
        [random_cluster(rng, 2000, 0.02), random_cluster(rng, 1000, 50)]
    )
    result_df = find_similar_vectors(
        table_of(spark, vectors, np.zeros(3000, int)), window=32, block=128
    )
    assert to_multiset(result_df, "n_links") == {1999: 2000, 0: 1000}
    assert row_counts[1] < 3 * row_counts[0]


def test_rows_without_close_neighbours_are_pruned_in_sort_task(spark, monkeypatch):
    retained_fractions = []
    original_sorted_passes = embedding_dedup._sorted_passes

    def spy_sorted_passes(vectors_df, passes, *args):
        ranked_df = original_sorted_passes(vectors_df, passes, *args)
        retained_fractions.append(
            ranked_df.count() / (passes.count * vectors_df.count())
        )
        return ranked_df

    monkeypatch.setattr(embedding_dedup, "_sorted_passes", spy_sorted_passes)
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(2000, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:60] + 0.36 * rng.normal(size=(60, 64))]
    )
    df = table_of(spark, vectors, np.zeros(len(vectors), int))
    # Use few passes so that a pair missed in one pass is not recovered by another.
    options = {"window": 8, "recall": 0.6}
    baseline = to_multiset(find_similar_vectors(df, **options))
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_batch_conf):
        assert to_multiset(find_similar_vectors(df, **options)) == baseline
    assert sum(n_links for _, n_links, *_ in baseline) > 40
    assert retained_fractions[0] < 0.1 < retained_fractions[1]


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(23, [1.0, 2.0], 2), (None, None, None)]
    duplicate_rows = [(vec_id, [1.0, 2.0], 1) for vec_id in (31, 31, None)] + [
        (30, [1e30, 2e30], 1)
    ]
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    expected += [(row[0], 3, 30, row[0] == 30) for row in duplicate_rows]
    assert to_multiset(
        find_similar_vectors(create_df(spark, SCHEMA, unmatched_rows + duplicate_rows))
    ) == Counter(expected)


def test_rejects_invalid_recall(spark):
    with pytest.raises(ValueError):
        find_similar_vectors(create_df(spark, SCHEMA, []), recall=1)

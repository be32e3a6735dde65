"""Near-duplicate vector detection using sorted random-projection LSH (after Charikar, 2002).

Each pass sorts a label's vectors by a random-hyperplane signature and compares every vector with
a window of its successors. Candidate pairs are verified by exact cosine similarity and unioned
across passes. Only a compact sketch is sorted. It is dropped in the sorting task unless a
neighbour's sketch is close, and only then is the full vector fetched. Three measures keep dense
clusters from losing edges or causing skew:

* Identical vectors are deduplicated first and carry their row count as a weight.
* If a bucket (vectors sharing a prefix) is larger than the window, the rest of it is compared too,
  in tiles of bounded size. Edges are counted in the task that finds them, not materialized.
* The largest clusters are covered by *balls* tight enough that all members are guaranteed to match.
  Members are then compared only with vectors outside their ball.

The LSH parameters are tuned to each label's vector distribution; see ``pass_plans``.
"""

from __future__ import annotations

from dataclasses import astuple, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from chartsweep.llm.pass_plans import SIGNATURE_BITS, AngleDistribution
from chartsweep.llm.projections import (
    NO_BALL,
    LSH_BUCKET_KEY,
    LshPasses,
    Pivots,
    to_unit_vectors,
)
from chartsweep.llm.tasks import apply_per_group, apply_per_small_group, ship_library
from chartsweep.operators.graph import connected_components
from chartsweep.operators.joins import (
    keep_matching,
    distinct_keys,
    join_lookup,
    union_all,
)
from chartsweep.operators.ordering import rank_rows
from chartsweep.sources.scratch import pin, pin_and_measure, checkpoint_result

# Capped because every task receives all ball pivots. Smaller clusters are handled by tiling.
MAX_BALLS = 256

SAMPLE_SIZE = 1024

_SURVEY = (
    "group string, centre array<float>, wider array<double>, strangers array<long>"
)


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    *,
    window: int = 64,
    recall: float = 0.999,
    block: int = 1024,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate rows of a table with ``vec_id``, ``embedding`` and ``label``.

    Each output row has ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). Rows match only if they have the same label and dimension and their cosine similarity,
    in double precision, is at least ``threshold``. The number of passes is chosen so that a pair
    exactly at the threshold is found with probability ``recall``; closer pairs have higher recall.
    A task holds two blocks of ``block`` vectors. The hash functions are fitted on about
    ``sample_size`` vectors per label and applied to all of them.

    A row never matches if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows match each other and get the same result. Null ids sort
    last, extra columns are ignored, and an empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1 and block >= 1):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and sizes be positive"
        )
    spark = embeddings.sparkSession
    ship_library(spark)
    group = concat_ws(":", F.size("embedding"), col("label").cast("string"))
    digest = when(_comparable(), _vector_digest(group, col("embedding")))
    rows = embeddings.select("vec_id", group, "embedding", digest)
    rows = rows.toDF("vec_id", "group", "vector", "digest")

    def build() -> DataFrame:
        nodes, metrics = pin_and_measure(_deduplicate_vectors(rows), size=count("*"))
        profile_fn = partial(
            _profile_group, threshold=threshold, recall=recall, window=window
        )
        profiles = pin(
            apply_per_group(
                _sample_large_groups(nodes, window, sample_size),
                ["group"],
                profile_fn,
                _SURVEY,
            )
        )
        plan = _pool_distributions(profiles, metrics["size"], threshold).plan(
            recall, window
        )
        passes = LshPasses(*astuple(plan), threshold, seed)
        nodes_with_centre = join_lookup(
            nodes, profiles.select("group", "centre").dropna(), "group"
        )
        hashed = _place(
            nodes_with_centre, passes, _select_pivots(nodes_with_centre, passes, window)
        )
        signatures = pin(hashed.drop("vector", "digest", "centre"))
        ranked = _sorted_passes(signatures, passes, window, block)
        tiles = _tiles(_add_candidate_ranges(ranked, window), block)
        links = _find_edges_in_tiles(tiles, nodes_with_centre, passes).unionByName(
            _find_edges_in_balls(signatures)
        )
        return _report(rows, nodes, pin(links))

    return checkpoint_result(spark, build)


def _comparable() -> Column:
    """Check that the label is non-null and the embedding is finite and non-zero.

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)


def _vector_digest(*cols: Column) -> Column:
    hex_hashes = (lpad(F.hex(xxhash64(lit(salt), *cols)), 16, "0") for salt in range(2))
    return unhex(concat(*hex_hashes))


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one row per distinct vector. ``node`` ids are stable only once materialized."""
    shared_cols = (any_value(name).alias(name) for name in ("group", "vector"))
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *shared_cols,
            count("*").alias("weight"),
            F.min("vec_id").alias("smallest_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _sample_large_groups(nodes: DataFrame, window: int, sample_size: int) -> DataFrame:
    """Sample vectors deterministically, by digest, from each group larger than ``window``."""
    group_sizes = pin(nodes.groupBy("group").count().filter(col("count") > window))
    nodes_with_size = join_lookup(
        nodes.select("group", "digest", "vector"), group_sizes, "group", how="inner"
    )
    return nodes_with_size.filter(pmod(xxhash64("digest"), "count") < sample_size)


def _profile_group(
    sample: pa.Table, threshold: float, recall: float, window: int
) -> pa.Table:
    """Return a group's angle distribution, and its ``centre`` if centring cuts work by over 20%."""
    unit_vectors = to_unit_vectors(sample.sort_by("digest")["vector"].combine_chunks())
    size = sample["count"][0].as_py()
    centre = unit_vectors.mean(axis=0).astype(np.float32)
    uncentred, centred = (
        AngleDistribution.of(unit_vectors, size, threshold, origin)
        for origin in (0 * centre, centre)
    )
    use_centre = (
        centred.plan(recall, window).work < 0.8 * uncentred.plan(recall, window).work
    )
    distribution = centred if use_centre else uncentred
    return pa.table(
        {
            "group": sample["group"][:1],
            "centre": pa.array(
                [centre if use_centre else None], pa.list_(pa.float32())
            ),
            "wider": [distribution.partners[::-1].cumsum()[::-1]],
            "strangers": [np.rint(size * distribution.strangers).astype(np.int64)],
        }
    )


def _pool_distributions(
    profiles: DataFrame, num_nodes: int, threshold: float
) -> AngleDistribution:
    """Pool the groups' distributions: sum non-matching pairs, take the worst case for matches."""
    bins = profiles.select(posexplode(arrays_zip("wider", "strangers"))).groupBy("pos")
    total_pairs = F.sum(col("col.strangers").cast("decimal(38, 0)"))
    baseline = AngleDistribution.of(np.ones((1, 1)), 1, threshold, np.zeros(1))
    match_tail = baseline.partners[::-1].cumsum()[::-1]
    non_matches = baseline.strangers
    for i, fraction, num_pairs in bins.agg(F.max("col.wider"), total_pairs).collect():
        match_tail[i], non_matches[i] = (
            max(match_tail[i], fraction),
            num_pairs / num_nodes,
        )
    return AngleDistribution(-np.diff(match_tail, append=0), non_matches)


def _place(nodes: DataFrame, passes: LshPasses, pivots: Pivots) -> DataFrame:
    hash_udf = arrow_udf(
        lambda groups, vectors, centres: passes.place(groups, vectors, centres, pivots),
        "signatures array<long>, sketch binary, ball int",
    )
    hashed = nodes.withColumn("place", hash_udf("group", "vector", "centre"))
    return hashed.select(*nodes.columns, "place.*")


def _select_pivots(nodes: DataFrame, passes: LshPasses, window: int) -> Pivots:
    """Pick a pivot from each of the largest buckets that stay oversized under a longer prefix.

    Only hashes are aggregated, and only the vector with each bucket's minimum hash is fetched.
    """
    unused_bits = max(0, SIGNATURE_BITS - passes.prefix_bits - 8)
    node_hash = xxhash64("digest")
    hot_buckets = (
        _place(nodes, replace(passes, count=1), [])
        .groupBy("group", shiftright(col("signatures")[0], unused_bits).alias("prefix"))
        .agg(count("*").alias("size"), F.min(node_hash).alias("lot"))
        .filter(col("size") > window)
    )
    largest = hot_buckets.orderBy(desc("size"), "group", "prefix").limit(MAX_BALLS)
    pivot_hashes = [bucket["lot"] for bucket in largest.collect()]
    pivot_rows = (
        nodes.filter(node_hash.isin(pivot_hashes))
        .select(node_hash, "group", "vector")
        .collect()
        if pivot_hashes
        else []
    )
    return [
        tuple(pivot)
        for _, *pivot in sorted(pivot_rows, key=lambda row: pivot_hashes.index(row[0]))
    ]


def _sorted_passes(
    places: DataFrame, passes: LshPasses, window: int, block: int
) -> DataFrame:
    """Return the candidate nodes of each pass, with their ``rank`` among all nodes.

    Within a bucket, members of the same ball are contiguous.
    """
    entries = places.select(
        "node",
        "group",
        "ball",
        "sketch",
        posexplode("signatures").alias("pass", "signature"),
    ).withColumn("prefix", shiftright("signature", SIGNATURE_BITS - passes.prefix_bits))

    def filter_candidates(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: (passes.sift(batch, window, block) for batch in batches),
            df.schema,
        )

    return rank_rows(
        entries,
        [*LSH_BUCKET_KEY, "ball", "signature", "sketch", "node"],
        filter_candidates,
    )


def _add_candidate_ranges(ranked: DataFrame, window: int) -> DataFrame:
    """Add the rank ranges of each row's preceding and following candidates."""
    bucket_window = Window.partitionBy(*LSH_BUCKET_KEY)
    rank_bounds = (
        ranked.groupBy(*LSH_BUCKET_KEY, "ball")
        .agg(F.min("rank").alias("ball_first"), F.max("rank").alias("ball_last"))
        .withColumn("run_first", F.min("ball_first").over(bucket_window))
        .withColumn("run_last", F.max("ball_last").over(bucket_window))
        .filter(f"run_last - run_first > {window}")
    )
    in_ball = f"ball != {NO_BALL} AND ball_first IS NOT NULL"
    return join_lookup(ranked, pin(rank_bounds), *LSH_BUCKET_KEY, "ball").selectExpr(
        *("pass", "group", "node", "sketch", "ball", "rank"),
        f"greatest(0, least(rank - {window}, run_first)) AS previous_first",
        f"if({in_ball}, ball_first, rank) - 1 AS previous_last",
        f"if({in_ball}, ball_last, rank) + 1 AS next_first",
        f"greatest(rank + {window}, run_last) AS next_last",
    )


def _tiles(ranges: DataFrame, block: int) -> DataFrame:
    """Replicate each node to every tile (pair of rank blocks) in which it has a candidate."""

    def build_blocks_expr(side: str) -> str:
        block_ids = f"sequence({side}_first div {block}, {side}_last div {block})"
        return f"if({side}_first <= {side}_last, {block_ids}, array())"

    candidate_blocks = f"explode(array_union({build_blocks_expr('previous')}, {build_blocks_expr('next')})) AS partner"
    return ranges.selectExpr(
        "*", f"rank div {block} AS own", candidate_blocks
    ).selectExpr(
        *("pass", "group", "node", "sketch", "ball", "rank", "next_first", "next_last"),
        "least(own, partner) AS first_block",
        "greatest(own, partner) AS second_block",
        "own <= partner AS asks",
        "own >= partner AS answers",
    )


def _find_edges_in_tiles(
    tiles: DataFrame, nodes: DataFrame, passes: LshPasses
) -> DataFrame:
    tile_key = ["pass", "group", "first_block", "second_block"]
    shortlisted = apply_per_small_group(
        tiles, tile_key, passes.shortlist, tiles.schema.simpleString()
    )
    candidates = pin(shortlisted.drop("sketch"))
    vectors = nodes.select("node", "vector", "centre", "weight")
    vectors = keep_matching(vectors, pin(distinct_keys(candidates, "node")))
    candidate_vectors = join_lookup(candidates, vectors, "node", how="inner")
    edge_schema = "node long, other long, links long, stray boolean"
    return apply_per_small_group(
        candidate_vectors, tile_key, passes.compare, edge_schema
    )


def _find_edges_in_balls(places: DataFrame) -> DataFrame:
    members = places.filter(col("ball") != NO_BALL).select("node", "ball", "weight")
    balls = members.groupBy("ball").agg(
        F.min("node").alias("other"), F.sum("weight").alias("rows")
    )
    return members.join(broadcast(balls), "ball").selectExpr(
        "node", "other", "rows - weight AS links", "false AS stray"
    )


def _report(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    partial_stats = [
        nodes.selectExpr("node", "digest", "smallest_id", "weight - 1 AS links"),
        links.filter("NOT stray").select("node", "links"),
        links.filter("stray").distinct().select("node", "links"),
        connected_components(links.select("node", "other")).select("node", "smallest"),
    ]
    node_stats = pin(
        union_all(partial_stats)
        .groupBy("node")
        .agg(
            F.min("digest").alias("digest"),
            F.sum("links").alias("n_links"),
            F.min("smallest_id").alias("smallest_id"),
            coalesce(F.min("smallest"), "node").alias("component"),
        )
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("smallest_id").alias("component_id")
    )
    assignments = join_lookup(node_stats, component_ids, "component").select(
        "digest", "n_links", "component_id"
    )
    return (
        join_lookup(
            rows.select("vec_id", "digest"), assignments.filter("n_links > 0"), "digest"
        )
        .select("vec_id", zeroifnull("n_links"), coalesce("component_id", "vec_id"))
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", expr("vec_id <=> component_id"))
    )

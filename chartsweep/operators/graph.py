"""Connected components and reachability over an edge table of any size or depth.

Both algorithms compress paths as they run, so a chain of n nodes takes about log n iterations.
Both also exclude resolved nodes, so later iterations process less data. Neighbours are only
aggregated, never collected or paired, so even a supernode with a third of all edges is safe.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from chartsweep.operators.joins import (
    drop_matching,
    flag_matching,
    join_lookup,
    union_all,
)
from chartsweep.sources.scratch import pin, pin_and_measure, checkpoint_result

# Routes around a cycle that no seed reaches would double in length until they overflow. Beyond
# this length a route stops pointer jumping and keeps its ``via`` node: slower, but still exact.
_LONGEST_SKIP = 2**60


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and ``size`` of its connected component.

    ``edges`` has two id columns and is treated as undirected. Nodes with no edge to another node
    are omitted. Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020): every node merges into a nearby node with a low hash until no edges
    remain.
    """
    return checkpoint_result(
        edges.sparkSession, lambda: _contract_graph(edges.toDF("a", "b"))
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_mappings = []
    for seed in count():
        edges, metrics = pin_and_measure(_simplify_edges(edges), edges=F.count("*"))
        if label_mappings and not metrics["edges"]:
            break
        label_mappings.append(_find_merge_targets(edges, seed))
        edges = _relabel(
            _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
    labels = label_mappings.pop()
    while label_mappings:
        labels = _relabel(label_mappings.pop(), "label", labels)
    labels = pin(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, "label").drop("label")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``label`` that each ``node`` merges into.

    The label is the node's min-hash neighbour or that neighbour's own min-hash neighbour,
    whichever hashes lower. Looking two hops ahead gives all nodes of a star the same label,
    regardless of the centre's hash.
    """

    def hash_sql(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, {hash_sql('neighbour')}) AS near"))
    )
    label_sql = f"if({hash_sql('near')} < {hash_sql('far')}, near, far) AS label"
    return pin(
        join_lookup(
            min_neighbours, min_neighbours.toDF("near", "far"), "near"
        ).selectExpr("node", label_sql)
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled_df = join_lookup(df, labels.toDF(column, "_label"), column)
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a seed, with its ``depth`` and ``origin``.

    ``origin`` is the nearest seed, or the smallest such seed on a tie. ``seeds`` is a
    single-column key set and ``edges`` has a source and a target column.

    Each node tracks *routes*. A resolved route records the origin it leads back to. An open route
    records an upstream ``via`` node and looks up that node's best resolved route in each
    iteration. All depths are final once an iteration improves no route.
    """
    return checkpoint_result(
        seeds.sparkSession, lambda: _resolve_routes(seeds.toDF("node"), edges)
    )


def _resolve_routes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    edges = drop_matching(edges.toDF("via", "node"), seeds)
    routes = flag_matching(edges, seeds.toDF("via"), "fresh").select(
        "node",
        when(~col("fresh"), col("via")).alias("via"),
        lit(1).cast("bigint").alias("depth"),
        when(col("fresh"), col("via")).alias("origin"),
        "fresh",
    )
    resolved_dfs = [
        seeds.select("node", lit(0).alias("depth"), col("node").alias("origin"))
    ]
    while True:
        routes, metrics = pin_and_measure(
            _keep_shortest_routes(routes),
            improved=count_if("fresh"),
            open=F.count("via"),
        )
        resolved_dfs.append(routes.filter("fresh").select("node", "depth", "origin"))
        if not (metrics["improved"] and metrics["open"]):
            break
        routes = _advance_routes(routes)
    best_route = F.min(struct("depth", "origin")).alias("best")
    return (
        union_all(resolved_dfs).groupBy("node").agg(best_route).select("node", "best.*")
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep each node's shortest resolved route and its shortest open route via each other node.

    On a tie, an existing route takes precedence over a newly resolved one.
    """
    return (
        routes.filter("origin IS NOT NULL OR via != node")
        .groupBy("node", "via")
        .agg(F.min(struct("depth", "origin", "fresh")).alias("best"))
        .select("node", "via", "best.*")
    )


def _advance_routes(routes: DataFrame) -> DataFrame:
    """Resolve each open route against its ``via`` node, then advance or drop it where possible.

    A node with no open routes is final and is dropped once no route references it. A node with
    exactly one open route can only improve through that route, so routes that reference the node
    can skip directly to its upstream node (pointer jumping).
    """
    is_open = col("via").isNotNull()
    node_states = routes.groupBy("node").agg(
        F.max(when(~is_open, col("depth"))).alias("its_depth"),
        F.max("origin").alias("its_origin"),
        F.count("via").alias("its_open"),
        F.max("via").alias("its_via"),
        F.max(when(is_open, col("depth"))).alias("its_via_depth"),
    )
    open_routes = join_lookup(
        routes.filter(is_open), node_states.withColumnRenamed("node", "via"), "via"
    )
    can_skip_sql = f"its_open = 1 AND depth + its_via_depth < {_LONGEST_SKIP}"
    resolved_sql = _route_row_sql(
        "node", depth="depth + its_depth", origin="its_origin", fresh=True
    )
    advanced_sql = _route_row_sql(
        "node",
        via=f"CASE WHEN {can_skip_sql} THEN its_via WHEN its_open > 0 THEN via END",
        depth=f"depth + if({can_skip_sql}, its_via_depth, 0)",
    )
    referenced_node_sql = _route_row_sql("via", depth="its_depth", origin="its_origin")
    open_node_sql = _route_row_sql("node", depth="its_depth", origin="its_origin")
    return open_routes.selectExpr(
        f"inline(array({resolved_sql}, {advanced_sql}, {referenced_node_sql}))"
    ).unionByName(
        node_states.filter("its_open > 0").selectExpr(f"inline(array({open_node_sql}))")
    )


def _route_row_sql(
    node: str, depth: str, via: str = "NULL", origin: str = "NULL", fresh: bool = False
) -> str:
    """Return SQL for one route row; ``fresh`` marks a route resolved in the current iteration."""
    return (
        f"named_struct('node', {node}, 'via', {via}, 'depth', {depth}, "
        f"'origin', {origin}, 'fresh', {fresh})"
    )

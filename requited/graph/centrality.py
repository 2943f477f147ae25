"""User centrality metrics: PageRank over likes, k-core numbers over matches, and hop distance from the hub."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requited.graph.components import component_labels
from requited.graph.edges import (
    Adjacency,
    IndexedGraph,
    alias_for_endpoint,
    add_reverse_edges,
    degree,
)
from requited.session import ITERATION_SETTINGS, temporary_settings
from requited.sources.scratch import (
    AccumulatingTable,
    WorkingTable,
    materialize,
    scratch_scope,
)

# Propagating decrements along all chains at once costs about as much as this many regular iterations.
_ROUNDS_PER_SHORTCUT = 16


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank ``score``, summing to 1. Scores of dangling nodes are redistributed uniformly."""
    with temporary_settings(edges.sparkSession, ITERATION_SETTINGS):
        graph = IndexedGraph(edges)
    adjacency = Adjacency(graph.edges)
    # Scores have a mean of 1 during iteration and are normalized at the end.
    metrics = {
        "unspent": F.sum(
            F.when(F.col("out_degree") == 0, F.col("score")).otherwise(0.0)
        )
    }
    state = WorkingTable(
        graph.users.select("node", "out_degree", F.lit(1.0).alias("score")),
        "pagerank",
        **metrics
    )
    num_users = state.count
    for _ in range(iterations if num_users else 0):
        contributions = adjacency.send(
            state.rows.select(
                "node", F.try_divide("score", "out_degree").alias("share")
            )
        )
        base_score = 1 - damping + damping * state.measured["unspent"] / num_users
        score = base_score + damping * F.coalesce(F.sum("share"), F.lit(0.0))
        combined = state.rows.select("node", "out_degree").unionByName(
            contributions, allowMissingColumns=True
        )
        scores = combined.groupBy("node").agg(
            F.max("out_degree").alias("out_degree"), score.alias("score")
        )
        state.update(scores, **metrics)
    user_scores = graph.users.join(state.rows.hint("shuffle_hash"), "node")
    return user_scores.select(
        "user_id", (F.col("score") / max(num_users, 1)).alias("score")
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each user's degree (``partners``) and exact ``core_number`` in an undirected graph.

    Starting from the degree, a node's estimate is lowered to the largest k for which k neighbours have an estimate of
    at least k, until convergence (Montresor et al., 2013). Neighbour counts are pre-aggregated by estimate before the
    shuffle to avoid skew on high-degree nodes. A decrement propagates only one edge per iteration, so decrements are
    periodically applied to entire chains in a single step.
    """
    with temporary_settings(edges.sparkSession, ITERATION_SETTINGS):
        graph = IndexedGraph(edges)
        users = graph.users.join(
            _iterate_core_estimates(graph).hint("shuffle_hash"), "node"
        )
    return users.select(
        "user_id", degree().alias("partners"), F.col("core").alias("core_number")
    )


def _iterate_core_estimates(graph: IndexedGraph) -> DataFrame:
    adjacency = Adjacency(add_reverse_edges(graph.edges))
    metrics = {"changes": F.count_if("changed")}
    state = WorkingTable(graph.users.select("node", degree().alias("core")), "cores")
    core_desc_window = Window.partitionBy("node").orderBy(F.desc("core"))
    for iteration in count(1):
        histogram = (
            adjacency.send(state.rows.select("node", "core"))
            .groupBy("node", "core")
            .count()
        )
        with_support = histogram.withColumn(
            "support", F.least("core", F.sum("count").over(core_desc_window))
        )
        estimates = with_support.groupBy("node").agg(F.max("support").alias("estimate"))
        new_core = F.least("core", "estimate")
        updated = state.rows.join(estimates, "node").select(
            "node", new_core, new_core < F.col("core")
        )
        state.update(updated.toDF("node", "core", "changed"), **metrics)
        if not state.measured["changes"]:
            return state.rows
        if iteration % _ROUNDS_PER_SHORTCUT == 0:
            with scratch_scope():
                state.update(
                    _propagate_core_decrements(
                        state.rows.select("node", "core"), graph.edges
                    )
                )


def _propagate_core_decrements(estimates: DataFrame, edges: DataFrame) -> DataFrame:
    """Cascade core decrements through connected components of critical nodes with the same estimate.

    A node with estimate k is critical if at most k neighbours have an estimate of at least k. Losing any of them
    lowers its estimate, so a whole component is decremented if one of its nodes has fewer than k.
    """
    directed_edges = (
        add_reverse_edges(edges)
        .join(alias_for_endpoint(estimates, "src"), "src")
        .join(alias_for_endpoint(estimates, "dst"), "dst")
    )
    support_count = F.count_if(F.col("dst_core") >= F.col("src_core"))
    node_support = (
        directed_edges.groupBy("src", "src_core")
        .agg(support_count)
        .toDF("node", "core", "supporters")
    )
    critical_nodes = materialize(node_support.filter("supporters <= core"), "fragile")
    critical_edges = (
        edges.join(alias_for_endpoint(critical_nodes, "src"), "src")
        .join(alias_for_endpoint(critical_nodes, "dst"), "dst")
        .filter("src_core = dst_core")
    )
    components = materialize(
        component_labels(materialize(critical_edges.select("src", "dst"), "links")),
        "chains",
    )
    unsupported_labels = (
        components.join(critical_nodes.filter("supporters < core"), "node")
        .select("label")
        .distinct()
    )
    decrements = components.join(unsupported_labels, "label").select(
        "node", F.lit(1).alias("drop")
    )
    return estimates.join(decrements, "node", "left").selectExpr(
        "node", "core - coalesce(drop, 0) AS core"
    )


def hops_from_hub(edges: DataFrame) -> DataFrame:
    """Compute each user's ``hops`` to the highest-degree user, and the lowest-id neighbour that is one hop closer.

    Uses breadth-first search. Edges are undirected, so only nodes in the last two levels can be revisited.
    """
    directed_edges = materialize(add_reverse_edges(edges), "arcs")
    degrees = directed_edges.groupBy(F.col("src").alias("user_id")).count()
    hub = degrees.orderBy(F.desc("count"), "user_id").limit(1).select("user_id")
    visited = AccumulatingTable(edges.sparkSession, "levels")
    frontier, frontier_size = visited.add(
        hub.withColumns({"hops": F.lit(0), "via_user_id": F.lit(None).cast("string")})
    )
    previous_frontier, hops = frontier, 0
    while frontier_size:
        hops += 1
        neighbours = (
            directed_edges.join(frontier.select(F.col("user_id").alias("src")), "src")
            .groupBy(F.col("dst").alias("user_id"))
            .agg(F.lit(hops).alias("hops"), F.min("src").alias("via_user_id"))
        )
        next_frontier = neighbours.join(
            frontier.union(previous_frontier), "user_id", "anti"
        )
        previous_frontier = frontier
        frontier, frontier_size = visited.add(next_frontier)
    return degrees.select("user_id").join(visited.read(), "user_id", "left")

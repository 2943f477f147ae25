"""Community detection: groups of users who mostly interact with one another."""

import math
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.graph.edges import (
    Adjacency,
    IndexedGraph,
    alias_for_endpoint,
    add_reverse_edges,
    degree,
)
from requited.graph.parcels import get_hub_degrees
from requited.graph.pool_links import PoolLinks
from requited.operators.ordering import sort_with_sequence_id
from requited.schemas import LONG, columns
from requited.sources.inputs import empty_dataframe
from requited.sources.scratch import WorkingTable, scratch_scope

# Only a sample of nodes may move in each iteration. Otherwise neighbours would keep swapping labels.
_MOVING_PERCENT = 80
# An iteration that does not improve modularity is rolled back and retried with a new sample, up to this many attempts.
_ATTEMPTS = 3
# A node's community at the last link count (origin), its current community (home), and its best candidate (wish).
_UNSETTLED = columns(
    node=LONG, degree=LONG, seed=LONG, origin=LONG, home=LONG, wish=LONG
)


def find_pools(graph: IndexedGraph) -> DataFrame:
    """Assign each node a community ``label`` by modularity-maximising label propagation (Barber and Clark, 2009).

    A node moves to the community where its edge count most exceeds the count expected from that community's volume.
    This correction stops a hub from pulling every node into one community. Iteration ends when modularity stops
    improving.

    Most iterations move few nodes, so each one stores and shuffles only the nodes that have moved since the last link
    count or would gain by moving. Links are recounted once these incremental updates have cost as much as a full count.
    """
    adjacency = Adjacency(add_reverse_edges(graph.edges))
    hubs = get_hub_degrees(graph.users)
    total_volume = 2.0 * graph.edge_count
    # Derive initial labels and sampling from the user id, so the result does not depend on Spark's partitioning.
    seeded = graph.users.select(
        "node", degree(), F.shiftrightunsigned(F.xxhash64("user_id"), 1)
    )
    ranked = sort_with_sequence_id(seeded.toDF("node", "degree", "seed"), ["seed"])
    node_attrs = adjacency.store(
        adjacency.aligned(ranked.select("node", "degree", "seed")), "pool-nodes"
    )
    base_labels = WorkingTable(
        ranked.select("node", "degree", F.col("_serial").alias("label")), "pools"
    )
    metrics = {
        # Up to constants, the sum of the gains is the modularity.
        "quality": F.sum("gain"),
        "restless": F.expr("count_if(wish <> home)"),
        "edges": F.sum("degree"),
    }
    best_state = empty_dataframe(graph.edges.sparkSession, _UNSETTLED)
    accepted, candidate = (WorkingTable(best_state, "pool-moves") for _ in range(2))
    best_quality = -math.inf
    failures = 0
    incremental_cost = math.inf
    with ExitStack() as link_count_scope:
        for iteration in count():
            may_move = (
                F.pmod(F.xxhash64("seed", F.lit(iteration)), F.lit(100))
                < _MOVING_PERCENT
            )
            trial = best_state.withColumn(
                "label", F.when(may_move, F.col("wish")).otherwise(F.col("home"))
            )
            moves = trial.filter("label <> origin")
            if incremental_cost > total_volume:
                link_count_scope.close()
                link_count_scope.enter_context(scratch_scope())
                if iteration:
                    base_labels.update(
                        _apply_label_changes(base_labels.rows, trial, "label")
                    )
                links = PoolLinks(base_labels.rows, adjacency, hubs, total_volume)
                trial, moves, incremental_cost = (
                    trial.withColumn("origin", F.col("label")),
                    None,
                    0,
                )
            candidate.update(
                _get_active_nodes(links.choices(moves), moves, node_attrs, adjacency),
                **metrics
            )
            if (candidate.measured["quality"] or 0) > best_quality:
                accepted, candidate = candidate, accepted
                best_state, best_quality, failures = (
                    accepted.rows.drop("gain"),
                    accepted.measured["quality"],
                    0,
                )
            else:
                best_state, failures = trial.drop("label"), failures + 1
            if failures == _ATTEMPTS or not (failures or accepted.measured["restless"]):
                break
            # A move sends two messages along each edge: one for the old community and one for the new.
            incremental_cost += 2 * accepted.measured["edges"]
    base_labels.update(
        _apply_label_changes(base_labels.rows.drop("degree"), best_state, "home")
    )
    return base_labels.rows


def _apply_label_changes(
    nodes: DataFrame, changes: DataFrame, label_column: str
) -> DataFrame:
    joined = nodes.join(
        changes.select("node", F.col(label_column).alias("new")).hint("shuffle_hash"),
        "node",
        "left",
    )
    return joined.withColumn("label", F.coalesce("new", "label")).drop("new")


def _get_active_nodes(
    choices: DataFrame,
    moves: DataFrame | None,
    node_attrs: DataFrame,
    adjacency: Adjacency,
) -> DataFrame:
    """Return the nodes that have moved or would gain by moving, plus a null-node row with the total ``gain``."""
    if moves is None:
        rows = choices.withColumn("origin", F.col("home"))
    else:
        rows = choices.unionByName(
            moves.selectExpr("node", "origin", "label AS home"),
            allowMissingColumns=True,
        )
    merged = (
        adjacency.aligned(rows)
        .groupBy("node")
        .agg(
            F.coalesce(F.max("origin"), F.max("home")).alias("origin"),
            F.max("home").alias("home"),
            F.coalesce(
                F.max(F.struct("wish_gain", "wish"))["wish"], F.max("home")
            ).alias("wish"),
            F.sum(F.col("gain").cast("decimal(38)")).alias("gain"),
        )
    )
    return node_attrs.join(merged.hint("shuffle_hash"), "node", "right")


def detect_like_communities(edges: DataFrame) -> DataFrame:
    """Return each user's community (its smallest user id), its size, and the fraction of the user's edges inside it."""
    graph = IndexedGraph(edges)
    labels = find_pools(graph)
    labelled = graph.edges.join(alias_for_endpoint(labels, "src"), "src").join(
        alias_for_endpoint(labels, "dst"), "dst"
    )
    flagged_edges = labelled.select(
        "src",
        "dst",
        (F.col("src_label") == F.col("dst_label")).cast("int").alias("inside"),
    )
    shares = (
        add_reverse_edges(flagged_edges)
        .groupBy(F.col("src").alias("user_id"))
        .agg(F.avg("inside").alias("inside_share"))
    )
    members = graph.named_groups(labels, "community_id", "community_size")
    return members.join(graph.with_ids(shares, "user_id"), "user_id")

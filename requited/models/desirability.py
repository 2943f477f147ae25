"""Joint estimation of user appeal and choosiness ratings."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.graph.edges import Adjacency, SwipeGraph
from requited.graph.parcels import (
    PARCEL,
    iter_edge_chunks,
    get_hub_degrees,
    pack_messages,
    unpack_messages,
)
from requited.models.classifier import clamp
from requited.sources.scratch import BucketedWorkingTable

_RATINGS = ("choosiness", "appeal")
_PARTIAL_SUMS_SCHEMA = "node long, excess double, variance double"
# Message types: a neighbour's rating for a pass (0) or a like, or the receiver's own rating.
_LIKE, _OWN = 1, 2


def rate_users(swipes: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Fit each user's ``appeal`` and ``choosiness``, modelling a like's log odds as appeal minus choosiness.

    The ratings minimise the log loss over distinct decisions plus an L2 penalty (half the sum of squares). Newton
    steps alternate between the two ratings. The Hessian is diagonally dominant by 1, so once no gradient exceeds
    ``tolerance``, every rating is within ``tolerance`` of the optimum.
    """
    graph = SwipeGraph(swipes.where(F.col("is_like").isNotNull()))
    if not graph.edge_count:
        return _build_ratings_report(
            graph,
            graph.users.select("node", *[F.lit(0.0).alias(name) for name in _RATINGS]),
        )
    hubs = list(get_hub_degrees(graph.users))
    adjacencies = {
        "choosiness": _build_decision_adjacency(graph, "dst", "src"),
        "appeal": _build_decision_adjacency(graph, "src", "dst"),
    }
    # Ratings with no supporting decisions stay null until the final report.
    ratings = graph.users.select(
        "node",
        F.when(F.col("out_degree") > 0, 0.0).alias("choosiness"),
        F.when(F.col("in_degree") > 0, 0.0).alias("appeal"),
    )
    # Predictions are invariant to a uniform shift, so centre the ratings at 0 to minimise the L2 penalty.
    next_mean = (F.sum("choosiness") + F.sum("appeal") - F.sum("step")) / (
        F.count("choosiness") + F.count("appeal")
    )

    def with_step(ratings: DataFrame, name: str) -> DataFrame:
        return _with_newton_step(
            ratings.select("node", *_RATINGS), name, adjacencies[name], hubs, tolerance
        )

    active, fixed = _RATINGS
    state = BucketedWorkingTable(
        with_step(ratings, active), "ratings", "node", adjacencies[active].buckets
    )
    while True:
        num_unconverged, mean = state.rows.agg(
            F.count_if("is_steep"), next_mean
        ).first()
        if (
            not num_unconverged
            and not with_step(state.rows, fixed).where("is_steep").count()
        ):
            return _build_ratings_report(graph, state.rows)
        ratings = state.rows.withColumns(
            {active: F.col(active) - F.col("step") - mean, fixed: F.col(fixed) - mean}
        )
        active, fixed = fixed, active
        state.update(with_step(ratings, active))


def _build_ratings_report(graph: SwipeGraph, ratings: DataFrame) -> DataFrame:
    return graph.users.join(ratings, "node").select(
        "user_id",
        F.col("out_degree").alias("decisions_made"),
        F.col("in_degree").alias("decisions_received"),
        *[
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("appeal", "choosiness")
        ],
    )


def _build_decision_adjacency(
    graph: SwipeGraph, sender: str, receiver: str
) -> Adjacency:
    """Build adjacency lists of decisions keyed by ``sender``, encoding each target as ``2 * receiver + liked``."""
    return Adjacency(
        graph.edges.select(
            sender, 2 * F.col(receiver) + F.col("liked").cast("long")
        ).toDF("src", "dst")
    )


def _with_newton_step(
    ratings: DataFrame,
    rating_col: str,
    adjacency: Adjacency,
    hubs: list[int],
    tolerance: float,
) -> DataFrame:
    """Add the Newton ``step`` for ``rating_col`` and an ``is_steep`` flag for gradients beyond ``tolerance``.

    Edges are not shuffled. Instead, each user's other rating is sent as a message to each neighbour's block.
    A hub's decisions are spread over all blocks, so its own rating is replicated to every block.
    """
    (other_col,) = set(_RATINGS) - {rating_col}
    blocks = adjacency.buckets
    neighbour_ratings = adjacency.with_targets(
        ratings.select(
            "node", F.col(other_col).alias("rating"), F.lit(False).alias("is_own")
        )
    )
    salts = F.sequence(
        F.lit(0), F.when(F.col("node").isin(hubs), blocks - 1).otherwise(0)
    )
    own_ratings = ratings.dropna(subset=rating_col).select(
        F.explode(salts), F.array(2 * F.col("node")), rating_col, F.lit(True)
    )
    messages = neighbour_ratings.union(own_ratings).mapInArrow(
        partial(_route_ratings, blocks, hubs), PARCEL
    )
    partial_sums = (
        adjacency.aligned(messages, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: _sum_gradient_terms(rating_col, table), _PARTIAL_SUMS_SCHEMA
        )
    )
    totals = (
        adjacency.aligned(partial_sums)
        .groupBy("node")
        .sum("excess", "variance")
        .toDF("node", "excess", "variance")
    )
    gradient = F.col(rating_col) + F.col("excess")
    step = clamp(F.coalesce(gradient / (1 + F.col("variance")), F.lit(0.0)), 1.0)
    joined = ratings.join(totals.hint("shuffle_hash"), "node", "left")
    return joined.select(
        *ratings.columns,
        step.alias("step"),
        (F.abs(gradient) > tolerance).alias("is_steep"),
    )


def _route_ratings(
    blocks: int, hubs: list[int], lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, sender_indices, targets in iter_edge_chunks(lists):
        sender, rating, is_own = (
            rows[name].to_numpy()[sender_indices]
            for name in ("node", "rating", "is_own")
        )
        node = targets // 2
        message_type = np.where(is_own, _OWN, targets % 2)
        yield pack_messages(
            (node + sender * np.isin(node, hubs)) % blocks,
            node,
            message_type,
            rating.view(np.int64),
        )


def _sum_gradient_terms(rating_col: str, messages: pa.Table) -> pa.Table:
    """Sum one block's contributions to each node's gradient (``excess``) and Hessian diagonal (``variance``)."""
    node, message_type, rating = unpack_messages(3, messages)
    rating, is_own, (node_idx, nodes) = (
        rating.view(float),
        message_type == _OWN,
        pd.factorize(node),
    )
    own_ratings = np.bincount(node_idx, rating * is_own)
    sign = 1 if rating_col == "appeal" else -1
    prob = ~is_own / (1 + np.exp(sign * (rating - own_ratings[node_idx])))
    residual = np.bincount(node_idx, prob - (message_type == _LIKE))
    variance = np.bincount(node_idx, prob * (1 - prob))
    return pa.table({"node": nodes, "excess": sign * residual, "variance": variance})

"""Enumerate and count directed triangles (cycles of three users).

Each triangle is found from its lowest-degree user, the *pivot*, by joining the pivot's outgoing and incoming edges.
Only edges to higher-degree neighbors are joined. Hubs have very few of these and no user has more than
sqrt(2 * edge count), so hubs are fully counted at no extra cost.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.graph.edges import IndexedGraph

_HASH_RANGE = 2**40
_INITIAL_SAMPLE_EDGES = 20_000


def _find_triangles(
    edges: DataFrame, first_edge_filter: Column | bool = True
) -> DataFrame:
    """Find cycles of the form ``pivot`` -> ``second`` -> ``third`` -> ``pivot``."""

    def select_edges(condition: Column, src_alias: str, dst_alias: str) -> DataFrame:
        return edges.filter(condition).select("src", "dst").toDF(src_alias, dst_alias)

    outgoing = select_edges(
        (F.col("src") > F.col("dst")) & first_edge_filter, "pivot", "second"
    )
    incoming = select_edges(F.col("src") < F.col("dst"), "third", "pivot")
    return outgoing.join(incoming, "pivot").join(
        select_edges(F.lit(True), "second", "third"), ["second", "third"], "semi"
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Return one row per cycle in which A likes B, B likes C and C likes A, with the smallest id as A."""
    graph = IndexedGraph(edges)
    vertex_cols = ("pivot", "second", "third")
    rotations = [
        F.array(*vertex_cols[offset:], *vertex_cols[:offset]) for offset in range(3)
    ]
    cycles = graph.with_ids(_find_triangles(graph.edges), *vertex_cols).select(
        F.least(*rotations).alias("cycle")
    )
    return cycles.select(*[F.col("cycle")[i] for i in range(3)]).toDF(
        "user_a", "user_b", "user_c"
    )


def estimate_triangles(edges: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Return exact user and edge counts and an unbiased estimate of the triangle count.

    Triangles are counted on a hash sample of the pivots' outgoing edges. The sample grows until its relative standard
    error is within ``relative_error``. If triangles are rare, it grows to the whole graph and the count is exact.
    """
    graph = IndexedGraph(
        edges.withColumn(
            "draw", F.pmod(F.xxhash64("src", "dst"), F.lit(_HASH_RANGE)) / _HASH_RANGE
        )
    )
    sample_rate = min(1.0, _INITIAL_SAMPLE_EDGES / max(graph.edge_count, 1))
    while True:
        counts_per_edge = (
            _find_triangles(graph.edges, F.col("draw") < sample_rate)
            .groupBy("pivot", "second")
            .count()
        )
        sample_count, sum_squares = (
            value or 0
            for value in counts_per_edge.agg(
                F.sum("count"), F.sum(F.col("count") ** 2)
            ).first()
        )
        error = (
            math.sqrt((1 - sample_rate) * sum_squares) / sample_count
            if sample_count
            else 1.0
        )
        if sample_rate == 1.0 or error <= relative_error:
            break
        sample_rate = min(
            1.0, sample_rate * min(100.0, 1.5 * (error / relative_error) ** 2)
        )
    return graph.users.agg(
        F.count("*").alias("users"),
        F.lit(graph.edge_count).cast("bigint").alias("edges"),
        F.lit(int(sample_count / sample_rate + 0.5)).cast("bigint").alias("triangles"),
    )

"""Graphs built from swipes and matches, and their compact integer-indexed representation."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import (
    has_distinct_users,
    is_non_self_like,
    unordered_pair,
)
from requited.operators.ordering import sort_with_sequence_id
from requited.session import temporary_settings
from requited.sources.scratch import WorkingTable, materialize_bucketed, materialize

# Edges are stored in one bucket per core, subject to these bucket size limits.
_MIN_BUCKET_EDGES = 100_000
_MAX_BUCKET_EDGES = 2_000_000


def like_edges(swipes: DataFrame) -> DataFrame:
    """Return the distinct edges where ``src`` has liked ``dst``, excluding self-likes."""
    return (
        swipes.filter(is_non_self_like())
        .select("user_id", "target_id")
        .toDF("src", "dst")
        .distinct()
    )


def match_edges(matches: DataFrame) -> DataFrame:
    """Return one edge per matched pair of users, excluding self-matches."""
    non_self_matches = matches.filter(F.col("user_a_id") != F.col("user_b_id"))
    return (
        non_self_matches.select(*unordered_pair("user_a_id", "user_b_id"))
        .toDF("src", "dst")
        .distinct()
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving any other columns."""
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reverse)),
        *edges.drop("src", "dst").columns,
    )


def alias_for_endpoint(nodes: DataFrame, end: str) -> DataFrame:
    """Rename columns for a join on edge column ``end``: ``node`` becomes ``<end>``, any other ``x`` ``<end>_x``."""
    return nodes.toDF(
        *[end if name == "node" else f"{end}_{name}" for name in nodes.columns]
    )


def degree() -> Column:
    """Return the total degree (in plus out) of a row of :attr:`IndexedGraph.users`."""
    return F.col("out_degree") + F.col("in_degree")


class Adjacency:
    """Adjacency lists for iterative jobs that send values along the same edges many times.

    The lists are bucketed by source into ``buckets`` buckets, so an iteration shuffles only the values and needs no
    broadcast. A hub's targets are split by hash into multiple lists of roughly ``list_length`` each.
    """

    def __init__(self, edges: DataFrame, list_length: int = 1000):
        edge_count = edges.count()
        cores = edges.sparkSession.sparkContext.defaultParallelism
        self.buckets = max(
            1,
            min(cores, edge_count // _MIN_BUCKET_EDGES),
            math.ceil(edge_count / _MAX_BUCKET_EDGES),
        )
        hubs = materialize(
            edges.groupBy("src").count().filter(F.col("count") > list_length), "hubs"
        )
        salt = F.pmod(F.xxhash64("dst"), F.ceil(F.col("count") / list_length))
        lists = (
            edges.join(hubs, "src", "left")
            .groupBy("src", salt)
            .agg(F.collect_list("dst").alias("targets"))
        )
        self._lists = self.store(
            self.aligned(lists.select(F.col("src").alias("node"), "targets")),
            "adjacency",
        )

    def aligned(self, rows: DataFrame, key: str = "node") -> DataFrame:
        """Repartition ``rows`` by ``key`` to match the bucketing of the adjacency lists."""
        return rows.repartition(self.buckets, key)

    def store(
        self, aligned_rows: DataFrame, label: str, key: str = "node"
    ) -> DataFrame:
        """Materialize a table with the same number of buckets as the adjacency lists."""
        return materialize_bucketed(aligned_rows, label, key, self.buckets)

    def with_targets(self, values: DataFrame) -> DataFrame:
        """Join each row of ``values`` to every ``targets`` list of its ``node``."""
        return self._lists.join(values.hint("shuffle_hash"), "node")

    def send(self, values: DataFrame) -> DataFrame:
        """Emit each row of ``values`` once per outgoing edge of its ``node``, keyed by the destination node."""
        return (
            self.with_targets(values)
            .withColumn("node", F.explode("targets"))
            .select(*values.columns)
        )


class IndexedGraph:
    """A graph whose user ids are replaced by integer node ids, which are far cheaper to shuffle and compare.

    ``users`` has ``node``, ``user_id``, ``out_degree`` and ``in_degree``; ``edges`` has ``src`` and ``dst``.
    Node ids are assigned in descending order of degree. Ties are broken by hash so that node ids do not follow the
    graph's topology, which the contraction algorithms rely on for their speed.
    """

    def __init__(self, edges: DataFrame):
        with temporary_settings(
            edges.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            edge_table = WorkingTable(edges, "edges")
        self.users = _assign_node_ids(_compute_degrees(edge_table.rows))
        key = _choose_shuffle_key(self.users)
        keyed_edges = edge_table.rows.dropna(subset=["src", "dst"]).withColumns(
            {end: key(end) for end in ("src", "dst")}
        )
        self._store_edges(keyed_edges, key, edge_table)

    def _store_edges(
        self, keyed_edges: DataFrame, key: Callable[[str], Column], table: WorkingTable
    ) -> None:
        node_ids = self.users.select(key("user_id"), "node")
        indexed = keyed_edges.join(node_ids.toDF("src", "from_node"), "src").join(
            node_ids.toDF("dst", "to_node"), "dst"
        )
        table.update(
            indexed.drop("src", "dst").withColumnsRenamed(
                {"from_node": "src", "to_node": "dst"}
            )
        )
        self.edges = table.rows
        self.edge_count = table.count

    def with_ids(self, rows: DataFrame, *column_names: str) -> DataFrame:
        """Replace the node ids in the given columns with user ids."""
        result = rows
        for name in column_names:
            ids = self.users.select(
                F.col("node").alias(name), F.col("user_id").alias("_id")
            )
            result = (
                result.join(ids, name)
                .withColumn(name, F.col("_id"))
                .select(*rows.columns)
            )
        return result

    def named_groups(
        self, labels: DataFrame, id_column: str, size_column: str
    ) -> DataFrame:
        """Return each user with their group's smallest user id and size. A node without a ``label`` is a singleton."""
        labelled = self.users.join(labels, "node", "left").select(
            "user_id", F.coalesce("label", "node").alias("label")
        )
        members = materialize(labelled, "members")
        groups = members.groupBy("label").agg(
            F.min("user_id").alias(id_column), F.count("*").alias(size_column)
        )
        return members.join(materialize(groups, "groups"), "label").drop("label")


class SwipeGraph(IndexedGraph):
    """A graph with one edge from each user to each other user they swiped on, ``liked`` if any such swipe is a like.

    User ids are replaced by shuffle keys before swipes are aggregated, to avoid shuffling or storing them per edge.
    """

    def __init__(self, swipes: DataFrame):
        swipes = swipes.filter(has_distinct_users())
        ids = materialize(
            swipes.select(
                F.explode(F.array("user_id", "target_id")).alias("id")
            ).distinct(),
            "ids",
        )
        key = _choose_shuffle_key(ids.toDF("user_id"))
        pairs = swipes.groupBy(
            key("user_id").alias("src"), key("target_id").alias("dst")
        )
        edge_table = WorkingTable(
            pairs.agg(F.bool_or(F.col("is_like").eqNullSafe(True)).alias("liked")),
            "edges",
        )
        degrees = _compute_degrees(edge_table.rows).join(
            ids, F.col("user_id") == key("id")
        )
        self.users = _assign_node_ids(
            degrees.withColumn("user_id", F.col("id")).drop("id")
        )
        self._store_edges(edge_table.rows, key, edge_table)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("end", "user_id")
    )
    return endpoints.groupBy("user_id").agg(
        F.count_if(F.col("end") == 0).alias("out_degree"),
        F.count_if(F.col("end") == 1).alias("in_degree"),
    )


def _assign_node_ids(degrees: DataFrame) -> DataFrame:
    order = [degree().desc(), F.xxhash64("user_id"), "user_id"]
    return sort_with_sequence_id(degrees, order).select(
        F.col("_serial").alias("node"), *degrees.columns
    )


def _choose_shuffle_key(users: DataFrame) -> Callable[[str], Column]:
    """Return the function that maps a user id to its shuffle key: its hash, or the id itself if any hashes collide."""
    return (
        F.xxhash64
        if users.groupBy(F.xxhash64("user_id")).count().filter("count > 1").isEmpty()
        else F.col
    )

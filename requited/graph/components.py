"""Connected and strongly connected components, in a number of iterations logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.graph.edges import IndexedGraph, alias_for_endpoint, add_reverse_edges
from requited.sources.scratch import AccumulatingTable, WorkingTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each user's ``component_id`` (its smallest user id) and ``component_size``, ignoring edge direction."""
    graph = IndexedGraph(edges)
    return graph.named_groups(
        component_labels(graph.edges), "component_id", "component_size"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return every ``node`` of a materialized edge table, with the smallest node of its component as ``label``.

    Repeatedly merges each node with its smallest neighbour and contracts the resulting trees, until no edges remain.
    """
    roots = _merge_with_min_neighbours(edges)
    labels = roots.toDF("node", "label")
    remaining = WorkingTable(_contract_edges(edges, roots), "uncontracted")
    while remaining.count:
        roots = _merge_with_min_neighbours(remaining.rows)
        labels = labels.join(roots.toDF("label", "root"), "label", "left")
        labels = labels.select("node", F.coalesce("root", "label").alias("label"))
        remaining.update(_contract_edges(remaining.rows, roots))
    return labels


def _merge_with_min_neighbours(edges: DataFrame) -> DataFrame:
    return _compress_paths(
        add_reverse_edges(edges)
        .groupBy("src")
        .agg(F.least("src", F.min("dst")))
        .toDF("node", "root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        edges.join(alias_for_endpoint(roots, "src"), "src")
        .join(alias_for_endpoint(roots, "dst"), "dst")
        .filter(F.col("src_root") != F.col("dst_root"))
        .select(
            F.least("src_root", "dst_root").alias("src"),
            F.greatest("src_root", "dst_root").alias("dst"),
        )
        .distinct()
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, which halves all paths with each join."""
    forest = WorkingTable(parents, "forest", moved=F.count("*"))
    while forest.measured["moved"]:
        pointers = forest.rows.select("node", "root")
        jumped = pointers.toDF("node", "parent").join(
            pointers.toDF("parent", "root"), "parent"
        )
        forest.update(jumped, moved=F.count_if(F.col("parent") != F.col("root")))
    return forest.rows.select("node", "root")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of each user's strongly connected component.

    Each pass finds every node's smallest ancestor and smallest descendant. If they are equal, that node is the
    component label. Otherwise, an edge whose endpoints differ in either value lies on no cycle and is dropped, and
    the remaining edges go to the next pass. The highest-degree user has the smallest node id, so the giant component
    is resolved in the first pass.
    """
    graph = IndexedGraph(edges)
    resolved = AccumulatingTable(edges.sparkSession, "strong-components")
    remaining = WorkingTable(_trim_sources_and_sinks(graph.edges), "undecided")
    while True:
        reachability = _min_reachable_nodes(remaining.rows)
        is_resolved = F.col("upstream") == F.col("downstream")
        resolved.add(
            reachability.filter(is_resolved).select(
                "node", F.col("upstream").alias("label")
            )
        )
        regions = reachability.filter(~is_resolved).select(
            "node", F.struct("upstream", "downstream").alias("region")
        )
        unresolved_edges = remaining.rows.join(
            alias_for_endpoint(regions, "src"), "src"
        ).join(alias_for_endpoint(regions, "dst"), "dst")
        remaining.update(
            unresolved_edges.filter(F.col("src_region") == F.col("dst_region")).select(
                "src", "dst"
            )
        )
        remaining.update(_trim_sources_and_sinks(remaining.rows))
        if not remaining.count:
            return graph.named_groups(resolved.read(), "component_id", "component_size")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or zero out-degree."""
    internal_nodes = materialize(
        edges.select("src").distinct().intersect(edges.select("dst").distinct()),
        "passable",
    )
    return edges.join(internal_nodes.toDF("dst"), "dst", "semi").join(
        internal_nodes, "src", "semi"
    )


def _min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's smallest ancestor and descendant, searching the graph and its transpose at the same time."""
    forward = edges.select(F.col("src") * 2, F.col("dst") * 2)
    combined_edges = forward.union(
        edges.select(F.col("dst") * 2 + 1, F.col("src") * 2 + 1)
    ).toDF("src", "dst")
    nodes = combined_edges.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    metrics = {"changes": F.count_if("changed")}
    state = WorkingTable(
        nodes.withColumns({"label": F.col("node"), "changed": F.lit(True)}),
        "reach",
        **metrics
    )
    while state.measured["changes"]:
        labels = state.rows.select("node", "label")
        frontier = state.rows.filter("changed").select(
            F.col("node").alias("src"), "label"
        )
        messages = combined_edges.join(frontier, "src").select(
            F.col("dst").alias("node"), "label"
        )
        # Pointer jumping: whatever reaches a node's label also reaches the node, so long chains converge quickly.
        shortcuts = (
            labels.toDF("node", "via")
            .join(labels.toDF("via", "label"), "via")
            .drop("via")
        )
        current_labels = labels.withColumn("held", F.col("label"))
        candidates = current_labels.unionByName(
            messages.union(shortcuts), allowMissingColumns=True
        )
        changed = (F.min("label") < F.min("held")).alias("changed")
        state.update(
            candidates.groupBy("node").agg(F.min("label").alias("label"), changed),
            **metrics
        )
    is_forward = F.col("node") % 2 == 0
    label = F.shiftright("label", 1)
    min_labels = state.rows.groupBy(F.shiftright("node", 1).alias("original")).agg(
        F.min(F.when(is_forward, label)), F.min(F.when(~is_forward, label))
    )
    state.update(min_labels.toDF("node", "upstream", "downstream"))
    return state.rows

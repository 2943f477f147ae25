"""Node-to-community edge counts, which stay in their partitions while nodes move between communities."""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.graph.edges import Adjacency
from requited.graph.parcels import (
    PARCEL,
    iter_edge_chunks,
    pack_messages,
    unpack_messages,
)
from requited.sources.scratch import materialize

_MOVE_SCHEMA = "node long, home long, wish long, wish_gain double, gain double"
# Message fields: node, community label, the node's link count to the community, membership, and community volume.
_NUM_MESSAGE_ARRAYS = 5


class PoolLinks:
    """Link counts from each node to each community. ``nodes`` has each node's ``degree`` and community ``label``.

    Counts are computed once and stored in blocks partitioned by node; a hub's are spread across blocks by community.
    After that, only the edges of moved nodes and the volumes of their communities are shuffled.
    """

    def __init__(
        self,
        nodes: DataFrame,
        adjacency: Adjacency,
        hubs: dict[int, int],
        total_volume: float,
    ):
        self._adjacency = adjacency
        self._hubs = hubs
        self._total_volume = total_volume
        volumes = materialize(
            nodes.groupBy("label").agg(F.sum("degree").alias("volume")), "volumes"
        )
        members = nodes.selectExpr("node", "label", "1L AS sign").join(
            volumes.hint("shuffle_hash"), "label"
        )
        link_counts = (
            self._parcels(adjacency.with_targets(members))
            .groupBy("block")
            .applyInArrow(_count_links, PARCEL)
        )
        self._blocks = adjacency.store(link_counts, "pool-links", "block")

    def choices(self, moves: DataFrame | None) -> DataFrame:
        """Return nodes that would gain by leaving ``home``, with their best community (``wish``) and its ``wish_gain``.

        A hub gets one such row per block. Null-node rows sum the ``gain`` of all nodes in their current communities.
        ``moves`` holds the nodes that have moved from ``origin`` to another ``label`` since the links were counted.
        """
        choose_moves = partial(_choose_best_moves, self._hubs, self._total_volume)
        blocks = self._blocks.groupBy("block")
        if moves is None:
            return blocks.applyInArrow(lambda links: choose_moves(links), _MOVE_SCHEMA)
        changes = self._parcels(self._changes(moves)).groupBy("block")
        return blocks.cogroup(changes).applyInArrow(
            lambda links, deltas: choose_moves(links, deltas), _MOVE_SCHEMA
        )

    def _changes(self, moves: DataFrame) -> DataFrame:
        deltas = moves.selectExpr(
            "node", "degree", "stack(2, origin, -1L, label, 1L) AS (label, sign)"
        )
        deltas = self._adjacency.aligned(deltas, "label")
        volume_deltas = deltas.groupBy("label").agg(
            F.expr("sum(sign * degree) AS growth")
        )
        communities = self._pools.join(
            volume_deltas.hint("shuffle_hash"), "label"
        ).withColumn("volume", F.expr("volume + growth"))
        membership_updates = deltas.drop("degree").join(
            communities.select("label", "volume").hint("shuffle_hash"), "label"
        )
        # Subtracting the block count gives a negative sentinel id that maps to the same block but is not a real node.
        sentinel_ids = F.transform(
            "blocks", lambda block: block - self._adjacency.buckets
        )
        volume_updates = communities.select(
            "label", "volume", sentinel_ids.alias("targets")
        )
        volume_updates = volume_updates.withColumns(
            {"node": F.expr("-1L"), "sign": F.expr("0L")}
        )
        return self._adjacency.with_targets(membership_updates).unionByName(
            volume_updates
        )

    @cached_property
    def _pools(self) -> DataFrame:
        """Each community's volume when the links were counted, and the blocks to update when it changes."""
        block_volumes = self._blocks.mapInArrow(
            _extract_community_volumes, "label long, volume long, block long"
        )
        communities = self._adjacency.aligned(block_volumes, "label").groupBy(
            "label", "volume"
        )
        return self._adjacency.store(
            communities.agg(F.collect_list("block").alias("blocks")),
            "pool-blocks",
            "label",
        )

    def _parcels(self, lists: DataFrame) -> DataFrame:
        messages = lists.mapInArrow(
            partial(
                _emit_membership_updates, self._adjacency.buckets, list(self._hubs)
            ),
            PARCEL,
        )
        return self._adjacency.aligned(messages, "block")


def _emit_membership_updates(
    blocks: int, hubs: list[int], lists: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit messages to each node and its targets recording that it joined (``sign`` 1) or left (-1) a community."""
    for chunk, row_idx, targets in iter_edge_chunks(lists):
        node, row_idx = np.append(targets, chunk["node"].to_numpy()), np.append(
            row_idx, np.arange(len(chunk))
        )
        label, sign, volume = (
            chunk[name].to_numpy()[row_idx] for name in ("label", "sign", "volume")
        )
        is_self = np.arange(len(node)) >= len(targets)
        yield pack_messages(
            (node + label * np.isin(node, hubs)) % blocks,
            node,
            label,
            sign * ~is_self,
            sign * is_self,
            volume,
        )


def _aggregate_messages(*parcels: pa.Table) -> list[np.ndarray]:
    """Aggregate messages into one entry per node and community that the node belongs to or links to.

    Entries are sorted by node, then community. Each community takes the volume from its last message.
    """
    node, label, links, membership, volume = unpack_messages(
        _NUM_MESSAGE_ARRAYS, *parcels
    )
    label_idx, labels = pd.factorize(label, sort=True)
    last_idx = np.zeros(len(labels), np.int64)
    np.maximum.at(last_idx, label_idx, np.arange(len(label_idx)))
    key = pd.factorize(node, sort=True)[0] * len(labels) + label_idx
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    links = np.add.reduceat(links[order], starts)
    membership = np.add.reduceat(membership[order], starts)
    is_nonempty = (links > 0) | (membership > 0)
    entry_idx = order[starts[is_nonempty]]
    return [
        node[entry_idx],
        label[entry_idx],
        links[is_nonempty],
        membership[is_nonempty],
        volume[last_idx][label_idx[entry_idx]],
    ]


def _count_links(parcels: pa.Table) -> pa.Table:
    entries = _aggregate_messages(parcels)
    return pa.Table.from_batches(
        [pack_messages(np.full(len(entries[0]), parcels["block"][0].as_py()), *entries)]
    )


def _extract_community_volumes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch["block"].to_pylist()):
            _, label, _, _, volume = unpack_messages(
                _NUM_MESSAGE_ARRAYS, batch.slice(row_idx, 1)
            )
            labels, first_idx = np.unique(label, return_index=True)
            yield pa.record_batch(
                {
                    "label": labels,
                    "volume": volume[first_idx],
                    "block": np.full(len(first_idx), block),
                }
            )


def _choose_best_moves(
    hubs: dict[int, int], total_volume: float, *parcels: pa.Table
) -> pa.Table:
    """Compute :meth:`PoolLinks.choices` for one block. Ties between communities go to the largest label."""
    node, label, links, membership, volume = _aggregate_messages(*parcels)
    is_first = np.diff(node, prepend=-1) != 0
    is_member = membership > 0
    starts = np.flatnonzero(is_first)
    node_idx = np.cumsum(is_first) - 1
    nodes = node[starts]
    degrees = np.add.reduceat(links, starts)
    is_hub = np.isin(nodes, list(hubs))
    degrees[is_hub] = [hubs[hub] for hub in nodes[is_hub]]

    degree = degrees[node_idx].astype(float)
    gain = links * total_volume - degree * (volume - is_member * degree)
    best_gain = np.maximum.reduceat(gain, starts)
    best_label = np.maximum.reduceat(
        np.where(gain == best_gain[node_idx], label, -1), starts
    )
    current_label = np.maximum.reduceat(np.where(is_member, label, -1), starts)
    choices = pa.table(
        {
            "node": nodes,
            "home": current_label,
            "wish": best_label,
            "wish_gain": best_gain,
        }
    ).filter(is_hub | (best_label != current_label))
    return pa.concat_tables(
        [choices, pa.table({"gain": [gain[is_member].sum()]})],
        promote_options="default",
    )

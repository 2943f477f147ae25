"""Packing of per-edge messages into compressed arrays, which are far smaller to shuffle than one row per message."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from requited.graph.edges import degree
from requited.schemas import BYTES, LONG, columns

PARCEL = columns(block=LONG, size=LONG, content=BYTES)

# Messages to a node whose degree exceeds this are spread across all blocks.
HUB_DEGREE = 100_000
_EDGES_AT_A_TIME = 1_000_000


def get_hub_degrees(users: DataFrame) -> dict[int, int]:
    """Return a node-to-degree mapping for the few nodes that have too many edges for one block."""
    return dict(users.filter(degree() > HUB_DEGREE).select("node", degree()).collect())


def iter_edge_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of rows with ``targets``, along with the row index and target of every edge."""
    for chunk in _chunk_adjacency_lists(batches):
        lengths = pc.list_value_length(chunk["targets"]).to_numpy()
        yield chunk, np.repeat(np.arange(len(chunk)), lengths), pc.list_flatten(
            chunk["targets"]
        ).to_numpy()


def _chunk_adjacency_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, edge_count = [], 0
    for batch in batches:
        for offset in range(0, len(batch), 500):
            buffer.append(batch.slice(offset, 500))
            edge_count += len(buffer[-1]["targets"].flatten())
            if edge_count >= _EDGES_AT_A_TIME:
                yield pa.Table.from_batches(buffer)
                buffer, edge_count = [], 0
    if edge_count:
        yield pa.Table.from_batches(buffer)


def pack_messages(
    blocks: np.ndarray, nodes: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Pack arrays of 64-bit integers into one ``PARCEL`` row per block.

    Node ids are sorted and delta-encoded, and all arrays are split into byte planes, because that compresses best.
    """
    order = np.argsort(nodes)
    order = order[
        np.argsort(
            blocks[order].astype(np.min_scalar_type(blocks.max())), kind="stable"
        )
    ]
    records = []
    for indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        arrays = np.stack(
            [np.diff(nodes[indices], prepend=0), *[value[indices] for value in values]]
        )
        byte_planes = np.ascontiguousarray(
            arrays.view(np.uint8).reshape(len(arrays), -1, 8).swapaxes(1, 2)
        ).ravel()
        content = pa.compress(byte_planes, "zstd", asbytes=True)
        records.append(
            {
                "block": int(blocks[indices[0]]),
                "size": byte_planes.size,
                "content": content,
            }
        )
    return pa.RecordBatch.from_pylist(records)


def unpack_messages(num_arrays: int, *tables: pa.Table) -> np.ndarray:
    """Decode the node and value arrays from tables of ``PARCEL`` rows, preserving table order."""
    records = [record for table in tables for record in table.to_pylist()]
    arrays = np.zeros(
        (num_arrays, sum(record["size"] for record in records) // (8 * num_arrays)),
        np.int64,
    )
    end = 0
    for record in records:
        byte_planes = np.frombuffer(
            pa.decompress(record["content"], record["size"], "zstd"), np.uint8
        )
        byte_planes = byte_planes.reshape(num_arrays, 8, -1)
        start, end = end, end + byte_planes.shape[2]
        for array_idx, byte_idx in zip(*np.nonzero(byte_planes.max(axis=2))):
            arrays[array_idx, start:end].view(np.uint8)[byte_idx::8] = byte_planes[
                array_idx, byte_idx
            ]
        arrays[0, start:end] = np.cumsum(arrays[0, start:end])
    return arrays

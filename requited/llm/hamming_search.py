"""Exact Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into partitions, each with a threshold ``t >= -1``, such that the ``t + 1`` values sum to ``d + 1``.
Two fingerprints within distance ``d`` then differ by at most ``t`` bits in at least one partition. Every fingerprint
is indexed by its value in each partition, and probes the values within its own thresholds.

Correlated bits are grouped together, so a fingerprint's value is frequent in some partitions and rare in others.
Dynamic programming over estimated candidate counts then assigns high thresholds where the value is rare, and -1 (no
probe) where it is frequent. The estimates only affect performance: any valid allocation finds every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import sum_vectors
from requited.llm.words import mix64
from requited.sources.scratch import AccumulatingTable, WorkingTable, materialize

_BITS = 64
# Maximum width of a slice. Bit partitions are split into slices, and value counts are collected per slice.
_SLICE_BITS = 11
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 16
_CHUNK_ROWS = 2048
_ENTRY_SCHEMA = (
    "bucket long, free_bits long, fingerprint long, indexed boolean, probing boolean"
)


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    max_bucket_rows: int = 512,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` has one column of distinct longs. ``num_partitions`` is the number of bit partitions and
    defaults to the lowest-cost choice for the row count. Buckets larger than ``max_bucket_rows`` are repeatedly split
    on their remaining bits using the pigeonhole principle, so no task compares all pairs in a large cluster of near
    duplicates. Each bucket emits a spanning forest instead of all its matching pairs.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    plan = ProbePlan.fit(fingerprints_df, max_distance, num_partitions)
    entries_df = fingerprints_df.mapInArrow(plan.entries, _ENTRY_SCHEMA)
    free_masks = {~_bitmask(bits) for bits in plan.partitions}
    edges = AccumulatingTable(fingerprints_df.sparkSession, "links")
    while True:
        bucket_sizes_df = (
            entries_df.filter(F.bit_count("free_bits") > max_distance)
            .groupBy("bucket")
            .count()
        )
        skewed_buckets = WorkingTable(
            bucket_sizes_df.filter(F.col("count") > max_bucket_rows).select("bucket"),
            "crowded",
        )
        if not skewed_buckets.count:
            edges.add(_verify_candidates(entries_df, max_distance))
            return edges.read()
        edges.add(
            _verify_candidates(
                entries_df.join(skewed_buckets.rows, "bucket", "anti"), max_distance
            )
        )
        submasks = {
            mask: _split_mask_round_robin(mask, max_distance + 1) for mask in free_masks
        }
        entries_df = materialize(
            _split_buckets(
                entries_df.join(skewed_buckets.rows, "bucket", "semi"), submasks
            ),
            "subdivided",
        )
        free_masks = {
            mask & ~submask for mask in free_masks for submask in submasks[mask]
        }


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Build evenly sized partitions by greedily adding the unassigned bit most correlated with the current group."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(_BITS))
    unassigned, groups = list(range(_BITS)), []
    for slots in np.array_split(np.arange(_BITS), num_partitions):
        group: list[int] = []
        while len(group) < len(slots):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that guarantee full recall.

    ``costs`` is indexed by ``[partition, threshold + 1, row]`` and the result by ``[partition, row]``.
    """
    num_partitions, num_choices, num_rows = costs.shape
    # min_costs[budget] is the minimum cost of allocating that many threshold increments to the partitions seen so far.
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_choices)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
    allocation = np.zeros((num_partitions, num_rows), np.int64)
    allocation[0] = num_choices - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            allocation[0], np.arange(num_rows)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and fixed-size lookup tables for estimating candidate counts.

    ``shares[p][s][distance, value]`` is the fraction of fingerprints at that Hamming distance from ``value`` in slice
    ``s`` of partition ``p``.
    """

    total: float
    max_distance: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls,
        fingerprints_df: DataFrame,
        max_distance: int,
        num_partitions: int | None = None,
    ) -> "ProbePlan":
        """Fit a plan in two passes over all fingerprints: bit correlations, then value counts per slice."""
        total, correlation = _bit_correlation(fingerprints_df)
        groups = group_correlated_bits(
            correlation, num_partitions or _optimal_partition_count(total, max_distance)
        )
        slices = [bits for group in groups for bits in _split_bit_group(group)]

        def count_slice_values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            bits = _unpack_bits(batch[0].to_numpy())
            yield np.concatenate(
                [
                    np.bincount(
                        _bits_to_int(bits, bit_slice), minlength=1 << _SLICE_BITS
                    )
                    for bit_slice in slices
                ]
            )

        counts = sum_vectors(
            fingerprints_df, count_slice_values, len(slices) << _SLICE_BITS
        ).reshape(len(slices), -1)
        slice_freqs = iter(counts / max(total, 1))
        distributions = [
            [
                _distance_distribution(next(slice_freqs), max_distance)
                for _ in _split_bit_group(group)
            ]
            for group in groups
        ]
        return cls(total, max_distance, groups, distributions)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute each fingerprint's thresholds, assuming the slices of a partition are independent."""
        bits = _unpack_bits(fingerprints)
        radii = range(self.max_distance + 1)
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for cost, group, tables in zip(costs, self.partitions, self.shares):
            pmf, *other_pmfs = [
                table[:, _bits_to_int(bits, bit_slice)]
                for bit_slice, table in zip(_split_bit_group(group), tables)
            ]
            for other_pmf in other_pmfs:
                pmf = np.stack(
                    [
                        (pmf[radius::-1] * other_pmf[: radius + 1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            # The exact-match probe shares a row with the index entry, so it adds no shuffle cost.
            probe_counts = np.array(
                [[_hamming_ball_size(len(group), radius) - 1] for radius in radii]
            )
            cost[1:] = self.total * np.cumsum(pmf, axis=0) + _PROBE_COST * probe_counts
        return allocate_thresholds(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield index entries and probes, bucketed by bit partition and value."""
        for batch in batches:
            for offset in range(0, len(batch), _CHUNK_ROWS):
                fingerprints = batch[0].to_numpy()[offset : offset + _CHUNK_ROWS]
                for group, thresholds in zip(
                    self.partitions, self.thresholds(fingerprints)
                ):
                    yield _build_entries(group, fingerprints, 0, thresholds >= 0)
                    for radius in range(1, thresholds.max() + 1):
                        yield _build_entries(
                            group, fingerprints[thresholds >= radius], radius, True
                        )


def _build_entries(
    group: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
    is_probe: np.ndarray | bool,
) -> pa.RecordBatch:
    flip_masks = np.array(
        [_bitmask(bits) for bits in combinations(group, radius)], np.int64
    )
    values = ((fingerprints & _bitmask(group))[:, None] ^ flip_masks).ravel()
    return pa.record_batch(
        {
            "bucket": mix64(values.view(np.uint64)).view(np.int64) ^ _bitmask(group),
            "free_bits": np.full(len(values), ~_bitmask(group), np.int64),
            "fingerprint": np.repeat(fingerprints, len(flip_masks)),
            "indexed": np.full(len(values), radius == 0),
            "probing": np.full(len(values), is_probe),
        }
    )


def _bitmask(positions) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << 63) if bit == 63 else 1 << int(bit) for bit in positions)


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_bit_group(group: np.ndarray) -> list[np.ndarray]:
    return np.array_split(group, ceil(len(group) / _SLICE_BITS))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _distance_distribution(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Convert relative value frequencies to the fraction of fingerprints at each distance from each value."""
    table = np.zeros((max_distance + 1, len(frequencies)))
    table[0] = frequencies
    for bit in range(_SLICE_BITS):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ (1 << bit)]
    return table


def _bit_correlation(fingerprints_df: DataFrame) -> tuple[float, np.ndarray]:
    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = _unpack_bits(batch[0].to_numpy()).astype(float)
        yield np.append(bits.T @ bits, len(bits))

    *cooccurrences, total = sum_vectors(
        fingerprints_df, compute_moments, _BITS * _BITS + 1
    )
    joint_probs = np.reshape(cooccurrences, (_BITS, _BITS)) / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal() + 1e-12)
    return total, covariance / np.outer(stddev, stddev)


def _optimal_partition_count(num_fingerprints: float, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but produce fewer false positives, which pays off in a large corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = _BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), num_partitions)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _split_mask_round_robin(mask: int, num_splits: int) -> list[int]:
    bits = [bit for bit in range(_BITS) if mask >> bit & 1]
    return [_bitmask(bits[offset::num_splits]) for offset in range(num_splits)]


def _split_buckets(entries_df: DataFrame, submasks: dict[int, list[int]]) -> DataFrame:
    """Replicate each entry to one bucket per submask of its free bits. Matches agree on at least one submask."""
    map_entries = [
        (F.lit(free_mask).cast("long"), F.lit(masks).cast("array<long>"))
        for free_mask, masks in submasks.items()
    ]
    exploded_df = entries_df.withColumn(
        "piece", F.explode(F.create_map(*chain(*map_entries))[F.col("free_bits")])
    )
    submask = F.col("piece")
    bucket = F.xxhash64("bucket", submask, submask.bitwiseAND(F.col("fingerprint")))
    return exploded_df.withColumns(
        {"bucket": bucket, "free_bits": submask.bitwiseXOR(F.col("free_bits"))}
    ).drop("piece")


def _verify_candidates(entries_df: DataFrame, max_distance: int) -> DataFrame:
    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            buckets = rows["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            carryover = [rows[last_bucket_start:]]
            yield _spanning_forest(
                *_find_close_pairs(rows[:last_bucket_start], max_distance)
            )
        for rows in carryover:
            yield _spanning_forest(*_find_close_pairs(rows, max_distance))

    sorted_df = (
        entries_df.drop("free_bits")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return sorted_df.mapInArrow(verify_buckets, "src long, dst long")


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within ``max_distance``, comparing each probe with the smaller fingerprints indexed in its bucket.

    A pair with a larger fingerprint is found by that fingerprint's own probes.
    """
    buckets, fingerprints, is_indexed, is_probe = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    index = fingerprints[is_indexed]
    probes = fingerprints[is_probe]
    cursors = np.searchsorted(buckets[is_indexed], buckets[is_probe])
    stops = (np.cumsum(is_indexed) - is_indexed)[is_probe]
    matches = [(probes[:0], probes[:0])]
    while (has_more := cursors < stops).any():
        probes = probes[has_more]
        cursors = cursors[has_more]
        stops = stops[has_more]
        is_match = (
            np.bitwise_count((probes ^ index[cursors]).view(np.uint64)) <= max_distance
        )
        matches.append((probes[is_match], index[cursors[is_match]]))
        cursors += 1
    return tuple(map(np.concatenate, zip(*matches)))


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to its root, the smallest in its connected component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"src": nodes[is_child], "dst": nodes[roots[is_child]]})

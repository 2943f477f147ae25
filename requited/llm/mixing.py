"""Mix sources according to target weights, producing shuffled shards of fixed-length blocks.

Each source's documents are concatenated in a seeded random order and split into blocks of words. Each output shard
samples its per-source slot counts from a multinomial distribution. A source's slots are numbered across all shards,
and a pseudorandom permutation, rekeyed every epoch, maps that number to a block index. Slots and blocks are then
joined on the index. There is no global sort, and no step funnels an entire source through a single task.

Partial blocks occur only at the end of a source and at the end of its sample. Each source therefore meets its target
word count exactly, and no block is repeated until every other block in its source has been sampled.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited.llm.frames import map_text_chunks
from requited.llm.words import (
    HASH_MULTIPLIER,
    Words,
    chunk_texts,
    indices_within_groups,
    mix64,
)
from requited.operators.joins import null_safe_join
from requited.sources.scratch import WorkingTable, materialize

# Sampling a shard needs an entry for every source, so the source table is held in memory and broadcast.
MAX_SOURCES = 100_000

_DOCUMENTS_PER_STRETCH = 100_000
_SHARDS_PER_RUN = 64
_FEISTEL_ROUNDS = 4
_SLOTS = (
    "shard long, slot long, source_number long, epoch long, block long, n_words long"
)


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct ``source`` values, sorted by code point with null last."""
    return [row.source for row in _collect_per_source(docs.select("source").distinct())]


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    caps = max_epochs * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum()) * weights / (uncapped_weight or 1),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking to bring the result into range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        low_mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & low_mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right * HASH_MULTIPLIER + keys[pending] + round_index) & low_mask
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class ShardSampler:
    """Assigns blocks to shard slots, given each source's total (``sizes``) and sampled (``taken``) word counts.

    Each shard can be computed independently. Shards are grouped into runs, and each run gets a proportional share of
    every source's slots. Within a run, a shard samples in proportion to the remaining quotas, so randomness affects
    which shard a block lands in but not the per-source totals.
    """

    sizes: np.ndarray
    taken: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def _blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.taken, np.maximum(self.sizes, 1))
        return epochs * self._blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return math.ceil(self._quotas.sum() / self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards combined, and for this shard."""
        run_start = shard - shard % _SHARDS_PER_RUN
        run_end = min(run_start + _SHARDS_PER_RUN, self.shards)
        allocated = self._quotas * run_start // self.shards
        limit = self._quotas * run_end // self.shards
        rng = np.random.default_rng([self.seed, 0, run_start])
        counts = np.zeros_like(allocated)
        for shard_index in range(run_start, shard + 1):
            allocated = allocated + counts
            counts = np.zeros_like(allocated)
            shard_size = (limit - allocated).sum() // (run_end - shard_index)
            while unfilled := shard_size - counts.sum():
                remaining = limit - allocated - counts
                counts += np.minimum(
                    rng.multinomial(unfilled, remaining / remaining.sum()), remaining
                )
        return allocated, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        allocated, counts = self.source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        epochs, positions = np.divmod(
            allocated[sources] + indices_within_groups(counts), self._blocks[sources]
        )
        sizes = self.sizes[sources]
        remaining_words = (
            np.minimum(sizes, self.taken[sources] - epochs * sizes)
            - positions * self.block_words
        )
        keys = np.full(len(sources), self.seed, np.uint64)
        for key_part in (sources, epochs):
            keys = mix64(keys * HASH_MULTIPLIER + key_part.astype(np.uint64) + 1)
        # Keep a source's trailing partial block last, so that all preceding slots are full.
        full_blocks = sizes // self.block_words
        blocks = positions.copy()
        is_full = positions < full_blocks
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, 1, shard]).permutation(
                    len(sources)
                ),
                "source_number": sources,
                "epoch": epochs,
                "block": blocks,
                "n_words": np.minimum(remaining_words, self.block_words),
            }
        )


class Mixture:
    """A data mixture with ``scale`` times the word count of ``docs``, allocated to each ``source`` by ``weights``.

    No word is sampled more than ``ceil(max_epochs)`` times; if the requested size would exceed the cap, the mixture
    is smaller. Null is treated as a regular source, and sources without a weight contribute nothing. Duplicate rows
    count as separate documents, and texts with no words occupy no space. The result depends on the input rows and
    ``seed`` but is independent of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float],
        scale: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 1024,
        shard_blocks: int = 4096,
        seed: int = 0,
    ):
        if (
            min(block_words, shard_blocks) < 1
            or min(scale, max_epochs, seed, *weights.values()) < 0
        ):
            raise ValueError(
                "block and shard sizes must be positive, and no other number negative"
            )
        self._spark = docs.sparkSession
        self._block_words = block_words
        word_count = map_text_chunks(_count_words, "long")
        sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._docs = docs.select(
            "doc_id",
            "source",
            "text",
            word_count.alias("size"),
            sort_key.alias("order"),
        )
        sizes_table = WorkingTable(self._docs.drop("text"), "sizes")
        self._sizes = sizes_table.rows
        self._stretch_bits = max(
            8, (sizes_table.count // _DOCUMENTS_PER_STRETCH).bit_length()
        )

        totals = _collect_per_source(
            self._sizes.groupBy("source").agg(F.sum("size").alias("size"))
        )
        names = [row.source for row in totals]
        sizes = np.array([row.size for row in totals], np.int64)
        source_weights = np.array([weights.get(name, 0) for name in names], float)
        targets = compute_capped_targets(
            sizes, source_weights, scale * sizes.sum(), max_epochs
        )
        self._draws = ShardSampler(
            sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
        )
        source_columns = {
            "source": pa.array(names, pa.string()),
            "source_size": sizes,
            "target": targets,
        }
        self._sources = F.broadcast(
            self._spark.createDataFrame(
                pa.table({**source_columns, "source_number": np.arange(len(names))})
            )
        )

    def blocks(self) -> DataFrame:
        """Return the sampled blocks, one row per ``shard`` and ``slot``.

        Each row contains the ``source``, the ``epoch`` (pass over the source), the ``block`` index, ``n_words``, the
        ``doc_ids`` in the block, their starting word offsets (``doc_starts``), and the ``text``, with documents
        separated by a blank line.
        """
        block_words = self._block_words

        def split_texts(texts: pa.Array, offsets: pa.Array) -> pa.Array:
            return _split_at_block_boundaries(texts, offsets.to_numpy(), block_words)

        splits = F.arrow_udf(split_texts, "array<string>")("text", "offset")
        segments = self._laid_out(self._docs).select(
            "source_number", "doc_id", "offset", F.posexplode(splits)
        )
        block = self._block_of(F.col("offset")) + F.col("pos")
        start = F.greatest(F.col("offset") - block * block_words, F.lit(0))
        segment = F.struct(start.alias("start"), "doc_id", F.col("col").alias("text"))
        packed = segments.groupBy("source_number", block.alias("block")).agg(
            F.sort_array(F.collect_list(segment)).alias("pieces")
        )
        sampled = packed.join(self._slots, ["source_number", "block"]).join(
            self._sources, "source_number"
        )
        trimmed = sampled.withColumn(
            "pieces",
            F.filter("pieces", lambda segment: segment["start"] < F.col("n_words")),
        )
        text = F.array_join("pieces.text", "\n\n")
        truncated_text = F.array_join(
            F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, F.col("n_words").cast("int")),
            "",
        )
        return trimmed.select(
            *["shard", "slot", "source", "epoch", "block", "n_words"],
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.start").alias("doc_starts"),
            F.when(F.col("n_words") < block_words, truncated_text)
            .otherwise(text)
            .alias("text"),
        )

    def usage(self) -> DataFrame:
        """Return the number of words that :meth:`blocks` samples from each input row, without shuffling any text.

        Each row contains the ``doc_id``, its ``size``, its source's ``source_size`` and ``target``, the sampled word
        count including repeats (``taken``), and the ``source``.
        """
        start = F.col("offset")
        end = F.col("offset") + F.col("size")
        spanned_blocks = F.when(
            end > start, F.sequence(self._block_of(start), self._block_of(end - 1))
        )
        segments = self._laid_out(self._sizes).withColumn(
            "block", F.explode_outer(spanned_blocks)
        )
        block_start = F.col("block") * self._block_words
        overlap = F.least(
            end, block_start + F.coalesce("n_words", F.lit(0))
        ) - F.greatest(start, block_start)
        return (
            segments.join(self._slots, ["source_number", "block"], "left")
            .groupBy("source_number", "stretch", "place", "doc_id", "size")
            .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken"))
            .join(self._sources, "source_number")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def _block_of(self, word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.lit(self._block_words))

    def _in_stretches(self, rows: DataFrame) -> DataFrame:
        numbered = null_safe_join(
            rows, self._sources.select("source", "source_number"), ["source"]
        ).drop("source")
        return numbered.withColumn(
            "stretch", F.shiftright("order", 64 - self._stretch_bits)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add each document's word ``offset`` in its source, using a two-level prefix sum over ``stretch`` buckets."""

        def sum_preceding_words(keys: list[str], order_by: list[str]) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum("size").over(window) - F.col("size")

        keys = ["source_number", "stretch"]
        order_by = ["order", "doc_id", "size"]
        totals = (
            self._in_stretches(self._sizes)
            .groupBy(*keys)
            .agg(F.sum("size").alias("size"))
        )
        starts = materialize(
            totals.select(
                *keys, sum_preceding_words(keys[:1], keys[1:]).alias("start")
            ),
            "starts",
        )
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        position_columns = {
            "offset": F.col("start") + sum_preceding_words(keys, order_by),
            "place": row_number,
        }
        return self._in_stretches(rows).join(starts, keys).withColumns(position_columns)

    @cached_property
    def _slots(self) -> DataFrame:
        """Slot assignments, materialized so that Spark does not estimate one row per shard and broadcast them."""
        sampler = self._draws

        def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(sampler.slots, batch["id"].to_pylist())

        n_partitions = max(
            1,
            min(sampler.shards, self._spark.sparkContext.defaultParallelism),
            sampler.shards // 1024,
        )
        shards = self._spark.range(0, sampler.shards, numPartitions=n_partitions)
        return materialize(shards.mapInArrow(sample_slots, _SLOTS), "slots")


def _collect_per_source(rows: DataFrame) -> list:
    collected = (
        rows.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(collected) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return collected


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(Words(texts).counts)


def _split_at_block_boundaries(
    texts: pa.Array, offsets: np.ndarray, block_words: int
) -> pa.Array:
    """Split each text into one segment per block that it spans."""
    results = []
    for chunk in chunk_texts(texts):
        words = Words(chunk)
        in_block_offsets = offsets[: len(chunk)] % block_words
        offsets = offsets[len(chunk) :]
        counts = np.where(
            words.counts > 0, -(-(in_block_offsets + words.counts) // block_words), 0
        )
        text_idx = np.repeat(np.arange(len(words)), counts)
        block_starts = (
            words.firsts[text_idx]
            - in_block_offsets[text_idx]
            + indices_within_groups(counts) * block_words
        )
        first_words = np.maximum(block_starts, words.firsts[text_idx])
        last_words = (
            np.minimum(block_starts + block_words, words.firsts[text_idx + 1]) - 1
        )
        segments = pa.array(
            words.strings(words.starts[first_words], words.ends[last_words]),
            pa.string(),
        )
        results.append(
            pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), segments)
        )
    return pa.concat_arrays(results)

"""Greedy matching that selects at most one featured partner per user."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import PAIR_KEY_COLUMNS, is_non_self_like
from requited.functions.times import floor_div
from requited.operators.matching import pair_activity
from requited.operators.ordering import sort_with_sequence_id
from requited.sources.scratch import (
    AccumulatingTable,
    WorkingTable,
    materialize,
    scratch_scope,
)

_CANDIDATE_COLUMNS = (*PAIR_KEY_COLUMNS, "last_like_at")


def exclusive_pairs(swipes: DataFrame, block_pairs: int = 500_000) -> DataFrame:
    """Greedily select pairs from mutual likes, most recent first, skipping users who are already paired.

    The sorted pairs are split into blocks that run in parallel, each selecting only pairs that no earlier block can
    invalidate. Candidates that involve a paired user are then dropped. Each round resolves its entire first block,
    however long its dependency chains, and every pair that ranks first for both its users (Blelloch et al., 2012).
    """
    mutual = pair_activity(swipes.filter(is_non_self_like())).filter("mutual")
    ordered = sort_with_sequence_id(
        mutual.select(*PAIR_KEY_COLUMNS, "last_swipe_at").toDF(*_CANDIDATE_COLUMNS),
        [F.desc("last_like_at"), *PAIR_KEY_COLUMNS],
    )
    candidates = WorkingTable(
        ordered.withColumn("block", floor_div(F.col("_serial"), block_pairs)),
        "candidates",
    )
    selected = AccumulatingTable(swipes.sparkSession, "chosen")
    exploded_user = F.explode(F.array(*PAIR_KEY_COLUMNS)).alias("user_id")
    while True:
        with scratch_scope():
            remaining = annotated = candidates.rows
            first_blocks = materialize(
                remaining.select(exploded_user, "block")
                .groupBy("user_id")
                .min("block"),
                "first-blocks",
            )
            for user_column in PAIR_KEY_COLUMNS:
                annotated = annotated.join(
                    first_blocks.toDF(user_column, f"{user_column}_block"), user_column
                )
            is_first_block = (
                F.least(*[f"{user_column}_block" for user_column in PAIR_KEY_COLUMNS])
                == F.col("block")
            ).alias("is_own")
            blocks = (
                annotated.repartition("block")
                .sortWithinPartitions("_serial")
                .select(*_CANDIDATE_COLUMNS, "block", is_first_block)
            )
            new_pairs, _ = selected.add(
                blocks.mapInArrow(
                    _greedy_match_blocks, remaining.select(*_CANDIDATE_COLUMNS).schema
                )
            )
            for user_column in PAIR_KEY_COLUMNS:
                remaining = remaining.join(
                    new_pairs.select(exploded_user).toDF(user_column),
                    user_column,
                    "anti",
                )
            candidates.update(remaining)
        if not candidates.count:
            return selected.read()


def _greedy_match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run greedy matching per block, deferring pairs that share a user with an earlier block or deferred pair."""
    current_block = None
    paired_users = set()
    deferred_users = set()
    for batch in batches:
        mask = []
        for block, is_first_block, *users in zip(
            *[
                batch[name].to_pylist()
                for name in ("block", "is_own", *PAIR_KEY_COLUMNS)
            ]
        ):
            if block != current_block:
                current_block = block
                paired_users = set()
                deferred_users = set()
            is_available = paired_users.isdisjoint(users)
            mask.append(
                is_available and is_first_block and deferred_users.isdisjoint(users)
            )
            if is_available:
                (paired_users if mask[-1] else deferred_users).update(users)
        yield batch.select(_CANDIDATE_COLUMNS).filter(mask)

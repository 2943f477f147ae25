"""Exact top-k overlaps for each set, without materializing all overlapping pairs.

Candidate sets are processed in random batches, each several times as large as all earlier ones combined. The join
emits a pair only if an upper bound on its overlap beats the current k-th result, so a batch yields a small multiple
of k pairs per set, regardless of its size. The bound is tight for up to 64 distinct members, and loosens as sets
grow beyond that. It is still evaluated, inside the join, for every pair of sets that share a rare member.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.graph.sets import count_shared, with_suffix_size
from requited.operators.joins import tiled_skew_join
from requited.operators.ordering import top_per_group
from requited.schemas import LONG, columns
from requited.sources.inputs import empty_dataframe
from requited.sources.scratch import WorkingTable, materialize, scratch_scope

_FIRST_WAVE = 16
_WAVE_GROWTH = 8
_LISTS = columns(one=LONG, other=LONG, shared=LONG, place=LONG)


def top_k_overlaps(
    entries: DataFrame, words: DataFrame, min_shared: int, k: int
) -> DataFrame:
    """For each set ``one``, return the ``k`` sets ``other`` with the most ``shared`` members, at least ``min_shared``.

    ``words`` holds ``entries`` as bitmap words. Self-pairs are included, and ties go to the smaller set index.
    """
    sketches = WorkingTable(
        words.groupBy("owner").agg(F.bit_or("bits").alias("sketch")), "sketches"
    )
    prefixes = (
        with_suffix_size(entries)
        .filter(F.col("rest") >= min_shared)
        .join(sketches.rows, "owner")
    )
    # A few rows can fan out to many in the join, so repartition across all tasks even if the input is small.
    prefixes = prefixes.repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "owner"
    )
    prefixes = materialize(
        prefixes.select("member", "owner", "size", "rest", "sketch"), "early-members"
    )
    left, right = (
        prefixes.toDF("member", side, f"{side}_size", f"{side}_rest", f"{side}_sketch")
        for side in ("one", "other")
    )
    top_k = WorkingTable(empty_dataframe(entries.sparkSession, _LISTS), "overlaps")
    for is_in_batch in _batch_predicates(sketches.count):
        kth_best = (
            top_k.rows.filter(F.col("place") == k)
            .drop("place")
            .toDF("one", "last", "last_shared")
        )
        probes = left.join(kth_best, "one", "left").fillna({"last_shared": min_shared})
        probes = probes.filter(F.col("one_rest") >= F.col("last_shared"))
        with scratch_scope():
            candidates = tiled_skew_join(
                probes, right.filter(is_in_batch), "member"
            ).filter(_can_reach_top_k())
            overlaps = count_shared(
                candidates.select("one", "one_size", "other", "other_size").distinct(),
                words,
            )
            merged = top_k.rows.drop("place").union(
                overlaps.select("one", "other", "shared")
            )
            merged = merged.filter(F.col("shared") >= min_shared)
            top_k.update(
                top_per_group(merged, ["one"], [F.desc("shared"), "other"], k, "place")
            )
    return top_k.rows.drop("place")


def _batch_predicates(num_sets: int) -> Iterator[Column]:
    """Yield one predicate on ``other`` per batch. Every set matches exactly one of them."""
    start, end = 0, _FIRST_WAVE
    while start < num_sets:
        yield F.pmod(F.xxhash64("other"), F.lit(num_sets)).between(start, end - 1)
        start, end = end, end * _WAVE_GROWTH


def _can_reach_top_k() -> Column:
    """Check whether two sets could overlap enough to enter the top k, if joined on their rarest common member.

    A sketch is a set compressed to a 64-bit bitmap. The bound assumes that all members lost to bit collisions might
    be shared.
    """
    collisions = [
        F.col(f"{side}_size") - F.bit_count(f"{side}_sketch")
        for side in ("one", "other")
    ]
    sketch_overlap = F.bit_count(F.col("one_sketch").bitwiseAND(F.col("other_sketch")))
    upper_bound = F.least(
        "one_rest", "other_rest", sketch_overlap + F.least(*collisions)
    )
    loses_tiebreak = (F.col("other") > F.col("last")).eqNullSafe(True)
    return upper_bound >= F.col("last_shared") + loses_tiebreak.cast("int")

"""Handle skew by splitting a hot pair's likes into slices that can be replayed in parallel.

A slice is the part of a chunk (``stretch``, a bounded number of consecutive likes) that falls within one ``period``
(a time bucket as long as a like's lifetime), so a wait cannot start and expire in the same slice. The only prior
state a slice needs is the like that started the wait still open at its start. Those likes are found by replaying a
short *summary* of every slice, which is the only step that runs per pair.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.pairs import PAIR_KEY_COLUMNS
from requited.functions.times import floor_div, to_micros
from requited.operators.ordering import sort_with_sequence_id, top_per_group
from requited.operators.wait_rule import LIKE_ORDER, MATCHED, replay_outcomes
from requited.schemas import FLAG, columns
from requited.sources.scratch import WorkingTable

SLICE_KEY = (*PAIR_KEY_COLUMNS, "stretch", "period")
LOOKAHEAD_LIKES = 500
_SAMPLES_PER_HOT_PAIR = 100


def find_hot_pairs(likes: DataFrame, min_likes: int) -> DataFrame | None:
    """Return the pairs with roughly ``min_likes`` or more likes, or ``None`` if there are none.

    Counts are estimated from a sample. This only selects a pair's code path; replay is exact on both paths.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_PAIR / min_likes)
    sample_counts = (
        likes.select(*PAIR_KEY_COLUMNS)
        .sample(fraction, seed=0)
        .groupBy(*PAIR_KEY_COLUMNS)
        .count()
    )
    hot_pairs = WorkingTable(
        sample_counts.filter(F.col("count") >= min_likes * fraction).select(
            *PAIR_KEY_COLUMNS
        ),
        "hot-pairs",
    )
    return hot_pairs.rows if hot_pairs.count else None


def split_into_chunks(likes: DataFrame, chunk_size: int) -> DataFrame:
    """Materialize likes with a chunk ID (``stretch``) shared by at most ``chunk_size`` consecutive likes of a pair."""
    sorted_likes = sort_with_sequence_id(likes, [*PAIR_KEY_COLUMNS, *LIKE_ORDER])
    return sorted_likes.select(
        *likes.columns, floor_div(F.col("_serial"), chunk_size).alias("stretch")
    )


def summary_positions(from_lo: np.ndarray) -> np.ndarray:
    """Return the indices of at most 18 likes that leave the same wait open as the full slice.

    The slice must span less than one lifetime. It is treated as runs of consecutive likes from one sender, and a
    carried-over wait can only affect the first two runs. After any later multi-like run, its sender is waiting
    regardless of prior state, and from there every two single likes cancel out. It is therefore enough to keep the
    first two runs, the last multi-like run and the final run, plus one wherever needed to keep senders alternating.
    """
    run_starts = np.flatnonzero(np.append(True, from_lo[1:] != from_lo[:-1]))
    run_ends = np.append(run_starts[1:], len(from_lo)) - 1
    final_run = len(run_starts) - 1
    last_multi_like_run = np.flatnonzero(
        run_ends[:final_run] > run_starts[:final_run]
    ).max(initial=0)
    runs = sorted({0, min(1, final_run), last_multi_like_run, final_run})
    runs += [
        run + 1 for run, next_run in zip(runs, runs[1:]) if (next_run - run) % 2 == 0
    ]
    return np.unique(
        [
            run_starts[runs],
            np.minimum(run_starts[runs] + 1, run_ends[runs]),
            run_ends[runs],
        ]
    )


def _summarize_slice(likes: pa.Table) -> pa.Table:
    sorted_likes = likes.sort_by([(name, "ascending") for name in LIKE_ORDER])
    from_lo = sorted_likes["from_lo"].to_numpy()
    summary = sorted_likes.take(summary_positions(from_lo))
    return summary.append_column(
        "one_sided", pa.array(np.full(summary.num_rows, from_lo.all() == from_lo.any()))
    )


def _open_waits(summaries: DataFrame, lifetime: timedelta | None) -> DataFrame:
    """For each slice that begins with an open wait, return the like that started the wait."""
    pair_window = Window.partitionBy(*PAIR_KEY_COLUMNS).orderBy(*LIKE_ORDER)
    outcomes = replay_outcomes(summaries, PAIR_KEY_COLUMNS, lifetime).withColumn(
        "next", F.lead(F.struct("stretch", "period", "one_sided")).over(pair_window)
    )
    is_slice_end = (F.col("next.stretch") != F.col("stretch")) | (
        F.col("next.period") != F.col("period")
    )
    return outcomes.filter(is_slice_end & (F.col("outcome") != MATCHED)).select(
        *PAIR_KEY_COLUMNS,
        "from_lo",
        F.col("wait_us").alias("liked_us"),
        F.col("wait_id").alias("like_id"),
        "next.*"
    )


def _renewals(
    slices: DataFrame, open_waits: DataFrame, lifetime: timedelta
) -> DataFrame:
    """For each single-sender slice, return the first like at or after the expiry of the carried-over wait."""
    deadlines = open_waits.filter("one_sided").select(
        *SLICE_KEY, (F.col("liked_us") + to_micros(lifetime)).alias("deadline")
    )
    return (
        slices.join(deadlines, [*SLICE_KEY])
        .filter(F.col("liked_us") >= F.col("deadline"))
        .groupBy(*SLICE_KEY)
        .agg(F.min(F.struct(*LIKE_ORDER, "from_lo")).alias("first"))
        .select(*SLICE_KEY, "first.*", F.lit(True).alias("one_sided"))
    )


def _likely_renewals(
    slices: DataFrame, summaries: DataFrame, renewals: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Return the first likes in single-sender slices after each full lifetime since the pair's first renewal.

    For a steady sender these candidates include the later renewals, which saves one iteration per renewal.
    """
    first_renewals = renewals.groupBy(*PAIR_KEY_COLUMNS).agg(
        F.min("liked_us").alias("renewed_us")
    )
    one_sided_slices = (
        summaries.filter("one_sided")
        .select(*SLICE_KEY, "one_sided")
        .distinct()
        .join(first_renewals, [*PAIR_KEY_COLUMNS])
    )
    elapsed_lifetimes = floor_div(
        F.col("liked_us") - F.col("renewed_us"), to_micros(lifetime)
    )
    candidates = (
        slices.join(one_sided_slices, [*SLICE_KEY])
        .withColumn("lifetimes", elapsed_lifetimes)
        .filter("lifetimes > 0")
    )
    return top_per_group(
        candidates,
        [*PAIR_KEY_COLUMNS, "lifetimes"],
        LIKE_ORDER,
        LOOKAHEAD_LIKES,
        "place",
    ).select(*summaries.columns)


def build_independent_slices(
    chunks: DataFrame, lifetime: timedelta | None
) -> DataFrame:
    """Split chunks into slices, seeding each with the ``carried`` like that started its open wait, if any."""
    period = (
        F.lit(0)
        if lifetime is None
        else floor_div(F.col("liked_us"), to_micros(lifetime))
    )
    slices = chunks.withColumn("period", period)
    initial_summaries = slices.groupBy(*SLICE_KEY).applyInArrow(
        _summarize_slice, columns(slices.schema, one_sided=FLAG)
    )
    summaries = WorkingTable(initial_summaries, "outlines")
    open_waits = WorkingTable(
        _open_waits(summaries.rows, lifetime),
        "open-waits",
        one_sided=F.bool_or("one_sided"),
    )
    # In a single-sender slice any like can start the next wait, so that like may be missing from the summary.
    # Each iteration resolves at least one more expiry per pair, and a pair has at most one expiry per lifetime.
    while lifetime is not None and open_waits.measured["one_sided"]:
        renewals = _renewals(slices, open_waits.rows, lifetime)
        missing_renewals = WorkingTable(
            renewals.join(summaries.rows, [*PAIR_KEY_COLUMNS, *LIKE_ORDER], "anti"),
            "renewals",
        )
        if not missing_renewals.count:
            break
        candidates = _likely_renewals(
            slices, summaries.rows, missing_renewals.rows, lifetime
        )
        summaries.update(
            summaries.rows.unionByName(missing_renewals.rows)
            .unionByName(candidates)
            .distinct()
        )
        open_waits.update(
            _open_waits(summaries.rows, lifetime), one_sided=F.bool_or("one_sided")
        )
    carried_likes = open_waits.rows.drop("one_sided").withColumn("carried", F.lit(True))
    return slices.withColumn("carried", F.lit(False)).unionByName(carried_likes)

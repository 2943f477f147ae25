"""The matching state machine, applied per partition to likes that Spark has partitioned and sorted.

A like starts a *wait* (a pending like) if its pair has no active one. Further likes from the same user are
duplicates and do not extend the expiry. A like from the other user completes a match and ends the wait. A wait
expires when it reaches its lifetime (TTL). Each step depends on the expiry time left by the previous step, so this
cannot be expressed as a window function.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from requited.functions.times import to_micros
from requited.schemas import LONG, TEXT, columns

LIKE_ORDER = ("liked_us", "like_id")
STORED = "stored"
DUPLICATE = "duplicate"
MATCHED = "matched"


class Waits(NamedTuple):
    """Parallel arrays of each wait's first and last like indices, and whether it ended in a match."""

    first: np.ndarray
    last: np.ndarray
    matched: np.ndarray


def find_waits(
    new_pair: np.ndarray,
    from_lo: np.ndarray,
    liked_us: np.ndarray,
    lifetime_us: int | None,
) -> Waits:
    """Split non-empty like arrays, sorted by pair and time, into waits. ``new_pair`` flags each pair's first like."""
    lifetime = math.inf if lifetime_us is None else lifetime_us
    start_indices = []
    pending_sender, expires_at = None, 0
    for index, (is_new_pair, sender, now) in enumerate(
        zip(new_pair.tolist(), from_lo.tolist(), liked_us.tolist())
    ):
        if is_new_pair or pending_sender is None or now >= expires_at:
            start_indices.append(index)
            pending_sender = sender
            expires_at = now + lifetime
        elif sender != pending_sender:
            pending_sender = None
    first = np.array(start_indices)
    last = np.append(first[1:], len(from_lo)) - 1
    return Waits(first, last, from_lo[first] != from_lo[last])


def _iter_batches_with_waits(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], lifetime_us: int | None
) -> Iterator[tuple[pa.RecordBatch, Waits, int]]:
    """Yield each batch with its waits and the number of rows carried over from the previous batch.

    If a batch ends with an open wait, the like that started it is prepended to the next batch.
    """
    carryover = []
    for batch in batches:
        likes = pa.concat_batches([*carryover, batch])
        new_pair = np.arange(likes.num_rows) == 0
        for key in keys:
            new_pair[1:] |= pc.not_equal(likes[key][1:], likes[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        from_lo = likes["from_lo"].to_numpy(zero_copy_only=False)
        waits = find_waits(new_pair, from_lo, likes["liked_us"].to_numpy(), lifetime_us)
        yield likes, waits, len(carryover)
        carryover = [] if waits.matched[-1] else [likes.take(waits.first[-1:])]


def _with_like(
    batch: pa.RecordBatch, prefix: str, likes: pa.RecordBatch, indices: pa.Array
) -> pa.RecordBatch:
    with_timestamp = batch.append_column(
        f"{prefix}_us", likes["liked_us"].take(indices)
    )
    return with_timestamp.append_column(f"{prefix}_id", likes["like_id"].take(indices))


def outcome_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], lifetime_us: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of likes, each with its outcome and the timestamp and id of the like that started its wait."""
    for likes, waits, num_carried in _iter_batches_with_waits(
        batches, keys, lifetime_us
    ):
        outcome_codes = np.ones(likes.num_rows, np.int8)
        outcome_codes[waits.first] = 0
        outcome_codes[waits.last[waits.matched]] = 2
        start_indices = pa.array(np.repeat(waits.first, waits.last - waits.first + 1))
        outcomes = pa.array([STORED, DUPLICATE, MATCHED]).take(outcome_codes)
        yield _with_like(likes, "wait", likes, start_indices).append_column(
            "outcome", outcomes
        ).slice(num_carried)


def wait_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], lifetime_us: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the likes that started a wait, with the reply's timestamp and id (null if unmatched)."""
    pending = []
    for likes, waits, _ in _iter_batches_with_waits(batches, keys, lifetime_us):
        rows = _with_like(
            likes.take(waits.first),
            "reply",
            likes,
            pa.array(waits.last, mask=~waits.matched),
        )
        pending = [] if waits.matched[-1] else [rows.slice(rows.num_rows - 1)]
        yield rows.slice(0, rows.num_rows - len(pending))
    yield from pending


def _replay(
    likes: DataFrame,
    keys: Sequence[str],
    lifetime: timedelta | None,
    map_fn: Callable,
    new_fields: StructType,
) -> DataFrame:
    """Partition and sort likes by key, then stream them through ``map_fn`` without buffering a group in memory."""
    sorted_df = likes.repartition(*keys).sortWithinPartitions(*keys, *LIKE_ORDER)
    lifetime_us = None if lifetime is None else to_micros(lifetime)
    return sorted_df.mapInArrow(
        partial(map_fn, keys=keys, lifetime_us=lifetime_us),
        columns(likes.schema, new_fields),
    )


def replay_outcomes(
    likes: DataFrame, keys: Sequence[str], lifetime: timedelta | None
) -> DataFrame:
    """Add ``wait_us``, ``wait_id`` and ``outcome`` to each like. Each group of ``keys`` starts with empty state."""
    return _replay(
        likes,
        keys,
        lifetime,
        outcome_batches,
        columns(wait_us=LONG, wait_id=LONG, outcome=TEXT),
    )


def replay_waits(
    likes: DataFrame, keys: Sequence[str], lifetime: timedelta | None
) -> DataFrame:
    """Return the likes that started a wait, with ``reply_us`` and ``reply_id``. Each group starts with empty state."""
    return _replay(
        likes, keys, lifetime, wait_batches, columns(reply_us=LONG, reply_id=LONG)
    )

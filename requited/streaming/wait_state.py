"""Apply the matching rule to a stream, keeping each pair's active wait in Spark's state store.

Pairs are hash-partitioned into shards, and within a shard into pages of a few hundred waits, since the overhead of a
state store call far exceeds the cost of a wait's bytes. Python is called once per shard and micro-batch, and reads and
writes only the affected pages. All of a pair's likes in a batch are loaded into a single call as Arrow columns, so the
sources limit their batch sizes.

There is no watermark: every like is applied, however late or early its timestamp. The stream's clock only determines
when an expired wait is evicted from the store.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
)

from requited.functions.pairs import PAIR_KEY_COLUMNS, has_both_ids, unordered_pair
from requited.functions.search import array_literal
from requited.functions.times import HOUR, to_micros
from requited.operators.like_history import LIKE_LIFETIME
from requited.operators.wait_rule import DUPLICATE, MATCHED, STORED, Waits, find_waits
from requited.schemas import BYTES, FLAG, LONG, TEXT, columns
from requited.sources.inputs import empty_dataframe
from requited.streaming.clock import BEGINNING, END, confirmed_time
from requited.streaming.runtime import StreamRun

EXPIRED = "expired"
LIKE_OUTCOMES = (STORED, DUPLICATE, MATCHED)
_LIKED = "liked"

_SHARDS_PER_PARTITION = 4
_CANDIDATES_PER_KEY = 16
_HOUR_US = to_micros(HOUR)
_WAITS_PER_PAGE = 512
# Per-task memory limits: event bytes buffered for the shards, state pages loaded, and events as Python objects.
_DEALT_BYTES = 2 << 20
_OPEN_PAGES = 16
_OUTPUT_ROWS = 10_000

_TIE_BREAK = ("origin_id", "log_partition", "log_offset")
_IDS = columns(user_lo=TEXT, user_hi=TEXT)
_WAIT = columns(
    from_lo=FLAG, liked_us=LONG, repeats=LONG, **dict.fromkeys(_TIE_BREAK, LONG)
)
_LIKE = columns(_IDS, _WAIT)
_EVENT = columns(_LIKE, event=TEXT, payload=BYTES, wait_us=LONG)
_PAGE, _DEALT = (
    to_arrow_schema(columns(base, spread=LONG)) for base in (_LIKE, _EVENT)
)
_DELIVERY = columns(shard=LONG, events=BYTES, median_us=LONG, likes=LONG)


@dataclass(frozen=True)
class WaitPolicy:
    """How long a like waits for a reply, and how long a wait is retained past its deadline for late-arriving replies.

    A reply that arrives after the ``grace`` period starts a new wait.
    """

    lifetime: timedelta = LIKE_LIFETIME
    grace: timedelta = timedelta(days=10)


def build_wait_events(
    swipes: DataFrame,
    time: str,
    policy: WaitPolicy,
    run: StreamRun,
    every_like: bool = False,
    expiries: bool = True,
) -> DataFrame:
    """Emit one ``event`` per finished wait: ``MATCHED`` with the completing like, or ``EXPIRED`` with the first like.

    ``time`` names the event-time column. Ties are broken by whichever of ``origin_id``, ``log_partition`` and
    ``log_offset`` exist in ``swipes``. ``repeats`` counts the waiting user's repeated likes. A record with a
    rejection ``reason`` passes through with that reason as its event, so that the stream is decoded only once.
    If ``every_like`` is true, each like emits one of ``LIKE_OUTCOMES``, and ``wait_us`` is the start of its wait.
    If ``expiries`` is false, expired waits are still evicted but emit no event.
    """

    def column_or_default(name: str, default: object) -> Column:
        value = (
            F.coalesce(name, F.lit(default))
            if name in swipes.columns
            else F.lit(default)
        )
        return value.cast(
            _EVENT[name].dataType if name in _EVENT.names else TEXT
        ).alias(name)

    spark = swipes.sparkSession
    partitions = run.state_partitions or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    shards = run.pinned(spark, "shards", lambda: partitions * _SHARDS_PER_PARTITION)
    state_keys = run.pinned(
        spark,
        "shard-keys",
        lambda: _get_balanced_state_keys(spark, run, shards, partitions),
    )
    is_rejected = column_or_default("reason", _LIKED) != _LIKED
    events = swipes.where(is_rejected | F.col("is_like") & has_both_ids()).select(
        *unordered_pair(),
        (F.col("user_id") <= F.col("target_id")).eqNullSafe(True).alias("from_lo"),
        F.unix_micros(time).alias("liked_us"),
        *[column_or_default(name, 0) for name in ("repeats", *_TIE_BREAK)],
        column_or_default("reason", _LIKED).alias("event"),
        F.when(is_rejected, column_or_default("payload", None)).alias("payload"),
        column_or_default("wait_us", 0),
    )
    shard_hash = F.when(
        F.col("event") == _LIKED, F.xxhash64(*PAIR_KEY_COLUMNS)
    ).otherwise(F.xxhash64(*_TIE_BREAK))
    hashed_events = events.withColumn("spread", F.shiftrightunsigned(shard_hash, 1))
    messages = hashed_events.mapInArrow(
        partial(_build_shard_messages, shards), _DELIVERY
    )
    by_shard = messages.withColumn(
        "shard", array_literal(state_keys, "bigint")[F.col("shard")]
    ).groupBy("shard")
    return by_shard.transformWithStateInPandas(
        _ShardWaits(policy, every_like, expiries), _EVENT, "append", "none"
    )


def _get_balanced_state_keys(
    spark: SparkSession, run: StreamRun, shards: int, partitions: int
) -> list[int]:
    """Return one state key per shard, chosen so that Spark's hash partitioning distributes the shards evenly.

    Older checkpoints use shard numbers as keys, which can skew the largest partition to twice its share.
    """
    if run.has_state(spark):
        return list(range(shards))
    partition = F.pmod(F.hash("id"), F.lit(partitions))
    rank_in_partition = F.row_number().over(Window.partitionBy(partition).orderBy("id"))
    candidates = spark.range(_CANDIDATES_PER_KEY * shards).withColumn(
        "turn", rank_in_partition
    )
    return [key for key, _ in candidates.orderBy("turn", "id").take(shards)]


def read_stored_waits(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read one row per wait from the state store of a stream built on :func:`build_wait_events`."""
    if not run.has_state(spark):
        return empty_dataframe(spark, _LIKE)
    return (
        run.read_state(spark, stateVarName="waits")
        .select("user_map_value.*")
        .mapInArrow(_deserialize_wait_pages, _LIKE)
    )


def _deserialize_wait_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch["waits"]:
            yield from _deserialize_table([page.as_py()], _PAGE).select(
                _LIKE.names
            ).to_batches()


def _serialize_table(rows: pa.Table) -> bytes:
    return rows.combine_chunks().to_batches()[0].serialize().to_pybytes()


def _deserialize_table(parts: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(pa.py_buffer(part), schema) for part in parts], schema
    )


def _split_by_key(rows: pa.Table, keys: np.ndarray) -> dict[int, pa.Table]:
    order = np.argsort(keys)
    rows, groups = rows.take(order), np.unique(
        keys[order], return_index=True, return_counts=True
    )
    return {int(key): rows.slice(start, size) for key, start, size in zip(*groups)}


def _rebatch_events(results: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Regroup events into full batches, since passing a frame to Spark takes milliseconds however small it is."""
    buffer = to_arrow_schema(_EVENT).empty_table()
    for result in filter(len, results):
        buffer = pa.concat_tables([buffer, result.select(_EVENT.names)])
        while len(buffer) >= _OUTPUT_ROWS:
            yield buffer.slice(0, _OUTPUT_ROWS)
            buffer = buffer.slice(_OUTPUT_ROWS)
    if len(buffer):
        yield buffer


def _weighted_lower_median(values: np.ndarray, weights: np.ndarray) -> int:
    order = np.argsort(values)
    return int(
        values[order][np.searchsorted(2 * np.cumsum(weights[order]), weights.sum())]
    )


def _build_shard_messages(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize events by shard, then send every shard a heartbeat with the median time and count of this task's likes.

    Every task with likes sends heartbeats, so each shard, even an idle one, derives its clock from the whole batch.
    """

    def flush_buffer(median_us: int = 0, likes: int = 0) -> pa.RecordBatch:
        events = pa.Table.from_batches(buffer) if buffer else _DEALT.empty_table()
        serialized = {
            shard: _serialize_table(group)
            for shard, group in _split_by_key(
                events, events["spread"].to_numpy() % shards
            ).items()
        }
        buffer.clear()
        rows = [
            (shard, serialized.get(shard), median_us, likes)
            for shard in (range(shards) if likes else serialized)
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_DELIVERY.names, row)) for row in rows],
            to_arrow_schema(_DELIVERY),
        )

    buffer, medians, counts = [], [], []
    for batch in batches:
        buffer.append(batch)
        if len(
            times := batch["liked_us"].filter(batch["user_lo"].is_valid()).to_numpy()
        ):
            medians.append(_weighted_lower_median(times, np.ones(len(times))))
            counts.append(len(times))
        if sum(events.nbytes for events in buffer) >= _DEALT_BYTES:
            yield flush_buffer()
    if counts:
        yield flush_buffer(
            _weighted_lower_median(np.array(medians), np.array(counts)), sum(counts)
        )
    elif buffer:
        yield flush_buffer()


class _ShardWaits(StatefulProcessor):
    """Stores a shard's ``waits`` in pages, bucketed by pair hash. The page count doubles as the pages fill up.

    The summary records the start hour of each page's oldest wait, so expired waits are found without a full scan.
    """

    def __init__(self, policy: WaitPolicy, every_like: bool, expiries: bool = True):
        self._every_like = every_like
        self._expiries = expiries
        self._lifetime_us = to_micros(policy.lifetime)
        self._grace_us = to_micros(policy.grace)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._waits = handle.getMapState(
            "waits", columns(page=LONG), columns(waits=BYTES)
        )
        self._summary = handle.getValueState(
            "summary", columns(median_us=LONG, waits=LONG, first_hours=BYTES)
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        messages = pd.concat(rows, ignore_index=True)
        events = _deserialize_table(
            messages.pop("events").dropna(), _DEALT
        ).combine_chunks()
        for output_batch in _rebatch_events(
            self._handle(events, messages[messages["likes"] > 0])
        ):
            yield output_batch.to_pandas(use_threads=False)
        pa.default_memory_pool().release_unused()

    def _handle(self, events: pa.Table, heartbeats: pd.DataFrame) -> Iterator[pa.Table]:
        is_like = pc.equal(events["event"], _LIKED)
        yield events.filter(pc.invert(is_like))
        likes = events.select(_PAGE.names)
        is_like = is_like.to_numpy()
        median_us, wait_count, serialized_hours = self._summary.get() or (
            BEGINNING,
            0,
            np.int64(END).tobytes(),
        )
        cutoff_hour = BEGINNING
        if len(heartbeats):
            previous_us = median_us
            median_us = _weighted_lower_median(
                heartbeats["median_us"].to_numpy(), heartbeats["likes"].to_numpy()
            )
            now_us = confirmed_time(median_us, heartbeats["likes"].sum(), previous_us)
            cutoff_hour = (now_us - self._lifetime_us - self._grace_us) // _HOUR_US

        previous_hours = np.frombuffer(serialized_hours, np.int64)
        page_count = len(previous_hours)
        max_waits = wait_count + len(np.unique(likes["spread"].to_numpy()[is_like]))
        while page_count * _WAITS_PER_PAGE < max_waits:
            page_count *= 2
        first_hours = np.append(
            previous_hours, np.full(page_count - len(previous_hours), END)
        )
        like_pages = _assign_pages(likes, len(previous_hours))
        needs_update = (previous_hours < cutoff_hour) | (
            page_count > len(previous_hours)
        )
        needs_update[like_pages[is_like]] = True
        pages_to_update = np.flatnonzero(needs_update)
        chunk_ids = np.where(
            is_like, np.searchsorted(pages_to_update, like_pages) // _OPEN_PAGES, -1
        )
        chunk_order = np.argsort(chunk_ids)
        chunk_starts = np.searchsorted(
            chunk_ids[chunk_order], np.arange(len(pages_to_update) // _OPEN_PAGES + 2)
        )
        for chunk_id, chunk_pages in enumerate(
            np.split(
                pages_to_update, range(_OPEN_PAGES, len(pages_to_update), _OPEN_PAGES)
            )
        ):
            nonempty_pages = chunk_pages[previous_hours[chunk_pages] != END].tolist()
            stored = active = _deserialize_table(
                [self._waits.getValue((page,))[0] for page in nonempty_pages], _PAGE
            ).combine_chunks()
            if len(
                new_likes := likes.take(
                    chunk_order[chunk_starts[chunk_id] : chunk_starts[chunk_id + 1]]
                )
            ):
                outcomes, active = self._apply(stored, new_likes)
                yield outcomes
            is_expired = _hour_buckets(active) < cutoff_hour
            if is_expired.any():
                if self._expiries:
                    yield _to_events(
                        active.filter(is_expired),
                        EXPIRED,
                        active["liked_us"].to_numpy()[is_expired],
                    )
                active = active.filter(~is_expired)
            self._store(nonempty_pages, active, first_hours)
            wait_count += len(active) - len(stored)
        self._summary.update((median_us, wait_count, first_hours.tobytes()))

    def _apply(
        self, stored: pa.Table, new_likes: pa.Table
    ) -> tuple[pa.Table, pa.Table]:
        """Replay the like that started each pair's stored wait, then its new likes. Return events and active waits."""
        is_affected = pc.is_in(stored["spread"], new_likes["spread"])
        likes = pa.concat_tables(
            [stored.filter(is_affected), new_likes]
        ).combine_chunks()
        is_new = np.arange(len(likes)) >= len(likes) - len(new_likes)
        lo, hi = (
            likes[name].chunk(0).dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in PAIR_KEY_COLUMNS
        )
        pair_ids = lo * len(likes) + hi
        order = np.lexsort(
            [
                *[
                    likes[name].to_numpy()
                    for name in (*reversed(_TIE_BREAK), "liked_us")
                ],
                is_new,
                pair_ids,
            ]
        )
        likes, is_pair_start = (
            likes.take(order),
            np.diff(pair_ids[order], prepend=-1) != 0,
        )
        waits = find_waits(
            is_pair_start,
            likes["from_lo"].to_numpy(),
            likes["liked_us"].to_numpy(),
            self._lifetime_us,
        )
        repeats = (
            likes["repeats"].to_numpy()[waits.first]
            + waits.last
            - waits.first
            - waits.matched
        )
        outcomes = likes.take(np.where(waits.matched, waits.last, waits.first))
        outcomes = outcomes.set_column(
            _PAGE.get_field_index("repeats"), "repeats", pa.array(repeats)
        )
        is_active = np.append(is_pair_start[1:], True)[waits.last] & ~waits.matched

        active = pa.concat_tables(
            [stored.filter(pc.invert(is_affected)), outcomes.filter(is_active)]
        )
        wait_start_us = likes["liked_us"].to_numpy()[waits.first]
        if self._every_like:
            return (
                _build_like_events(likes, waits, wait_start_us).filter(is_new[order]),
                active,
            )
        should_emit = ~is_active if self._expiries else waits.matched
        return (
            _to_events(
                outcomes, pc.if_else(waits.matched, MATCHED, EXPIRED), wait_start_us
            ).filter(should_emit),
            active,
        )

    def _store(
        self, opened: list[int], active: pa.Table, first_hours: np.ndarray
    ) -> None:
        """Replace the ``opened`` pages with the ``active`` waits, updating ``first_hours`` in place."""
        pages = _split_by_key(active, _assign_pages(active, len(first_hours)))
        for page in set(opened) - pages.keys():
            self._waits.removeKey((page,))
            first_hours[page] = END
        for page, waits in pages.items():
            self._waits.updateValue((page,), (_serialize_table(waits),))
            first_hours[page] = _hour_buckets(waits).min()


def _to_events(likes: pa.Table, event: str | pa.Array, wait_us: np.ndarray) -> pa.Table:
    events = likes.append_column(
        "event", pa.repeat(event, len(likes)) if isinstance(event, str) else event
    )
    return events.append_column(
        "payload", pa.nulls(len(likes), pa.binary())
    ).append_column("wait_us", pa.array(wait_us))


def _build_like_events(
    likes: pa.Table, waits: Waits, wait_start_us: np.ndarray
) -> pa.Table:
    outcomes = np.full(len(likes), LIKE_OUTCOMES.index(DUPLICATE))
    outcomes[waits.first] = LIKE_OUTCOMES.index(STORED)
    outcomes[waits.last[waits.matched]] = LIKE_OUTCOMES.index(MATCHED)
    return _to_events(
        likes,
        pa.array(LIKE_OUTCOMES).take(outcomes),
        np.repeat(wait_start_us, waits.last - waits.first + 1),
    )


def _assign_pages(waits: pa.Table, pages: int) -> np.ndarray:
    """Return each pair's page index, using different hash bits from those that select the shard."""
    return (waits["spread"].to_numpy() >> 32) % pages


def _hour_buckets(waits: pa.Table) -> np.ndarray:
    return waits["liked_us"].to_numpy() // _HOUR_US

"""Tests for a single live matcher shard on large batches, using a dict-backed mock state store."""

from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa

from requited.functions.times import DAY, to_micros
from requited.streaming import wait_state


def likes(pair_ids, day, from_lo=True):
    common_fields = {
        "from_lo": from_lo,
        "liked_us": to_micros(day * DAY),
        "event": "liked",
        "user_hi": "z",
    }
    zero_fields = dict.fromkeys(
        ["repeats", "origin_id", "log_partition", "log_offset", "wait_us"], 0
    )
    rows = [
        {
            **common_fields,
            **zero_fields,
            "user_lo": str(pair_id),
            "spread": pair_id * 0x9E3779B97F4A7C15 % 2**63,
        }
        for pair_id in pair_ids
    ]
    return pa.RecordBatch.from_pylist(rows, wait_state._DEALT)


class ShardHarness:
    def __init__(self, every_like=False):
        self.every_like = every_like
        self.pages = {}
        summaries = [None]
        handlers = {
            "getValue": self.pages.get,
            "updateValue": self.pages.__setitem__,
            "removeKey": self.pages.pop,
        }
        self.store = Mock(
            **{f"{name}.side_effect": handler for name, handler in handlers.items()}
        )
        self.summary = Mock(get=lambda: summaries[-1], update=summaries.append)

    def feed(self, *batches):
        """Return the event DataFrames for one micro-batch, using a new processor so only stored state carries over."""
        self.store.reset_mock()
        processor = wait_state._ShardWaits(
            wait_state.WaitPolicy(grace=timedelta(0)), self.every_like
        )
        processor.init(
            Mock(
                getMapState=lambda *_: self.store, getValueState=lambda *_: self.summary
            )
        )
        input_frames = (
            batch.to_pandas()
            for batch in wait_state._build_shard_messages(1, iter(batches))
        )
        return list(processor.handleInputRows((0,), input_frames, None))


def get_pairs_with_event(event_type, frames):
    events = pd.concat(frames)
    return sorted(map(int, events["user_lo"][events["event"] == event_type]))


def test_pending_likes_are_stored_and_evicted_in_few_state_store_calls():
    shard = ShardHarness()
    assert not shard.feed(likes(range(20_000), 0))
    assert len(shard.store.mock_calls) < 200
    assert get_pairs_with_event("expired", shard.feed(likes([-1] * 100, 16))) == list(
        range(20_000)
    )
    assert len(shard.store.mock_calls) < 200 and len(shard.pages) == 1


def test_reciprocal_likes_match_pending_likes_after_page_count_doubles(monkeypatch):
    monkeypatch.setattr(wait_state, "_OPEN_PAGES", 3)
    shard = ShardHarness()
    for start, end in [(0, 300), (300, 3000), (3000, 20_000)]:
        shard.feed(likes(range(start, end), 0))
    assert get_pairs_with_event(
        "matched", shard.feed(likes(range(0, 40_000, 2), 1, False))
    ) == list(range(0, 20_000, 2))
    assert len(shard.store.mock_calls) < 200


def test_late_reciprocal_like_loads_only_one_page_of_large_state():
    shard = ShardHarness()
    shard.feed(likes(range(10_000), 0))
    shard.feed(likes(range(10_000, 20_000), 9))
    assert get_pairs_with_event("matched", shard.feed(likes([7], 1, False))) == [7]
    assert [name for name, _, _ in shard.store.mock_calls] == [
        "getValue",
        "updateValue",
    ]
    assert max(len(page) for (page,) in shard.pages.values()) < 50_000


def test_hot_pair_likes_are_deserialized_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(wait_state, "_DEALT_BYTES", 100_000)
    frames = ShardHarness(every_like=True).feed(
        *[likes([1] * 5000, 0)] * 7, likes([1], 1, False)
    )
    assert max(map(len, frames)) <= 10_000
    assert pd.concat(frames)["event"].tolist() == [
        "stored",
        *["duplicate"] * 34_999,
        "matched",
    ]


def test_events_from_multiple_pages_are_emitted_in_one_dataframe():
    shard = ShardHarness()
    shard.feed(likes(range(20_000), 0))
    frames = shard.feed(likes(range(0, 20_000, 10), 1, False))
    assert len(frames) == 1 and get_pairs_with_event("matched", frames) == list(
        range(0, 20_000, 10)
    )


def test_pending_likes_are_evicted_silently_when_expiry_events_are_disabled(
    monkeypatch,
):
    monkeypatch.setattr(
        wait_state, "_ShardWaits", partial(wait_state._ShardWaits, expiries=False)
    )
    shard = ShardHarness()
    shard.feed(likes(range(20_000), 0))
    frames = shard.feed(likes([7] * 100, 16), likes([7], 17, False))
    assert pd.concat(frames)["event"].tolist() == ["matched"]
    assert not shard.pages

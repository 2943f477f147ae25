import json
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from requited import schemas
from requited.functions.times import DAY, EPOCH, HOUR, MICROSECOND, MINUTE
from requited.operators.matching import detect_matches
from requited.operators.timelines import merge_deliveries, timeline_pages
from requited.session import temporary_settings
from requited.sources import logs, tables
from requited.sources.logs import EARLIEST, LATEST, FileLog
from requited.sources.tables import AppendTable
from requited.streaming.arrival_matcher import ArrivalMatcher, with_arrival_times
from requited.streaming.consumers import (
    publish_swipes,
    read_notifications,
    start_match_consumer,
)
from requited.streaming.end_to_end import start_live_pipeline
from requited.streaming.matcher import LikeExpiry, read_published_matches, start_matcher
from requited.streaming.resequencer import Resequencer
from requited.streaming.runtime import StreamRun, await_queries
from requited.streaming.wait_state import read_stored_waits
from tests.helpers import (
    START,
    append_records,
    assert_rows,
    to_multiset,
    make_df,
    make_like_record,
    make_match_record,
    make_log_record,
    stopped_before_commit,
    swipes,
)

# Synthetic truncated payload.
MALFORMED_PAYLOAD = b"\x0a\x05a"


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), every=None, state_partitions=2)


def catch_up(warehouse, run, start=EARLIEST, **options):
    await_queries(
        start_matcher(warehouse.swipe_log, warehouse.match_log, run, start, **options)
    )
    return read_published_matches(warehouse.match_log).select(
        "log_offset", "user_a_id", "user_b_id"
    )


def test_pending_like_survives_restarts_and_match_is_published_exactly_once(
    warehouse, run
):
    append_records(
        warehouse.swipe_log,
        make_like_record(0, "a", "b"),
        make_like_record(1, "a", "c"),
    )
    assert catch_up(warehouse, run).isEmpty()
    append_records(warehouse.swipe_log, make_like_record(2, "b", "a"))
    with stopped_before_commit("matches"):
        catch_up(warehouse, run)
    append_records(
        warehouse.swipe_log,
        make_like_record(3, "c", "a"),
        make_like_record(4, "b", "a"),
    )
    resized_run = StreamRun(run.checkpoint, every=None, state_partitions=7)
    assert_rows(catch_up(warehouse, resized_run), [(2, "a", "b"), (3, "a", "c")])


def test_shards_are_evenly_distributed_across_state_partitions(spark, warehouse, run):
    append_records(warehouse.swipe_log, make_like_record(0, "a", "b"))
    catch_up(warehouse, StreamRun(run.checkpoint, every=None, state_partitions=5))
    shard_counts_df = (
        run.read_state(spark, stateVarName="summary").groupBy("partition_id").count()
    )
    assert_rows(shard_counts_df, [(partition, 4) for partition in range(5)])


def test_legacy_checkpoint_without_shard_keys_preserves_pending_likes(
    warehouse, run, monkeypatch
):
    original_pinned = StreamRun.pinned

    def use_legacy_shard_keys(run, spark, name, value_factory):
        return (
            list(range(8))
            if name == "shard-keys"
            else original_pinned(run, spark, name, value_factory)
        )

    append_records(
        warehouse.swipe_log, *[make_like_record(n, str(n), "z") for n in range(50)]
    )
    with monkeypatch.context() as legacy_patch:
        legacy_patch.setattr(StreamRun, "pinned", use_legacy_shard_keys)
        catch_up(warehouse, run)
    append_records(
        warehouse.swipe_log, *[make_like_record(50 + n, "z", str(n)) for n in range(50)]
    )
    assert_rows(catch_up(warehouse, run), [(50 + n, str(n), "z") for n in range(50)])


def test_latest_starting_offset_skips_history_only_on_first_run(warehouse, run):
    append_records(warehouse.swipe_log, make_like_record(0, "a", "b"))
    catch_up(warehouse, run, LATEST)
    append_records(
        warehouse.swipe_log,
        make_like_record(1, "b", "a"),
        make_like_record(0, "a", "b", START + HOUR, partition=1),
    )
    assert_rows(catch_up(warehouse, run, LATEST), [(0, "b", "a")])


def test_malformed_records_fail_matcher_unless_quarantined(warehouse, run):
    append_records(
        warehouse.swipe_log,
        make_like_record(0, "a", "b"),
        make_log_record(1, MALFORMED_PAYLOAD),
        make_like_record(2, "b", "a"),
    )
    with pytest.raises(StreamingQueryException, match="partition 0 at offset 1"):
        catch_up(warehouse, run)
    quarantine = warehouse.quarantine("matcher")
    assert_rows(catch_up(warehouse, run, quarantine=quarantine), [(2, "a", "b")])
    assert_rows(
        quarantine.read().select("log_offset", "payload", "reason"),
        [(1, MALFORMED_PAYLOAD, "malformed")],
    )


def test_expired_likes_are_evicted_from_state_store(spark, warehouse, run):
    for offset, (user, day) in enumerate([("a", 0), ("c", 26), ("e", 27)]):
        append_records(
            warehouse.swipe_log, make_like_record(offset, user, "z", START + day * DAY)
        )
        catch_up(warehouse, run)
    assert_rows(read_stored_waits(spark, run).select("user_lo"), [("c",), ("e",)])


def test_likes_at_or_before_epoch_are_matched(warehouse, run):
    for offset, (user, target, days) in enumerate(
        [("a", "b", 30), ("b", "a", 20), ("c", "d", 1), ("d", "c", 0)]
    ):
        append_records(
            warehouse.swipe_log,
            make_like_record(offset, user, target, EPOCH - days * DAY),
        )
        matches_df = catch_up(warehouse, run)
    assert_rows(matches_df, [(1, "a", "b"), (3, "c", "d")])


def test_matcher_tolerates_late_replies_and_clock_skew(warehouse, run):
    likes = [
        ("a", "b", 0),
        ("c", "d", 9),
        ("e", "f", 9),
        ("wrong", "clock", 365),
        ("b", "a", 1),
        ("d", "c", 10),
    ]
    for offset, (user, target, day) in enumerate(likes):
        append_records(
            warehouse.swipe_log,
            make_like_record(offset, user, target, START + day * DAY),
        )
    warehouse.swipe_log.max_batch_bytes = 1
    assert_rows(catch_up(warehouse, run), [(4, "a", "b"), (5, "c", "d")])


def test_clock_skew_in_first_partitions_of_batch_does_not_evict_pending_likes(
    spark, tmp_path, run
):
    input_dir = tmp_path / "requests"
    schema = to_arrow_schema(schemas.SWIPE_REQUEST)
    input_dir.mkdir()
    # Each file is read by a separate task, in descending order of file size.
    for file_id, (like_count, day) in enumerate([(20, 365)] * 8 + [(10, 0)] * 24):
        rows = [
            (100 * file_id + n, f"user {file_id} {n}", "z", True, 0, START + day * DAY)
            for n in range(like_count)
        ]
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), input_dir / f"{file_id}.parquet"
        )
    expiry = LikeExpiry(spark, str(tmp_path / "expiries"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert spark.read.parquet(str(input_dir)).rdd.getNumPartitions() == 32
        await_queries(
            expiry.start(
                spark.readStream.schema(schemas.SWIPE_REQUEST).parquet(str(input_dir)),
                run,
            )
        )
    assert expiry.read().count() == 0
    assert read_stored_waits(spark, run).count() == 400


def test_arrival_matcher_ignores_record_timestamps_and_replays_batch_idempotently(
    warehouse, run
):
    matcher = ArrivalMatcher(warehouse)
    future_record = make_like_record(1, "wrong", "clock", START + 36_500 * DAY)
    append_records(
        warehouse.swipe_log,
        make_like_record(0, "a", "b"),
        future_record,
        make_like_record(2, "a", "b"),
        make_log_record(3, MALFORMED_PAYLOAD),
    )
    await_queries(matcher.follow(run))
    append_records(
        warehouse.swipe_log, make_like_record(4, "b", "a", START - 400 * DAY)
    )
    with stopped_before_commit("matches"):
        await_queries(matcher.follow(run))
    await_queries(matcher.follow(run))

    first_like, _, _, reply = outcomes = (
        matcher.read().orderBy("log_offset").toArrow().to_pylist()
    )
    assert [like["outcome"] for like in outcomes] == [
        "stored",
        "stored",
        "duplicate",
        "matched",
    ]
    assert reply["waiting_since"] == first_like["arrived_at"] < reply["arrived_at"]
    published_df = read_published_matches(warehouse.match_log).select(
        "log_offset", "matched_at"
    )
    assert_rows(published_df, [(4, reply["arrived_at"])])
    assert_rows(
        matcher.quarantine.read().select("log_offset", "log_time", "reason"),
        [(3, START, "malformed")],
    )


def test_arrival_matcher_evicts_expired_like_for_inactive_pair(
    spark, tmp_path, warehouse, run
):
    likes = [
        make_like_record(n, user, "z", START + day * DAY)
        for n, (user, day) in enumerate(zip("abc", (0, 16, -9)))
    ]
    records_df = with_arrival_times(make_df(spark, schemas.LOG_RECORD, likes))
    arrivals = AppendTable(spark, str(tmp_path / "arrivals"), records_df.schema)
    matcher = ArrivalMatcher(warehouse)
    for offset in range(3):
        arrivals.append(records_df.where(records_df.log_offset == offset).coalesce(1))
    await_queries(matcher.start(arrivals.stream(max_bytes=1), run))
    latest_time = START + 16 * DAY
    assert_rows(
        matcher.read().select("user_id", "arrived_at"),
        [("a", START), ("b", latest_time), ("c", latest_time)],
    )
    assert_rows(read_stored_waits(spark, run).select("user_lo"), [("b",), ("c",)])


def test_backlog_with_hot_key_is_matched_in_order_in_bounded_batches(
    spark, warehouse, run, monkeypatch
):
    likes = [
        "A>B" if n % 6 == 0 else "B>A" if n % 3 == 0 else f"{n % 7}>{n % 5}"
        for n in range(600)
    ]
    swipe_spec = " ".join(f"{like}@{i / 9}" for i, like in enumerate(likes))
    requests_df = make_df(spark, schemas.SWIPE_REQUEST, swipes(swipe_spec))
    monkeypatch.setattr(tables, "_ORDERED_FILE_ROWS", 200)
    monkeypatch.setattr(logs, "_MAX_STRETCH_RECORDS", 300)
    publish_swipes(requests_df, warehouse.swipe_log)
    source = FileLog(
        spark, warehouse.swipe_log.table.root.uri, "swipes", max_batch_bytes=1
    )
    await_queries(
        query := start_matcher(
            source,
            warehouse.match_log,
            run,
            EARLIEST,
            quarantine=warehouse.quarantine("all"),
        )
    )

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert sum(batch_sizes) == 600 and max(batch_sizes) <= 200
    match_cols = ("matched_at", "user_a_id", "user_b_id")
    assert to_multiset(
        read_published_matches(warehouse.match_log), *match_cols
    ) == to_multiset(detect_matches(requests_df), *match_cols)


def test_expiry_is_emitted_after_watermark_passes_unless_late_reply_arrives(
    spark, tmp_path, run
):
    requests = AppendTable(spark, str(tmp_path / "requests"), schemas.SWIPE_REQUEST)
    expiry = LikeExpiry(spark, str(tmp_path / "expiries"))
    for swipe_spec in (
        "A>B A>B@3 A>B@4 X>Y",
        "C>D@15.002",
        "C>D@15.003",
        "Y>X@14.9999",
        "C>D@16",
    ):
        requests.append(
            make_df(spark, schemas.SWIPE_REQUEST, swipes(swipe_spec)).coalesce(1)
        )
    await_queries(expiry.start(requests.stream(max_bytes=1), run))
    assert expiry.read().isEmpty()
    requests.append(make_df(spark, schemas.SWIPE_REQUEST, swipes("C>D@16")))
    await_queries(expiry.start(requests.stream(), run))
    assert_rows(expiry.read(), [(0, "A", "B", START + 15 * DAY, 2)])
    assert_rows(read_stored_waits(spark, run).select("user_lo"), [("C",)])


def test_resequencer_waits_for_slowest_partition(spark, tmp_path, warehouse, run):
    quarantine = warehouse.quarantine("resequencer")
    resequencer = Resequencer(spark, str(tmp_path / "likes"), [0, 1], quarantine)

    def process_records(*records):
        append_records(warehouse.swipe_log, *records)
        await_queries(
            resequencer.start(warehouse.swipe_log.subscribe(run.checkpoint), run)
        )
        return resequencer.ordered.read().select("user_id")

    max_log_time = START + 5 * DAY
    assert process_records(
        make_like_record(0, "first", "x"),
        make_log_record(1, MALFORMED_PAYLOAD, max_log_time),
    ).isEmpty()
    watermark = max_log_time - 10 * MINUTE
    with stopped_before_commit("held"):
        process_records(
            make_like_record(2, "timely", "x", watermark),
            make_like_record(3, "late", "x", watermark - MICROSECOND),
        )
    assert_rows(
        process_records(make_like_record(0, "slow", "x", START + HOUR, partition=1)),
        [("first",)],
    )
    for _ in range(2):
        resequencer.close()

    assert_rows(
        resequencer.ordered.read().select("user_id"),
        [("first",), ("timely",), ("slow",)],
    )
    assert_rows(
        quarantine.read().select("log_offset", "reason"),
        [(1, "malformed"), (3, "late")],
    )
    assert resequencer.held.read().isEmpty()


def test_notification_is_written_exactly_once_after_both_timeline_items(warehouse):
    first_match = make_match_record(0, "m1", "alice", "bob", 5)
    second_match = make_match_record(2, "m2", "alice", "carol", 5)
    append_records(
        warehouse.match_log,
        first_match,
        make_log_record(1, MALFORMED_PAYLOAD),
        second_match,
    )
    expected_items = [
        ("USER#alice", "MATCH#5", "carol", "m2"),
        ("USER#bob", "MATCH#5", "alice", "m1"),
        ("USER#carol", "MATCH#5", "alice", "m2"),
    ]
    with stopped_before_commit("notifications"):
        await_queries(start_match_consumer(warehouse, every=None))
    assert_rows(warehouse.timeline.items(), expected_items)
    assert read_notifications(warehouse.notifications).isEmpty()

    await_queries(start_match_consumer(warehouse, every=None))
    assert_rows(warehouse.spark.table(warehouse.timeline.view), expected_items)
    assert_rows(
        warehouse.quarantine("match-consumer").read().select("log_offset"), [(1,)]
    )
    files = Path(warehouse.notifications.root.uri).glob("batch=*/part-*.json")
    notification_lines = sorted(
        line for file in files for line in file.read_text().splitlines()
    )
    assert [json.loads(line) for line in notification_lines] == [
        {
            "userA": "alice",
            "userB": "bob",
            "matchId": "m1",
            "timestamp": 5,
            "logPartition": 0,
            "logOffset": 0,
        },
        {
            "userA": "alice",
            "userB": "carol",
            "matchId": "m2",
            "timestamp": 5,
            "logPartition": 0,
            "logOffset": 2,
        },
    ]


def test_interrupted_merge_can_be_retried_and_pages_sort_numerically(spark, warehouse):
    timeline = warehouse.timeline
    timeline.restore(
        make_df(spark, schemas.TIMELINE_ITEM, [("USER#a", "MATCH#999", None, "m1")])
    )
    feed_df = make_df(
        spark,
        schemas.MATCH_DELIVERY,
        [(0, "m1", "a", "b", 999, START), (1, "m2", "a", "a", 1000, START)],
    )
    with stopped_before_commit("timeline"):
        merge_deliveries(timeline, feed_df)
    assert_rows(
        merge_deliveries(timeline, feed_df).select("merge_action"),
        [("updated",), ("inserted",), ("inserted",)],
    )
    assert_rows(
        merge_deliveries(timeline, feed_df).select("merge_action"), [("unchanged",)] * 3
    )

    expected_page = [("a", 1, 1000, "a", "m2"), ("a", 2, 999, "b", "m1")]
    assert_rows(timeline_pages(timeline.items(), user_ids=["a"]), expected_page)
    assert_rows(timeline_pages(timeline.items(), since_ms=1000), expected_page[:1])


def test_live_pipeline_runs_continuously(spark, tmp_path, warehouse):
    requests = AppendTable(spark, str(tmp_path / "requests"), schemas.SWIPE_REQUEST)
    run = StreamRun(warehouse.checkpoints.uri, every="200 milliseconds")
    queries = list(start_live_pipeline(warehouse, requests.stream(), run))
    try:
        for request in swipes("A>B B>A@1"):
            requests.append(make_df(spark, schemas.SWIPE_REQUEST, [request]))
        deadline = time.monotonic() + 120
        while warehouse.notifications.read().isEmpty() and time.monotonic() < deadline:
            assert all(query.isActive for query in queries)
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        warehouse.timeline.items().select("pk", "partner_id"),
        [("USER#A", "B"), ("USER#B", "A")],
    )

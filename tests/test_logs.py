import pytest
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import SECOND
from requited.operators.log_gaps import offset_gaps
from requited.operators.records import encode_swipes
from requited.session import temporary_settings
from requited.sources import logs
from requited.sources.inputs import read_input
from requited.sources.logs import (
    FileLog,
    KafkaLog,
    from_kafka_rows,
    open_log,
    to_kafka_rows,
)
from requited.streaming.consumers import publish_swipes
from requited.streaming.replay import Replay
from tests.helpers import (
    START,
    assert_rows,
    to_multiset,
    make_df,
    make_log_record,
    swipes,
)


def test_streaming_and_batch_publishing_produce_same_log(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(logs, "_MAX_STRETCH_RECORDS", 100)
    requests = read_input(spark, awkward_dir, "swipe_requests")
    batch_log, stream_log = (
        FileLog(spark, str(tmp_path / name), "swipes") for name in ("table", "stream")
    )
    publish_swipes(requests, batch_log)
    replay = Replay(requests, F.unix_micros("ingest_time"), min_segments=11)
    replay.feed(lambda stream: publish_swipes(stream, stream_log, replay.run))
    assert to_multiset(stream_log.read()) == to_multiset(batch_log.read())


def test_segment_written_by_one_task_is_read_in_multiple_partitions(spark):
    df = spark.range(600_000, numPartitions=1).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    replay = Replay(df, F.col("id"), min_segments=2)
    for _ in replay.deliveries():
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            delivered = spark.read.parquet(replay._delivered.uri)
            partition_sizes = [
                size
                for _, size in delivered.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("block_offsets", [1, 4, 1000])
def test_finds_offset_gaps_within_and_between_blocks(spark, block_offsets):
    offsets = [2, 3, 4, 6, 7, 20, 21, 24]
    log = [
        make_log_record(offset, None, START - offset * SECOND) for offset in offsets
    ] + [make_log_record(5, b"", partition=1)]
    gaps = offset_gaps(make_df(spark, schemas.LOG_RECORD, log), block_offsets)
    gap_bounds = [(4, 6), (7, 20), (21, 24)]
    assert_rows(
        gaps,
        [
            (0, a + 1, b - 1, b - a - 1, START - a * SECOND, START - b * SECOND)
            for a, b in gap_bounds
        ],
    )


def test_open_log_selects_backend_from_uri(spark, tmp_path):
    assert isinstance(open_log(spark, str(tmp_path), "swipes"), FileLog)
    assert open_log(spark, "kafka://one:9092,two:9092", "swipes") == KafkaLog(
        spark, "one:9092,two:9092", "swipes"
    )
    assert open_log(spark, "kafka://one:9092/replay", "swipes").topic == "replay"
    configured_log = open_log(spark, "kafka://one:9092?acks=1&linger.ms=10", "swipes")
    assert (configured_log.servers, configured_log.client_options) == (
        "one:9092",
        {"acks": "1", "linger.ms": "10"},
    )


def test_records_round_trip_through_kafka_row_format(spark):
    sent = encode_swipes(make_df(spark, schemas.SWIPE_REQUEST, swipes("A>B B!A")))
    broker_columns = [
        "'swipes' AS topic",
        "0 AS partition",
        "7L AS offset",
        "now() AS timestamp",
    ]
    received = from_kafka_rows(to_kafka_rows(sent).selectExpr("*", *broker_columns))
    assert received.dtypes == make_df(spark, schemas.LOG_RECORD, []).dtypes
    assert to_multiset(received, "record_key", "payload", "origin_id") == to_multiset(
        sent, "record_key", "payload", "origin_id"
    )

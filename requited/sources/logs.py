"""Partitioned record logs backed by a directory or a Kafka topic. Both return rows with the ``LOG_RECORD`` schema."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.search import array_literal, search_sorted
from requited.sources.paths import SharedPath, pinned
from requited.sources.tables import MAX_BATCH_BYTES, Batch, VersionLog

# The names of the service's two topics.
SWIPE_TOPIC, MATCH_TOPIC = "swipes", "matches"

EARLIEST, LATEST = "earliest", "latest"
KAFKA_SCHEME = "kafka://"
# Maximum records per micro-batch, which also bounds the input to any single state key.
MAX_BATCH_RECORDS = 10_000_000

# Published records are range-partitioned by time for sorting: one range per core, within these size limits.
_MIN_STRETCH_RECORDS = 50_000
_MAX_STRETCH_RECORDS = 20_000_000
_PROBES_PER_STRETCH = 30


def lookup_by_partition(values: dict[str, int]) -> Column:
    """Look up the row's log partition in ``values``, or return null. Keys are strings, as stored in JSON."""
    lookup = F.create_map(
        *[
            F.lit(item)
            for partition, value in values.items()
            for item in (int(partition), value)
        ]
    )
    return F.try_element_at(lookup.cast("map<int, bigint>"), F.col("log_partition"))


class FileLog:
    """A log stored as Parquet files. Writers must keep ``partitions`` fixed so each key stays in one partition.

    Subscribers read the oldest files first, up to ``max_batch_bytes`` per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        topic: str,
        partitions: int = 16,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ):
        self.table = VersionLog(spark, location, schemas.LOG_RECORD)
        self.topic = topic
        self.partitions = partitions
        self.max_batch_bytes = max_batch_bytes

    def read(self) -> DataFrame:
        return self.table.read()

    def subscribe(self, checkpoint: str, start: str = EARLIEST) -> DataFrame:
        """Read the log as a stream. ``start`` is ignored once the checkpoint contains offsets.

        Missing files are skipped.
        """
        records = self.table.stream(self.max_batch_bytes, ignoreMissingFiles=True)
        resolve_offsets = {EARLIEST: dict, LATEST: lambda: _end_offsets(self.read())}[
            start
        ]
        start_offsets = pinned(
            SharedPath(self.table.spark, checkpoint),
            f"{self.topic}-start",
            resolve_offsets,
        )
        return records.filter(
            F.coalesce(
                F.col("log_offset") >= lookup_by_partition(start_offsets), F.lit(True)
            )
        )

    def publish(self, records: DataFrame, batch: Batch | None = None) -> None:
        """Append ``record_key``, ``payload``, ``log_time`` and ``origin_id`` rows, at most once per batch.

        Records are hash-partitioned by key and assigned contiguous offsets in (``log_time``, ``origin_id``) order.
        The files follow the same order. Counting each time range needs only the key columns, so payloads are
        computed, shuffled and written once.
        """
        if self.table.has(batch) or not (total := records.count()):
            return
        version = self.table.latest() + 1
        end_offsets = Counter(self.table.progress())
        num_ranges, range_id = _split_into_time_ranges(records, total)
        partition = F.pmod(F.hash("record_key"), F.lit(self.partitions))
        assigned_df = records.withColumns(
            {
                "stretch": range_id,
                "log_partition": partition,
                "topic": F.lit(self.topic),
            }
        )

        start_offsets = [[0] * self.partitions for _ in range(num_ranges)]
        for range_index, partition, count in sorted(
            assigned_df.groupBy("stretch", "log_partition").count().collect()
        ):
            start_offsets[range_index][partition] = end_offsets[str(partition)]
            end_offsets[str(partition)] += count
        base_offset = array_literal(start_offsets, "array<bigint>")[F.col("stretch")][
            F.col("log_partition")
        ]
        row_num = F.row_number().over(
            Window.partitionBy("stretch", "log_partition").orderBy(
                "log_time", "origin_id"
            )
        )
        log_df = assigned_df.repartitionById(num_ranges, F.col("stretch")).withColumn(
            "log_offset", base_offset + row_num - 1
        )
        sorted_df = log_df.sortWithinPartitions(*schemas.LOG_POSITION.names)
        self.table.publish(version, sorted_df, batch, end_offsets, is_sorted=True)


def _split_into_time_ranges(records: DataFrame, total: int) -> tuple[int, Column]:
    """Split records into time ranges with similar row counts. Return the number of ranges and a range ID column."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(
        min(cores, total // _MIN_STRETCH_RECORDS),
        math.ceil(total / _MAX_STRETCH_RECORDS),
    )
    if num_ranges == 1:
        return 1, F.lit(0)
    sort_key = F.array(
        F.unix_micros("log_time"), F.coalesce("origin_id", F.lit(-(2**63)))
    )
    sample = (
        records.select(sort_key)
        .sample(min(1.0, _PROBES_PER_STRETCH * num_ranges / total), seed=0)
        .toArrow()
    )
    sampled_keys = sorted(sample[0].to_pylist())
    boundaries = [
        sampled_keys[i * len(sampled_keys) // num_ranges] for i in range(1, num_ranges)
    ]
    return num_ranges, search_sorted(sort_key, boundaries, "array<bigint>")


def _end_offsets(records: DataFrame) -> dict[str, int]:
    offsets_df = records.groupBy("log_partition").agg(F.max("log_offset") + 1)
    return {str(partition): offset for partition, offset in offsets_df.collect()}


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic, with at-least-once writes. Requires Spark's Kafka connector.

    ``client_options``, such as ``acks`` or ``linger.ms``, are passed through to the Kafka producer and consumer.
    """

    spark: SparkSession
    servers: str
    topic: str
    max_batch_records: int = MAX_BATCH_RECORDS
    client_options: Mapping[str, str] = field(default_factory=dict)

    def _client(self) -> dict[str, str]:
        settings = {**self.client_options, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _options(self) -> dict[str, str]:
        return {
            **self._client(),
            "subscribe": self.topic,
            "includeHeaders": "true",
            "failOnDataLoss": "false",
        }

    def read(self) -> DataFrame:
        return from_kafka_rows(self.spark.read.load(format="kafka", **self._options()))

    def subscribe(self, checkpoint: str, start: str = EARLIEST) -> DataFrame:
        """Read the topic as a stream. ``start`` is ignored once the checkpoint contains offsets."""
        reader = self.spark.readStream.options(
            startingOffsets=start, maxOffsetsPerTrigger=self.max_batch_records
        )
        return from_kafka_rows(reader.load(format="kafka", **self._options()))

    def publish(self, records: DataFrame, batch: Batch | None = None) -> None:
        to_kafka_rows(records).write.save(
            format="kafka", topic=self.topic, **self._client()
        )


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to log records, reading ``origin_id`` from a message header."""
    origin_id = F.get(
        F.filter("headers", lambda header: header["key"] == "origin_id"), 0
    )["value"]
    return rows.select(
        F.col("timestamp").alias("log_time"),
        origin_id.cast("string").try_cast("bigint").alias("origin_id"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        "topic",
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert log records to the Kafka sink schema. Kafka assigns the partition, offset and timestamp."""
    header = F.struct(
        F.lit("origin_id").alias("key"),
        F.col("origin_id").cast("string").cast("binary").alias("value"),
    )
    return records.select(
        F.col("record_key").alias("key"),
        F.col("payload").alias("value"),
        F.array(header).alias("headers"),
    )


Log = FileLog | KafkaLog


def open_log(spark: SparkSession, address: str, topic: str) -> Log:
    """Open the log at a directory path or at ``kafka://host:port[,host:port...][/topic][?option=value&...]``."""
    if address.startswith(KAFKA_SCHEME):
        endpoint, _, query_string = address.removeprefix(KAFKA_SCHEME).partition("?")
        servers, _, topic_override = endpoint.partition("/")
        return KafkaLog(
            spark,
            servers,
            topic_override or topic,
            client_options=dict(parse_qsl(query_string)),
        )
    return FileLog(spark, address, topic)

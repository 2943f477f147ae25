"""Incremental daily batch matching that carries pending likes over between runs."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requited.functions.pairs import PAIR_KEY_COLUMNS
from requited.functions.times import timestamp_literal, utc_date
from requited.operators.like_history import (
    HOT_PAIR_LIKES,
    LIKE,
    LIKE_LIFETIME,
    LikeHistory,
    request_likes,
)
from requited.operators.matching import is_matched, is_pending, match_columns
from requited.schemas import DATE, LONG, TEXT, TIME, columns
from requited.session import PARTITIONED_WRITE_SETTINGS, temporary_settings
from requited.sources.inputs import empty_dataframe
from requited.sources.paths import OwnPath, SharedPath
from requited.sources.scratch import WorkingTable, intermediate_folder, scratch_scope

_MATCH = columns(
    request_id=LONG,
    first_request_id=LONG,
    user_a_id=TEXT,
    user_b_id=TEXT,
    matched_at=TIME,
    match_id=TEXT,
)
_WAIT = columns(_MATCH, waiting_since=TIME)


class DailyMatcher:
    """Maintains a table of waits partitioned by ``run_date`` and ``status`` (matched, expired or pending).

    The matched partitions form the match table, and the last run's pending partition is the next run's state.
    A run commits all three with a single rename, so rerunning an interrupted or completed day is idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, lifetime: timedelta = LIKE_LIFETIME
    ):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.lifetime = lifetime

    def finished_days(self) -> list[date]:
        """Return the completed run dates in ascending order."""
        return [
            date.fromisoformat(day) for day in self.root.partition_values("run_date")
        ]

    @scratch_scope()
    def run_day(self, day: date, requests: DataFrame) -> None:
        """Match one UTC day's requests against the pending likes from the previous run."""
        finished = self.finished_days()
        if day in finished:
            return
        if finished and day < finished[-1]:
            raise ValueError(
                f"cannot run {day} after {finished[-1]}: days must be run in order"
            )
        start, end = (
            timestamp_literal(datetime.combine(day, bound))
            for bound in (time.min, time.max)
        )
        likes = request_likes(requests.filter(F.col("ingest_time").between(start, end)))
        pending_likes = (
            self._pending_after(finished[-1])
            if finished
            else empty_dataframe(self.spark, LIKE)
        )
        status = (
            F.when(is_matched(), "matched")
            .when(is_pending(self.lifetime, end), "pending")
            .otherwise("expired")
        )
        staging_dir = self.root.new_draft()
        self._write_continued(pending_likes, likes, status, staging_dir)
        if not staging_dir.publish_as(self.root / f"run_date={day}"):
            staging_dir.discard()

    @scratch_scope()
    def catch_up(self, requests: DataFrame) -> None:
        """Backfill every day in ``requests`` in order, partitioning once by day so each run reads only its likes."""
        partitioned_uri = intermediate_folder(self.spark, "requests-by-day").uri
        dated_requests = requests.withColumn("day", utc_date("ingest_time"))
        with temporary_settings(self.spark, PARTITIONED_WRITE_SETTINGS):
            dated_requests.hint("rebalance", "day").write.partitionBy(
                "day", "is_like"
            ).parquet(partitioned_uri)
        for day in SharedPath(self.spark, partitioned_uri).partition_values("day"):
            day_requests = self.spark.read.schema(requests.schema).parquet(
                f"{partitioned_uri}/day={day}"
            )
            self.run_day(date.fromisoformat(day), day_requests)

    def matches(self) -> DataFrame:
        """Return the matches from all runs, equivalent to a single full replay of the same requests."""
        return self._waits().filter(F.col("status") == "matched").select(*_MATCH.names)

    def summary(self) -> DataFrame:
        """Return per-run counts of new (``stored``), ``matched``, ``expired`` and still ``pending`` waits.

        Each wait is read once: from the run that closed it or, if it is still pending, from the latest run.
        """
        finished = self.finished_days()
        days = F.lit([day.isoformat() for day in finished]).cast("array<date>")
        runs = self.spark.range(1).select(F.explode(days).alias("run_date"))
        waits = self._waits().filter(
            (F.col("status") != "pending") | (F.col("run_date") == F.array_max(days))
        )
        event_dates = F.create_map(
            F.lit("stored"), utc_date("waiting_since"), "status", "run_date"
        )
        pending_delta = F.col("stored") - F.col("matched") - F.col("expired")
        return (
            waits.select(F.explode(event_dates).alias("event", "run_date"))
            .unionByName(runs, allowMissingColumns=True)
            .groupBy("run_date")
            .agg(
                *[
                    F.count_if(F.col("event") == event).alias(event)
                    for event in ("stored", "matched", "expired")
                ]
            )
            .withColumn(
                "pending", F.sum(pending_delta).over(Window.orderBy("run_date"))
            )
        )

    def _write_continued(
        self,
        pending_likes: DataFrame,
        new_likes: DataFrame,
        status: Column,
        staging_dir: OwnPath,
    ) -> None:
        """Apply a day's likes and write all resulting waits. Most pending pairs get no new like and skip the replay.

        A single pass writes those to their final partition and stages the rest under ``status=touched`` for replay.
        The pair hash is only used for routing, so collisions are harmless: an extra replay leaves a wait unchanged.
        """
        like_counts = new_likes.groupBy(
            F.hash(*PAIR_KEY_COLUMNS).alias("pair_hash")
        ).count()
        active_pairs = WorkingTable(
            like_counts, "active-pairs", most_likes=F.max("count")
        )
        joined = pending_likes.join(
            active_pairs.rows, F.hash(*PAIR_KEY_COLUMNS) == F.col("pair_hash"), "left"
        )
        pending_waits = joined.withColumns(
            dict.fromkeys(("reply_us", "reply_id"), F.lit(None).cast(LONG))
        )
        _append_waits(
            pending_waits,
            F.when(F.col("pair_hash").isNull(), status).otherwise("touched"),
            staging_dir,
        )

        touched_dir = staging_dir / "status=touched"
        skew_threshold = (
            HOT_PAIR_LIKES
            if (active_pairs.measured["most_likes"] or 0) >= HOT_PAIR_LIKES
            else None
        )
        replayed = LikeHistory(
            new_likes.unionByName(self._likes_behind(touched_dir)), skew_threshold
        ).waits(self.lifetime)
        _append_waits(replayed, status, staging_dir)
        touched_dir.discard()

    def _waits(self) -> DataFrame:
        self.root.make_folder()
        return self.spark.read.schema(
            columns(_WAIT, run_date=DATE, status=TEXT)
        ).parquet(self.root.uri)

    def _pending_after(self, day: date) -> DataFrame:
        """Return the likes still pending after the given day's run."""
        return self._likes_behind(self.root / f"run_date={day}" / "status=pending")

    def _likes_behind(self, folder: SharedPath) -> DataFrame:
        waits = (
            self.spark.read.schema(_WAIT).parquet(folder.uri)
            if folder.exists()
            else empty_dataframe(self.spark, _WAIT)
        )
        likes = waits.select(
            "first_request_id", "user_a_id", "user_b_id", "waiting_since", F.lit(True)
        )
        return request_likes(
            likes.toDF("request_id", "user_id", "target_id", "ingest_time", "is_like")
        )


def _append_waits(waits: DataFrame, status: Column, staging_dir: OwnPath) -> None:
    df = waits.select(
        *match_columns(),
        F.timestamp_micros("liked_us").alias("waiting_since"),
        status.alias("status"),
    )
    df.write.parquet(staging_dir.uri, mode="append", partitionBy="status")

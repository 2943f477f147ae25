"""Detect trending targets: users liked by many distinct users within a sliding window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.pairs import is_non_self_like
from requited.functions.times import DAY, HOUR, MINUTE, format_interval, to_micros
from requited.operators.joins import prefilter_by_batch_keys
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.tables import AppendTable, Batch, UpsertTable
from requited.streaming.clock import BEGINNING, END, confirmed_time
from requited.streaming.recent_rows import RecentRows
from requited.streaming.runtime import StreamRun, start_foreach_batch

TRENDING_TARGET = columns(window_start=TIME, target_id=TEXT, fans=LONG, likes=LONG)
_LIKE_SCHEMA = columns(user_id=TEXT, target_id=TEXT, ingest_time=TIME)
_WINDOW_KEYS = ("window_start", "target_id")


def _max_aggregations() -> list[Column]:
    return [F.max(name).alias(name) for name in ("fans", "likes")]


def _from(time_us: int) -> Column:
    return F.col("ingest_time") >= F.timestamp_micros(F.lit(time_us))


class TrendingTargets:
    """Writes a window's trending targets when the stream's clock passes the window's end.

    Likes are kept for ``retention``, so a late like updates its closed windows. Likes older than that are written
    to the ``too_late`` table. Spark's built-in windowed aggregation would silently drop both.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_fans: int = 10,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
        retention: timedelta = 10 * DAY,
    ):
        self.closed = UpsertTable(
            spark,
            f"{location}/closed",
            TRENDING_TARGET,
            _WINDOW_KEYS,
            _max_aggregations,
        )
        self.likes = RecentRows(spark, f"{location}/likes", _LIKE_SCHEMA, "ingest_time")
        self.too_late = AppendTable(spark, f"{location}/too_late", _LIKE_SCHEMA)
        self._min_fans = min_fans
        self._window = (format_interval(length), format_interval(slide))
        self._length_us = to_micros(length)
        self._memory_us = to_micros(retention)

    def start(self, swipes: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(
            swipes.filter(is_non_self_like()).select(*_LIKE_SCHEMA.names),
            self._handle,
            run,
        )

    def read(self) -> DataFrame:
        return self.closed.read()

    def with_open_windows(self) -> DataFrame:
        """Return the closed windows plus current results for open ones. The stream must be stopped."""
        closed_us = self.likes.progress().get("closed", BEGINNING)
        return self.closed.read().unionByName(
            self._crowded(self.likes.read(), closed_us, END)
        )

    def _handle(self, likes: DataFrame, batch: Batch) -> None:
        progress = self.likes.progress()
        is_retained = _from(self.likes.horizon + self._length_us)
        time_us = F.unix_micros("ingest_time")
        closed_us = progress.get("closed", BEGINNING)
        like_count, too_late_count, earliest_us, median_us = likes.agg(
            F.count("*"),
            F.count_if(~is_retained),
            F.min(F.when(is_retained, time_us)),
            F.percentile_approx(time_us, 0.5),
        ).first()
        if not like_count or self.likes.has(batch):
            return
        now_us = max(
            closed_us,
            confirmed_time(median_us, like_count, progress.get("median", BEGINNING)),
        )
        accepted_likes = likes.filter(is_retained)
        all_likes = accepted_likes.unionByName(self.likes.read())
        windows = self._crowded(all_likes, closed_us, now_us)
        if earliest_us is not None and earliest_us < closed_us:
            affected_likes = prefilter_by_batch_keys(
                all_likes, accepted_likes.filter(~_from(closed_us)), ["target_id"]
            )
            windows = windows.unionByName(
                self._crowded(affected_likes, earliest_us, closed_us)
            )
        if too_late_count:
            self.too_late.append(likes.filter(~is_retained), batch)
        self.closed.upsert(windows, batch)
        self.likes.advance(
            accepted_likes,
            now_us - self._memory_us - self._length_us,
            batch,
            closed=now_us,
            median=median_us,
        )

    def _crowded(self, likes: DataFrame, after_us: int, until_us: int) -> DataFrame:
        """Return the trending targets of windows that end in ``(after_us, until_us]``."""
        likes_in_range = likes.filter(
            _from(after_us - self._length_us) & ~_from(until_us)
        )
        windowed = likes_in_range.select(
            F.window("ingest_time", *self._window), "target_id", "user_id"
        )
        return (
            windowed.filter(F.unix_micros("window.end").between(after_us + 1, until_us))
            .groupBy(F.col("window.start").alias("window_start"), "target_id")
            .agg(F.count_distinct("user_id").alias("fans"), F.count("*").alias("likes"))
            .filter(F.col("fans") >= self._min_fans)
        )

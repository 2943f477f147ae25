"""Sessionize each user's swipes.

Spark's ``session_window`` would have to hold a session's distinct targets in one state value, which is unbounded for
a bot that never goes idle. Here an open session is stored as one row per target in a regular distributed table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.times import MINUTE, to_micros, period_index
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.tables import AppendTable, Batch, SnapshotTable
from requited.streaming.clock import BEGINNING
from requited.streaming.recent_rows import max_timestamp_us
from requited.streaming.runtime import StreamRun, start_foreach_batch

SESSION = columns(
    user_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    swipes=LONG,
    likes=LONG,
    targets=LONG,
)
# An interval of continuous user activity, with its swipe and like counts for one target.
_ACTIVITY_SCHEMA = columns(
    user_id=TEXT, start=TIME, end=TIME, target_id=TEXT, swipes=LONG, likes=LONG
)
_INTERVAL_KEYS = ("user_id", "start", "end")


def _sum_aggregations() -> list[Column]:
    return [F.sum("swipes").alias("swipes"), F.sum("likes").alias("likes")]


def _activity(swipes: DataFrame) -> DataFrame:
    return swipes.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("ingest_time").alias("start"),
        F.col("ingest_time").alias("end"),
        "target_id",
        F.lit(1).alias("swipes"),
        F.col("is_like").eqNullSafe(True).cast("int").alias("likes"),
    )


def _merge_intervals(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Merge activity intervals that are at most ``gap`` apart.

    Intervals that start in the same time bucket of that length always merge, so the window only sees one row per bucket.
    """
    bucketed = activity.withColumn("slot", period_index("start", gap))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_max_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("start") - F.unix_micros(
        previous_max_end
    ) > to_micros(gap)
    numbered = buckets.withColumn("is_break", is_new_session).withColumn(
        "session", F.count_if("is_break").over(user_window)
    )
    session_window = Window.partitionBy("user_id", "session")
    bounds = numbered.select(
        "user_id",
        "slot",
        F.min("start").over(session_window).alias("start"),
        F.max("end").over(session_window).alias("end"),
    )
    sessionized = bucketed.drop("start", "end").join(bounds, ["user_id", "slot"])
    return sessionized.groupBy(*_INTERVAL_KEYS, "target_id").agg(*_sum_aggregations())


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    return (
        activity.groupBy(*_INTERVAL_KEYS)
        .agg(*_sum_aggregations(), F.count("target_id"))
        .toDF(*SESSION.names)
    )


class Sessions:
    """Appends a session to ``closed`` once the time-ordered stream is more than ``gap`` past the session's end.

    Each batch writes one snapshot of its sessions. Closed sessions are aggregated from it, and the next batch skips them.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = 30 * MINUTE
    ):
        self.closed = AppendTable(spark, f"{location}/closed", SESSION)
        self._activity = SnapshotTable(
            spark, f"{location}/activity", _ACTIVITY_SCHEMA, keep=1
        )
        self._gap = gap

    def start(self, swipes: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(swipes, self._handle, run)

    def read(self) -> DataFrame:
        """Return all sessions, including current totals for open ones. The stream must be stopped."""
        return self.closed.read().unionByName(_aggregate_sessions(self.open()))

    def open(self) -> DataFrame:
        """Return the open sessions, with one row per session and target."""
        return self._activity.read().filter(self._can_go_on())

    def _clock(self) -> int:
        return self._activity.progress().get("clock", BEGINNING)

    def _can_go_on(self) -> Column:
        return F.unix_micros("end") + to_micros(self._gap) >= self._clock()

    def _handle(self, swipes: DataFrame, batch: Batch) -> None:
        clock = max_timestamp_us(swipes, "ingest_time", self._clock())
        activity = _merge_intervals(
            _activity(swipes).unionByName(self.open()), self._gap
        )
        self._activity.overwrite(activity, batch, {"clock": clock})
        self.closed.append(
            _aggregate_sessions(self._activity.read().filter(~self._can_go_on())), batch
        )

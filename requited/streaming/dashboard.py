"""Serving tables for the live dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.functions.times import SECOND, to_micros
from requited.operators.rates import (
    CHART_POINTS,
    match_stats,
    rate_chart,
    recent_deliveries,
)
from requited.schemas import INT, LONG, MATCH_DELIVERY, TEXT, TIME, columns
from requited.sources.tables import Batch, SnapshotTable
from requited.streaming.counters import velocity_counters
from requited.streaming.runtime import StreamRun, cached, start_foreach_batch

# Each snapshot row populates exactly one of these three structs.
_SNAPSHOT_SCHEMA = columns(
    stats=columns(
        total_matches=LONG,
        current_second=TIME,
        matches_per_second=LONG,
        peak_rate=LONG,
        peak_second=TIME,
    ),
    chart=columns(point_no=INT, second_start=TIME, matches=LONG),
    recent=columns(columns(list_no=INT), MATCH_DELIVERY, time_label=TEXT),
)
# Retain enough snapshots for in-flight reads to finish.
_RETAINED_SNAPSHOTS = 60


class Dashboard:
    """Writes one snapshot per batch with summary stats, the recent per-second rate chart and the latest matches.

    All per-second counts are retained, because a late delivery can make any second the new peak. Each batch
    only reads counts from just before its earliest delivery onward.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.velocity = velocity_counters(spark, f"{location}/velocity")
        self.snapshot = SnapshotTable(
            spark, f"{location}/snapshot", _SNAPSHOT_SCHEMA, keep=_RETAINED_SNAPSHOTS
        )

    def start(self, deliveries: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(deliveries, self._handle, run)

    def read(self) -> DataFrame:
        """Return the summary stats: total matches, current rate and peak rate."""
        return (
            self._panel("stats")
            if self.snapshot.latest()
            else match_stats(self.velocity.read())
        )

    def chart(self) -> DataFrame:
        return self._panel("chart")

    def recent(self) -> DataFrame:
        return self._panel("recent")

    def _panel(self, name: str) -> DataFrame:
        return self.snapshot.read().filter(F.isnotnull(name)).select(f"{name}.*")

    def _handle(self, deliveries: DataFrame, batch: Batch) -> None:
        with cached(deliveries):
            delivery_count, earliest_us = deliveries.agg(
                F.count("*"), F.min(F.unix_micros("received_at"))
            ).first()
            if delivery_count:
                self.velocity.add(deliveries, batch)
                self._refresh(
                    deliveries,
                    self.snapshot.progress().get("total", 0) + delivery_count,
                    earliest_us,
                    batch,
                )

    def _refresh(
        self, deliveries: DataFrame, total: int, earliest_us: int, batch: Batch
    ) -> None:
        start_time = F.timestamp_micros(
            F.lit(earliest_us - CHART_POINTS * to_micros(SECOND))
        )
        affected_counts = self.velocity.read().filter(
            F.col("second_start") >= start_time
        )
        previous_peak = self._panel("stats").select("peak_second", "peak_rate")
        panels = {
            "stats": match_stats(affected_counts.union(previous_peak)).withColumn(
                "total_matches", F.lit(total).cast("bigint")
            ),
            "chart": rate_chart(affected_counts),
            "recent": recent_deliveries(
                deliveries.unionByName(self.recent().select(*MATCH_DELIVERY.names))
            ),
        }
        struct_dfs = [
            df.select(F.struct(*_SNAPSHOT_SCHEMA[name].dataType.names).alias(name))
            for name, df in panels.items()
        ]
        snapshot = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
        )
        self.snapshot.overwrite(snapshot, batch, {"total": total})

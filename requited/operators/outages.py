"""Outage detection based on overdue match notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.functions.times import MINUTE, floor_div, is_plausible_ms, to_micros
from requited.operators.ordering import top_per_group, with_preceding_aggregates
from requited.sources.scratch import materialize


def find_outages(deliveries: DataFrame, allowed_delay: timedelta = MINUTE) -> DataFrame:
    """Return each continuous interval with overdue matches, with match and user counts, peak backlog and max delay.

    A match is overdue from ``allowed_delay`` after its creation until its first delivery. The backlog is a running
    sum partitioned by minute, so the work stays distributed even if a single outage covers every match.
    """
    overdue = materialize(_overdue_matches(deliveries, allowed_delay), "overdue")
    backlog = materialize(_backlog(overdue), "backlog")
    outages = backlog.groupBy("start_us").agg(
        F.max("us").alias("end_us"), F.max("backlog").alias("peak_backlog")
    )
    joined = overdue.join(backlog, F.col("due_us") == F.col("us"))
    users = joined.select(
        "start_us",
        "delay_ms",
        F.posexplode(F.array("user_a_id", "user_b_id")).alias("side", "user"),
    )
    impact = users.groupBy("start_us").agg(
        F.count_if(F.col("side") == 0).alias("matches"),
        F.count_distinct("user").alias("users"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return outages.join(impact, "start_us").select(
        F.timestamp_micros("start_us").alias("started_at"),
        F.timestamp_micros("end_us").alias("ended_at"),
        "matches",
        "users",
        "peak_backlog",
        "max_delay_ms",
    )


def _overdue_matches(deliveries: DataFrame, allowed_delay: timedelta) -> DataFrame:
    first_deliveries = top_per_group(
        deliveries, ["match_id"], ["received_at", "delivery_id"], 1, "attempt"
    )
    matched_ms = F.when(
        is_plausible_ms(F.col("match_timestamp")), F.col("match_timestamp")
    )
    return first_deliveries.select(
        "user_a_id",
        "user_b_id",
        (matched_ms * 1000 + to_micros(allowed_delay)).alias("due_us"),
        F.unix_micros("received_at").alias("received_us"),
        (F.unix_millis("received_at") - matched_ms).alias("delay_ms"),
    ).filter(F.col("due_us") < F.col("received_us"))


def _backlog(overdue: DataFrame) -> DataFrame:
    """Return the updated ``backlog`` and the outage start for each timestamp at which a match is due or delivered.

    Deltas at the same timestamp are summed, so adjacent intervals merge into one outage.
    """
    events = overdue.selectExpr("stack(2, due_us, 1, received_us, -1) AS (us, change)")
    deltas = events.groupBy("us").agg(F.sum("change").alias("change"))
    minute = floor_div(F.col("us"), to_micros(MINUTE))
    prev_backlog = F.coalesce("before", F.lit(0))
    totals = with_preceding_aggregates(
        deltas, ["us"], minute, {"before": (F.sum, "change")}
    ).select(
        "us",
        (prev_backlog + F.col("change")).alias("backlog"),
        F.when(prev_backlog == 0, F.col("us")).alias("opens"),
    )
    filled = with_preceding_aggregates(
        materialize(totals, "levels"), ["us"], minute, {"opened": (F.max, "opens")}
    )
    return filled.select(
        "us", "backlog", F.coalesce("opens", "opened").alias("start_us")
    )

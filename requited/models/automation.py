"""Scoring swipers for automated behaviour. There are no labels, so each is compared with the population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import (
    PAIR_KEY_COLUMNS,
    has_distinct_users,
    unordered_pair,
)
from requited.functions.times import HOUR, MINUTE, period_index
from requited.models.classifier import clamp, count_or_zero, logistic
from requited.sources.scratch import WorkingTable

SIGNALS = ("swipes_per_minute", "like_rate", "off_hours", "one_way_share")

# Every swiper is credited with this many ordinary swipes, so that a handful of odd ones proves nothing.
_PRIOR_SWIPES = 20
# No signal counts for more than this many standard deviations, and a sum of that many scores one half.
_SIGNAL_CAP = 6.0


def _compute_activity_features(swipes: DataFrame) -> DataFrame:
    """Pace within active minutes, like rate, and how quiet (0 to 1) the service is at the user's times of day."""
    hour = (
        F.pmod(period_index("ingest_time", HOUR), F.lit(24)).cast("int").alias("hour")
    )
    volumes = dict(swipes.groupBy(hour).count().collect())
    quietness = F.lit(
        [
            1 - volumes.get(each, 0) / max(volumes.values(), default=1)
            for each in range(24)
        ]
    )
    minutes = swipes.groupBy("user_id", period_index("ingest_time", MINUTE), hour).agg(
        F.count("*").alias("swipes"), F.count_if("is_like").alias("likes")
    )
    return minutes.groupBy("user_id").agg(
        F.sum("swipes").alias("swipes"),
        F.avg("swipes").alias("swipes_per_minute"),
        (F.sum("likes") / F.sum("swipes")).alias("like_rate"),
        F.avg(F.get(quietness, "hour")).alias("off_hours"),
    )


def _unreciprocated_target_share(swipes: DataFrame) -> DataFrame:
    """The share of a user's targets who never swiped on them. People meet in pools; a script swipes on anyone."""
    from_lo = F.col("user_id") < F.col("target_id")
    pairs = (
        swipes.filter(has_distinct_users())
        .groupBy(*unordered_pair())
        .agg(
            F.bool_or(from_lo).alias("user_lo_swiped"),
            F.bool_or(~from_lo).alias("user_hi_swiped"),
        )
    )
    swipers = F.array_compact(
        F.array(
            *[F.when(F.col(f"{user}_swiped"), F.col(user)) for user in PAIR_KEY_COLUMNS]
        )
    )
    one_way = (F.col("user_lo_swiped") != F.col("user_hi_swiped")).cast("int")
    sides = pairs.select(F.explode(swipers).alias("user_id"), one_way.alias("one_way"))
    return sides.groupBy("user_id").agg(F.avg("one_way").alias("one_way_share"))


def automation_scores(lake: DataFrame) -> DataFrame:
    """Each swiper's four signals, the ``strongest_signal``, and an ``automation_score`` between 0 and 1.

    A signal counts by how many standard deviations it lies above the mean swiper's, shrunk where there are few
    swipes behind it. The score ranks accounts for inspection; it is not a calibrated probability.
    """
    swipes = lake.filter(F.col("user_id").isNotNull())
    signals = _compute_activity_features(swipes).join(
        _unreciprocated_target_share(swipes), "user_id", "left"
    )
    moments = {
        f"{name}_{of.__name__}": of(name)
        for name in SIGNALS
        for of in (F.avg, F.stddev_pop)
    }
    swipers = WorkingTable(
        signals.withColumn("one_way_share", count_or_zero("one_way_share")),
        "signals",
        **moments,
    )
    evidence = F.col("swipes") / (F.col("swipes") + _PRIOR_SWIPES)

    def excess(name: str) -> Column:
        mean = swipers.measured[f"{name}_avg"]
        deviation = swipers.measured[f"{name}_stddev_pop"]
        return (
            evidence * clamp((F.col(name) - mean) / deviation, _SIGNAL_CAP)
            if deviation
            else F.lit(0.0)
        )

    strongest = F.greatest(
        *[
            F.struct(excess(name).alias("excess"), F.lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    suspicion = sum(F.greatest(excess(name), F.lit(0.0)) for name in SIGNALS)
    return swipers.rows.withColumns(
        {
            "strongest_signal": strongest["name"],
            "automation_score": logistic(suspicion - _SIGNAL_CAP),
        }
    )

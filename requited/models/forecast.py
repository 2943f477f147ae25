"""Hourly swipe volume forecasting. After the initial aggregation, every step works on one row per hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.times import DAY, HOUR, floor_div, to_micros, period_index
from requited.sources.scratch import WorkingTable

_DAY_HOURS, _WEEK_DAYS = DAY // HOUR, 7
_WEEK_HOURS = _WEEK_DAYS * _DAY_HOURS
# Fraction of the historical weekly growth that is carried into the forecast.
_TREND_DAMPING = 0.5


def backtest_volume(swipes: DataFrame) -> DataFrame:
    """Forecast the data's last seven UTC days from prior full weeks, alongside actual and previous-week counts.

    The forecast is a level times a seasonal index. The level is the previous week's mean plus a damped trend. The
    index blends the hour-of-week average with the smoother product of weekday and hour-of-day averages, weighting
    the former by how far their difference exceeds sampling noise (James-Stein shrinkage).
    """
    counts = swipes.groupBy(period_index("ingest_time", HOUR).alias("hour")).agg(
        F.count("*").alias("swipes")
    )
    hourly = WorkingTable(counts, "hourly", first=F.min("hour"), last=F.max("hour"))
    first_day, last_day = (
        (hourly.measured[bound] or 0) // _DAY_HOURS for bound in ("first", "last")
    )
    weeks = max(2, (last_day + 1 - first_day) // _WEEK_DAYS) if hourly.count else 0
    end = (last_day + 1) * _DAY_HOURS
    hours = (
        swipes.sparkSession.range(end - weeks * _WEEK_HOURS, end)
        .toDF("hour")
        .join(hourly.rows, "hour", "left")
    )

    weeks_back = F.col("weeks_back")
    seasonal = WorkingTable(
        _with_seasonal_indices(
            hours.fillna(0).withColumn(
                "weeks_back", floor_div(end - 1 - F.col("hour"), _WEEK_HOURS)
            )
        ),
        "shapes",
        level=F.avg(F.when(weeks_back == 1, F.col("swipes"))),
        growth=F.regr_slope("swipes", F.when(weeks_back > 0, -weeks_back)),
        noise_share=F.try_divide(
            F.sum("noise"), F.sum((F.col("own") - F.col("smooth")) ** 2)
        ),
    )
    level, growth, noise_share = (
        seasonal.measured[name] for name in ("level", "growth", "noise_share")
    )
    next_level = max(0.0, (level or 0.0) + _TREND_DAMPING * (growth or 0.0))
    shrinkage = 1.0 if noise_share is None else min(1.0, noise_share)
    seasonal_index = F.coalesce(
        shrinkage * F.col("smooth") + (1 - shrinkage) * F.col("own"), F.lit(1.0)
    )
    return seasonal.rows.filter(weeks_back == 0).select(
        F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("hour_start"),
        F.col("swipes").alias("actual_swipes"),
        "previous_week_swipes",
        (next_level * seasonal_index).alias("forecast_swipes"),
    )


def _with_seasonal_indices(hours: DataFrame) -> DataFrame:
    """Add raw (``own``) and smoothed seasonal indices from earlier weeks, and the raw index's sampling variance."""
    hour = F.col("hour")
    hour_of_week_window = Window.partitionBy(F.pmod(hour, F.lit(_WEEK_HOURS)))
    hour_of_day_window = Window.partitionBy(F.pmod(hour, F.lit(_DAY_HOURS)))
    weekday_window = Window.partitionBy(
        F.pmod(floor_div(hour, _DAY_HOURS), F.lit(_WEEK_DAYS))
    )
    weekly_mean = F.avg("swipes").over(Window.partitionBy("weeks_back"))
    normalised = hours.withColumn(
        "relative", F.when(F.col("weeks_back") > 0, F.try_divide("swipes", weekly_mean))
    )
    return normalised.withColumns(
        {
            "own": F.avg("relative").over(hour_of_week_window),
            "noise": F.var_samp("relative").over(hour_of_week_window)
            / F.count("relative").over(hour_of_week_window),
            "smooth": F.avg("relative").over(hour_of_day_window)
            * F.avg("relative").over(weekday_window),
            "previous_week_swipes": F.lag("swipes").over(
                hour_of_week_window.orderBy(hour)
            ),
        }
    )

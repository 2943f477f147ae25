"""Like and reply prediction.

Both models train on a time-based split that mirrors inference: features come from earlier lake data and labels from
later data. New swipes are scored using features from the whole lake, and never leak into those features.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.pairs import (
    PAIR_KEY_COLUMNS,
    has_both_ids,
    is_non_self_like,
    recipient,
    sender,
)
from requited.functions.times import DAY, HOUR, to_micros, period_index
from requited.models.classifier import count_or_zero, fit_probability, smoothed_log_odds
from requited.operators.like_history import LIKE_LIFETIME, pair_likes
from requited.operators.matching import latest_ingest_time
from requited.sources.scratch import materialize, scratch_scope

# Time constant of the exponential decay on past activity, which estimates whether a user is still active.
_ACTIVITY_DECAY_TIME = 10 * DAY


def _split_by_time(swipes: DataFrame, quantile: float) -> tuple[DataFrame, DataFrame]:
    """Split into earlier and later swipes at the end of the hour containing the given ingest time quantile."""
    hour = period_index("ingest_time", HOUR)
    cutoff_hour = swipes.agg(F.percentile(hour, quantile)).first()[0] or 0
    return swipes.filter(hour <= cutoff_hour), swipes.filter(hour > cutoff_hour)


def _with_history_features(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add swiper (``user_*``), target (``target_*``) and pair features computed from ``history``.

    The join keys are 64-bit hashes of the ids, which makes the shuffles several times smaller.
    """
    user_key = F.xxhash64("user_id")
    target_key = F.xxhash64("target_id")
    pair_keys = {
        "lo": F.least(user_key, target_key),
        "hi": F.greatest(user_key, target_key),
    }
    sent_by = {"lo": user_key <= target_key, "hi": user_key > target_key}
    age_us = F.unix_micros(latest_ingest_time(history)) - F.unix_micros("ingest_time")
    weighted = history.filter(has_both_ids()).withColumns(
        {**pair_keys, "weight": F.exp(-age_us / to_micros(_ACTIVITY_DECAY_TIME))}
    )
    pair_features = weighted.groupBy(*pair_keys).agg(
        *[
            F.bool_or(F.when(sent, F.col("is_like"))).alias(f"{side}_liked")
            for side, sent in sent_by.items()
        ],
        *[
            F.max(F.when(sent, F.col("weight").cast("float"))).alias(f"{side}_weight")
            for side, sent in sent_by.items()
        ],
    )
    pair_features = materialize(pair_features, "relations")

    def side_struct(side: str, other: str) -> Column:
        fields = {
            "key": side,
            "gave": f"{side}_liked",
            "got": f"{other}_liked",
            "weight": f"{side}_weight",
        }
        return F.struct(*[F.col(source).alias(name) for name, source in fields.items()])

    user_features = (
        pair_features.select(
            F.inline(F.array(side_struct("lo", "hi"), side_struct("hi", "lo")))
        )
        .groupBy("key")
        .agg(
            F.count("gave").alias("decisions"),
            F.count_if("gave").alias("likes"),
            F.count("got").alias("viewers"),
            F.count_if("got").alias("fans"),
            F.count_if(F.col("gave") & F.col("got")).alias("mutuals"),
            F.sum("weight").alias("activity"),
        )
    )
    user_features = materialize(user_features, "people")
    df = df.withColumns(
        {**pair_keys, "user_key": user_key, "target_key": target_key}
    ).join(pair_features, [*pair_keys], "left")
    df = df.withColumn(
        "own",
        F.when(sent_by["lo"], side_struct("lo", "hi")).otherwise(
            side_struct("hi", "lo")
        ),
    )
    for role in ("user", "target"):
        df = df.join(
            user_features.toDF(*[f"{role}_{name}" for name in user_features.columns]),
            f"{role}_key",
            "left",
        )
    return df


def _preference_features() -> list[Column]:
    return [
        smoothed_log_odds("user_likes", "user_decisions"),
        smoothed_log_odds("target_fans", "target_viewers"),
        *[
            F.col(name).eqNullSafe(liked)
            for name in ("own.gave", "own.got")
            for liked in (True, False)
        ],
    ]


def predict_likes(lake: DataFrame, swipes: DataFrame) -> DataFrame:
    """Predict each complete swipe's ``like_probability`` from swiper and target like rates and the pair's history."""
    is_decision = has_both_ids() & F.col("is_like").isNotNull()
    decisions = lake.filter(is_decision)
    earlier, later = _split_by_time(decisions, 0.7)
    with scratch_scope():
        probability = fit_probability(
            _with_history_features(later, earlier), "is_like", _preference_features()
        )
    features_df = _with_history_features(swipes.filter(is_decision), decisions)
    return features_df.select(*swipes.columns, probability.alias("like_probability"))


def label_first_likes(
    swipes: DataFrame, lifetime: timedelta = LIKE_LIFETIME
) -> DataFrame:
    """Label whether each pair's first like was ``liked_back`` within ``lifetime``, skipping likes newer than that."""
    from_lo = F.col("from_lo")
    liked_us = F.col("liked_us")
    first_likes = (
        pair_likes(swipes.filter(is_non_self_like()), "ingest_time")
        .groupBy(*PAIR_KEY_COLUMNS)
        .agg(
            F.min(F.when(from_lo, liked_us)).alias("lo_us"),
            F.min(F.when(~from_lo, liked_us)).alias("hi_us"),
        )
        .filter(~F.col("lo_us").eqNullSafe(F.col("hi_us")))
        .withColumn("liked_us", F.least("lo_us", "hi_us"))
        .withColumn("from_lo", liked_us.eqNullSafe(F.col("lo_us")))
    )
    return first_likes.filter(
        liked_us + to_micros(lifetime) <= F.unix_micros(latest_ingest_time(swipes))
    ).select(
        sender().alias("user_id"),
        recipient().alias("target_id"),
        F.timestamp_micros(liked_us).alias("liked_at"),
        (F.abs(F.col("lo_us") - F.col("hi_us")) < to_micros(lifetime))
        .eqNullSafe(True)
        .alias("liked_back"),
    )


def predict_replies(
    lake: DataFrame, swipes: DataFrame, lifetime: timedelta = LIKE_LIFETIME
) -> DataFrame:
    """Predict the ``probability`` that each first like in ``swipes`` is reciprocated within ``lifetime``."""
    features = [
        *_preference_features(),
        smoothed_log_odds("target_mutuals", "target_fans"),
        smoothed_log_odds("user_mutuals", "user_likes"),
        smoothed_log_odds("target_likes", "target_decisions"),
        smoothed_log_odds("user_fans", "user_viewers"),
        F.log1p(count_or_zero("target_activity")),
        count_or_zero("target_decisions") == 0,
        F.log(
            (count_or_zero("target_decisions") + 2)
            / (count_or_zero("target_viewers") + 2)
        ),
    ]
    earlier, later = _split_by_time(lake, 0.45)
    with scratch_scope():
        probability = fit_probability(
            _with_history_features(label_first_likes(later, lifetime), earlier),
            "liked_back",
            features,
        )
    first_likes = label_first_likes(swipes, lifetime)
    return _with_history_features(first_likes, lake).select(
        *first_likes.columns, probability.alias("probability")
    )

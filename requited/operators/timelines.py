"""Build, paginate, repair and audit per-user match timelines."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited import schemas
from requited.operators.ordering import top_per_group
from requited.sources.timeline import KEY, Timeline, write_position

# Key prefixes, followed by the owner id (pk) and the match time in unpadded epoch milliseconds (sk).
OWNER_PREFIX, TIME_PREFIX = "USER#", "MATCH#"


def owner_key(user_id: Column | str) -> Column:
    return F.concat(F.lit(OWNER_PREFIX), user_id)


def _strip_prefix(prefix: str, key: str) -> Column:
    return F.substr(key, F.lit(len(prefix) + 1))


def item_owner_id() -> Column:
    """Extract the owner id from an item's ``pk``, or return null if the prefix is missing."""
    return F.when(
        F.col("pk").startswith(OWNER_PREFIX), _strip_prefix(OWNER_PREFIX, "pk")
    )


def fan_out(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per side, adding ``side``, ``owner_id``, ``partner_id`` and the item key."""

    def build_side(side: str, owner: str, partner: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(owner).alias("owner_id"),
            F.col(partner).alias("partner_id"),
        )

    sides = F.array(
        build_side("a", "user_a_id", "user_b_id"),
        build_side("b", "user_b_id", "user_a_id"),
    )
    return matches.select("*", F.inline(sides)).withColumns(
        {
            "pk": owner_key("owner_id"),
            "sk": F.concat(F.lit(TIME_PREFIX), F.col("match_timestamp").cast("string")),
        }
    )


def timeline_puts(matches: DataFrame, position: Column) -> DataFrame:
    """Build two timeline items per match, with the write position used for last-write-wins resolution."""
    return fan_out(matches).select(*schemas.TIMELINE_ITEM.names, position)


def lossless_fan_out(deliveries: DataFrame) -> DataFrame:
    """Fan out the first delivery of each match. ``key_shared`` flags key collisions with another match."""
    value_cols = ("user_a_id", "user_b_id", "match_timestamp")
    first_delivery = F.min(F.struct("received_at", "delivery_id", *value_cols))
    sides = fan_out(
        deliveries.groupBy("match_id").agg(
            *[first_delivery[name].alias(name) for name in value_cols]
        )
    )
    # A self-match produces two rows with the same key, so count it only once.
    is_distinct_item = (F.col("side") == "a") | (
        F.col("owner_id") != F.col("partner_id")
    )
    collisions = (
        sides.filter(is_distinct_item).groupBy(*KEY).count().filter(F.col("count") > 1)
    )
    return sides.join(collisions, [*KEY], "left").select(
        "match_id",
        "side",
        "owner_id",
        "partner_id",
        *KEY,
        F.col("count").isNotNull().alias("key_shared"),
    )


def timeline_pages(
    items: DataFrame,
    page_size: int = 10,
    before_ms: int | None = None,
    since_ms: int | None = None,
    user_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return each user's latest items in a time range.

    Timestamps are compared numerically because 999 would sort after 1000 lexicographically.
    """
    if user_ids is not None:
        items = items.filter(
            F.col("pk").isin([OWNER_PREFIX + user_id for user_id in user_ids])
        )
    is_valid_key = F.col("pk").startswith(OWNER_PREFIX) & F.col("sk").rlike(
        rf"\A{TIME_PREFIX}-?[0-9]+\z"
    )
    parsed = items.filter(is_valid_key).withColumn(
        "match_timestamp", _strip_prefix(TIME_PREFIX, "sk").try_cast("bigint")
    )
    time = F.col("match_timestamp")
    in_range = (
        time.isNotNull()
        & (before_ms is None or time < before_ms)
        & (since_ms is None or time >= since_ms)
    )
    return top_per_group(
        parsed.filter(in_range), ["pk"], [time.desc(), "sk"], page_size, "item_no"
    ).select(
        _strip_prefix(OWNER_PREFIX, "pk").alias("user_id"),
        "item_no",
        "match_timestamp",
        "partner_id",
        "match_id",
    )


def merge_deliveries(timeline: Timeline, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the timeline and return all stored items with their ``merge_action``."""
    previous_items = timeline.items()
    puts = timeline_puts(
        deliveries,
        write_position(log_time=F.col("received_at"), origin_id=F.col("delivery_id")),
    )
    timeline.upsert(puts)

    value = F.struct("partner_id", "match_id")
    put_keys = puts.select(*KEY).distinct().withColumn("was_put", F.lit(True))
    action = (
        F.when(F.col("was_put").isNull(), "untouched")
        .when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == value, "unchanged")
        .otherwise("updated")
    )
    return (
        timeline.items()
        .join(put_keys, [*KEY], "left")
        .join(previous_items.select(*KEY, value.alias("earlier")), [*KEY], "left")
        .select(*schemas.TIMELINE_ITEM.names, action.alias("merge_action"))
    )


def find_unmirrored_items(items: DataFrame) -> DataFrame:
    """Find items with no matching item in the partner's timeline, caused by a partial write or an overwrite."""
    mirrors = items.select(
        *[F.col(name).alias(f"mirror_{name}") for name in schemas.TIMELINE_ITEM.names]
    )
    is_mirror = (F.col("mirror_pk") == owner_key("partner_id")) & (
        F.col("mirror_sk") == F.col("sk")
    )
    is_complete = (
        F.col("partner_id").isNotNull()
        & F.col("match_id").isNotNull()
        & F.col("pk").startswith(OWNER_PREFIX)
    )
    is_consistent = (F.col("mirror_match_id") == F.col("match_id")) & (
        owner_key("mirror_partner_id") == F.col("pk")
    )
    problem = (
        F.when(~is_complete, "incomplete")
        .when(F.col("mirror_pk").isNull(), "mirror_missing")
        .when(~is_consistent.eqNullSafe(True), "mirror_differs")
    )
    audited = items.join(mirrors, is_mirror, "left").select(
        *schemas.TIMELINE_ITEM.names, problem.alias("problem")
    )
    return audited.filter(F.col("problem").isNotNull())

"""Jobs that serve, backfill and audit user match timelines."""

from pyspark.sql import DataFrame, SparkSession

from requited.operators import timelines
from requited.plans.sql_parts import fan_out_sql
from requited.sources.inputs import read_input
from requited.sources.warehouse import Warehouse

PAGE_BEFORE_MS = 1_737_158_400_000


def match_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out each match to one row per side and flag timeline key collisions.

    A timeline stores only one item per user and millisecond, whereas this output retains all colliding rows.
    """
    return timelines.lossless_fan_out(read_input(spark, sf_dir, "match_feed"))


MATCH_FAN_OUT_SQL = f"""
WITH firsts AS (
    SELECT * FROM match_feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at, delivery_id) = 1
)
SELECT match_id, side, owner_id, partner_id, pk, sk,
       count(DISTINCT match_id) OVER (PARTITION BY pk, sk) > 1 AS key_shared
FROM {fan_out_sql("firsts")}
"""


def user_timeline(
    spark: SparkSession,
    sf_dir: str,
    page_size: int = 10,
    before_ms: int = PAGE_BEFORE_MS,
) -> DataFrame:
    """Return one page of each user's match history, newest first."""
    return timelines.timeline_pages(
        read_input(spark, sf_dir, "match_timeline"), page_size, before_ms
    )


USER_TIMELINE_SQL = f"""
SELECT pk[6:] AS user_id, (row_number() OVER (PARTITION BY pk ORDER BY match_timestamp DESC, sk))::INT AS item_no,
       match_timestamp, partner_id, match_id
FROM (SELECT *, TRY_CAST(sk[7:] AS BIGINT) AS match_timestamp FROM match_timeline
      WHERE starts_with(pk, 'USER#') AND regexp_full_match(sk, 'MATCH#-?[0-9]+'))
WHERE match_timestamp < {PAGE_BEFORE_MS}
QUALIFY item_no <= 10
"""


def timeline_backfill_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the timeline backup and merge the notification history into it.

    Each item is reported as inserted, updated, unchanged or untouched.
    """
    timeline = Warehouse.fresh(spark).timeline
    timeline.restore(read_input(spark, sf_dir, "match_timeline"))
    return timelines.merge_deliveries(timeline, read_input(spark, sf_dir, "match_feed"))


TIMELINE_BACKFILL_MERGE_SQL = f"""
WITH puts AS (
    SELECT * FROM {fan_out_sql("match_feed")}
    QUALIFY row_number() OVER (PARTITION BY pk, sk ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT pk, sk, coalesce(p.partner_id, t.partner_id) AS partner_id, coalesce(p.match_id, t.match_id) AS match_id,
       CASE WHEN p.pk IS NULL THEN 'untouched' WHEN t.pk IS NULL THEN 'inserted'
            WHEN p.partner_id = t.partner_id AND p.match_id = t.match_id THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM match_timeline t FULL JOIN puts p USING (pk, sk)
"""


def timeline_mirror_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find timeline items with no corresponding item in the partner's timeline.

    These result from partial writes or overwrites.
    """
    return timelines.find_unmirrored_items(read_input(spark, sf_dir, "match_timeline"))


TIMELINE_MIRROR_AUDIT_SQL = """
SELECT t.*,
       CASE WHEN t.partner_id IS NULL OR t.match_id IS NULL OR NOT starts_with(t.pk, 'USER#') THEN 'incomplete'
            WHEN m.pk IS NULL THEN 'mirror_missing'
            WHEN m.match_id IS DISTINCT FROM t.match_id OR m.partner_id IS DISTINCT FROM t.pk[6:]
            THEN 'mirror_differs' END AS problem
FROM match_timeline t LEFT JOIN match_timeline m ON m.pk = 'USER#' || t.partner_id AND m.sk = t.sk
WHERE problem IS NOT NULL
"""

"""Account lifecycle jobs: user dimension history and closed account erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.functions.times import DAY, EPOCH, period_index
from requited.operators.erasure import erase_closed_accounts, stored_pairs
from requited.operators.user_history import UserHistory
from requited.sources.inputs import read_input
from requited.sources.scratch import new_folder
from requited.sources.warehouse import Warehouse


def user_dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill SCD Type 2 tier and region history from the lake, then merge in the user dimension.

    The dimension holds only current values, which are treated as effective from the midnight after the last swipe
    in the lake.
    """
    lake = read_input(spark, sf_dir, "swipe_lake")
    history = UserHistory(spark, new_folder(spark, "user-history"))
    last_day = lake.agg(period_index(F.max("ingest_time"), DAY)).first()[0]
    if last_day is not None:
        history.load(lake)
        history.merge(
            read_input(spark, sf_dir, "user_dim"), EPOCH + (last_day + 1) * DAY
        )
    return history.read()


USER_DIMENSION_HISTORY_SQL = """
WITH seen AS (
    SELECT user_id, subscription_tier, nullif(region, '') AS region, ingest_time AS valid_from FROM swipe_lake
    UNION
    SELECT user_id, subscription_tier, nullif(region, ''),
           (SELECT date_trunc('day', max(ingest_time)) + INTERVAL 24 HOUR FROM swipe_lake)
    FROM user_dim
), agreed AS (
    SELECT * FROM seen
    WHERE user_id IS NOT NULL AND valid_from IS NOT NULL AND coalesce(subscription_tier, region) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id, valid_from) = 1
), starts AS (
    SELECT * FROM agreed WINDOW own AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY subscription_tier IS DISTINCT FROM lag(subscription_tier) OVER own
         OR region IS DISTINCT FROM lag(region) OVER own
)
SELECT *, (row_number() OVER own)::INT AS version, lead(valid_from) OVER own AS valid_to
FROM starts WINDOW own AS (PARTITION BY user_id ORDER BY valid_from)
"""


def closed_account_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the lake, timeline and deliveries, erase closed accounts, and count the remaining rows per user pair.

    An account is closed if it appears in neither the user dimension nor the swipe requests. Other users' rows that
    reference it are also deleted.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.lake.store(read_input(spark, sf_dir, "swipe_lake"))
    warehouse.timeline.restore(read_input(spark, sf_dir, "match_timeline"))
    warehouse.deliveries.add(read_input(spark, sf_dir, "match_feed"))
    dim_ids, active_ids = (
        read_input(spark, sf_dir, name).select("user_id")
        for name in ("user_dim", "swipe_requests")
    )
    erase_closed_accounts(warehouse, dim_ids.union(active_ids))
    return (
        stored_pairs(warehouse)
        .groupBy("table_name", "first_id", "second_id")
        .agg(F.count("*").alias("kept_rows"))
    )


CLOSED_ACCOUNT_ERASURE_SQL = """
WITH accounts AS (SELECT user_id FROM user_dim UNION SELECT user_id FROM swipe_requests)
SELECT *, count(*) AS kept_rows
FROM (SELECT 'swipe_lake' AS table_name, user_id AS first_id, target_id AS second_id FROM swipe_lake
      UNION ALL SELECT 'match_timeline', if(starts_with(pk, 'USER#'), pk[6:], NULL), partner_id FROM match_timeline
      UNION ALL SELECT 'match_feed', user_a_id, user_b_id FROM match_feed)
WHERE (first_id IS NULL OR first_id IN (FROM accounts)) AND (second_id IS NULL OR second_id IN (FROM accounts))
GROUP BY ALL
"""

"""Batch matching jobs and analyses that replay the matcher."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from requited.functions.times import DAY, to_micros
from requited.operators import match_analysis, matching
from requited.operators.daily_matching import DailyMatcher
from requited.plans.sql_parts import REQUEST_WAITS, UNAMBIGUOUS_USERS, replay_likes_sql
from requited.sources.inputs import read_input
from requited.sources.scratch import new_folder

COMPARED_LIFETIMES = {
    "1d": DAY,
    "7d": 7 * DAY,
    "15d": 15 * DAY,
    "30d": 30 * DAY,
    "never": None,
}
RESTART = datetime(2025, 3, 10, tzinfo=UTC)


def detect_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all mutual-like matches in the swipe requests.

    Reproduces the streaming matcher's output for backfills and audits. User A liked first and user B reciprocated;
    ``match_id`` is deterministic across runs.
    """
    return matching.detect_matches(read_input(spark, sf_dir, "swipe_requests"))


DETECT_MATCHES_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS}
SELECT reply_id AS request_id, request_id AS first_request_id, waiter AS user_a_id, awaited AS user_b_id, matched_at,
       sha256(concat_ws(':', length(lo), lo, hi, reply_id)) AS match_id
FROM waits WHERE reply_id IS NOT NULL
"""


def swipe_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's matcher outcome and the associated pending like, if any.

    Helps explain why two users did or did not match. The outcome is invalid, pass, stored, duplicate or matched.
    """
    return matching.swipe_outcomes(read_input(spark, sf_dir, "swipe_requests"))


SWIPE_OUTCOMES_SQL = f"""
WITH RECURSIVE {replay_likes_sql("steps", "swipe_requests")}
SELECT r.request_id, r.user_id, r.target_id,
       coalesce(s.outcome, if(r.user_id IS NULL OR r.target_id IS NULL, 'invalid', 'pass')) AS outcome,
       w.request_id AS wait_request_id
FROM swipe_requests r
LEFT JOIN steps s ON s.request_id = r.request_id
LEFT JOIN steps w ON w.lo = s.lo AND w.hi = s.hi AND w.turn = s.wait_no
"""


def pending_likes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the likes that are still pending after the last request.

    This is the matcher's final state: the swiper, target, start time and expiry time of each pending like.
    """
    return matching.pending_likes(read_input(spark, sf_dir, "swipe_requests"))


PENDING_LIKES_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS}
SELECT request_id, waiter AS waiting_user_id, awaited AS awaited_user_id, since AS waiting_since, deadline AS expires_at
FROM waits WHERE reply_id IS NULL AND deadline > (SELECT max(ingest_time) FROM swipe_requests)
"""


def pair_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the likes in each direction and the passes for every user pair.

    Both directions are grouped under one pair key, which shows mutual interest regardless of timing.
    """
    return matching.pair_activity(read_input(spark, sf_dir, "swipe_requests"))


PAIR_ACTIVITY_SQL = """
SELECT user_lo, user_hi, user_lo || ':' || user_hi AS pair_key,
       count(*) FILTER (is_like AND user_id = user_lo) AS lo_likes,
       count(*) FILTER (is_like AND user_id <> user_lo) AS hi_likes,
       count(*) FILTER (is_like IS NOT TRUE) AS passes,
       min(ingest_time) AS first_swipe_at, max(ingest_time) AS last_swipe_at, lo_likes > 0 AND hi_likes > 0 AS mutual
FROM (SELECT *, least(user_id, target_id) AS user_lo, greatest(user_id, target_id) AS user_hi
      FROM swipe_requests WHERE user_id IS NOT NULL AND target_id IS NOT NULL)
GROUP BY user_lo, user_hi
"""


def incremental_daily_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily matcher for each day of requests and return a summary of each run.

    Each run reads only that day's requests and the persisted pending likes, so history is never reprocessed.
    """
    matcher = DailyMatcher(spark, new_folder(spark, "daily-matcher"))
    matcher.catch_up(read_input(spark, sf_dir, "swipe_requests"))
    return matcher.summary()


INCREMENTAL_DAILY_MATCHING_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS},
runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous
    FROM (SELECT DISTINCT ingest_time::DATE AS run_date FROM swipe_requests)
), counts AS (
    SELECT run_date,
           (SELECT count(*) FROM waits WHERE since::DATE = run_date) AS stored,
           (SELECT count(*) FROM waits WHERE matched_at::DATE = run_date) AS matched,
           (SELECT count(*) FROM waits
            WHERE reply_id IS NULL AND deadline::DATE > previous AND deadline::DATE <= run_date) AS expired
    FROM runs
)
SELECT *, (sum(stored - matched - expired) OVER (ORDER BY run_date))::BIGINT AS pending FROM counts
"""


def expiry_what_if(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare match counts and pending state for like TTLs of 1, 7, 15 and 30 days, and for no expiry.

    Shows the trade-off between additional matches and state size as the TTL increases.
    """
    return match_analysis.compare_lifetimes(
        read_input(spark, sf_dir, "swipe_requests"), COMPARED_LIFETIMES
    )


def _lifetime_totals_sql(name: str, lifetime_us: int) -> str:
    return f"""(
WITH RECURSIVE {replay_likes_sql("steps", "swipe_requests", lifetime_us=lifetime_us)}
SELECT '{name}' AS lifetime, count(*) AS stored, count(*) FILTER (answered) AS matches,
       count(DISTINCT (lo, hi)) FILTER (answered) AS matched_pairs,
       count(*) FILTER (NOT answered AND live) AS pending, count(*) FILTER (NOT answered AND NOT live) AS expired
FROM (SELECT lo, hi, bool_or(outcome = 'matched') AS answered,
             (SELECT epoch_us(max(ingest_time)) FROM swipe_requests) - min(us) < {lifetime_us} AS live
      FROM steps GROUP BY lo, hi, wait_no))"""


EXPIRY_WHAT_IF_SQL = " UNION ALL ".join(
    _lifetime_totals_sql(name, to_micros(lifetime) if lifetime else 2**62)
    for name, lifetime in COMPARED_LIFETIMES.items()
)


def matcher_cold_start_diff(
    spark: SparkSession, sf_dir: str, restart: datetime = RESTART
) -> DataFrame:
    """Return the matches that need repair after the matcher restarts without its state.

    A match is ``lost`` if only a full replay produces it, and ``extra`` if only the restarted matcher does.
    """
    return match_analysis.cold_start_difference(
        read_input(spark, sf_dir, "swipe_requests"), restart
    )


MATCHER_COLD_START_DIFF_SQL = f"""
WITH RECURSIVE {replay_likes_sql("whole", "swipe_requests")},
{replay_likes_sql("cold", f"(SELECT * FROM swipe_requests WHERE ingest_time >= '{RESTART}')")}
SELECT request_id, c.target_id AS user_a_id, c.user_id AS user_b_id, c.ingest_time AS matched_at,
       if(w.outcome = 'matched', 'lost', 'extra') AS effect
FROM cold c JOIN whole w USING (request_id) WHERE (c.outcome = 'matched') <> (w.outcome = 'matched')
"""


def match_funnel_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the swipe-to-like-to-match funnel by the swiper's region and subscription tier.

    Shows the segments in which likes are not reciprocated.
    """
    requests = read_input(spark, sf_dir, "swipe_requests")
    users = read_input(spark, sf_dir, "user_dim")
    return match_analysis.funnel_by_segment(requests, users)


MATCH_FUNNEL_BY_SEGMENT_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS}, {UNAMBIGUOUS_USERS}
SELECT region, subscription_tier, count(DISTINCT r.user_id) AS swipers, count(*) AS swipes,
       count(*) FILTER (is_like) AS likes, count(waiter) AS waits_started, count(reply_id) AS waits_matched,
       waits_matched / nullif(waits_started, 0) AS match_rate
FROM swipe_requests r LEFT JOIN waits USING (request_id) LEFT JOIN users USING (user_id)
WHERE r.user_id IS NOT NULL AND target_id IS NOT NULL
GROUP BY region, subscription_tier
"""


def time_to_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the delay between the initial like and the match."""
    return match_analysis.match_delay_percentiles(
        read_input(spark, sf_dir, "swipe_requests")
    )


TIME_TO_MATCH_SQL = f"""
WITH RECURSIVE {REQUEST_WAITS}
SELECT match_date, n AS matches, delays[(50 * n + 99) // 100] AS p50_ms, delays[(90 * n + 99) // 100] AS p90_ms,
       delays[(99 * n + 99) // 100] AS p99_ms, delays[n] AS max_ms
FROM (SELECT matched_at::DATE AS match_date, count(*) AS n,
             list_sort(list((epoch_us(matched_at) - epoch_us(since)) // 1000)) AS delays
      FROM waits WHERE reply_id IS NOT NULL GROUP BY 1)
"""


def match_lake_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return user pairs whose notified match count differs from the count derived from likes in the lake.

    Reconciles the real-time path against the analytics path.
    """
    lake = read_input(spark, sf_dir, "swipe_lake")
    deliveries = read_input(spark, sf_dir, "match_feed")
    return match_analysis.reconcile_matches(lake, deliveries)


MATCH_LAKE_RECONCILIATION_SQL = f"""
WITH RECURSIVE {replay_likes_sql("steps", "swipe_lake", tie_break="user_id")},
expected AS (SELECT lo AS user_lo, hi AS user_hi, count(*) AS n FROM steps WHERE outcome = 'matched' GROUP BY ALL),
announced AS (
    SELECT least(user_a_id, user_b_id) AS user_lo, greatest(user_a_id, user_b_id) AS user_hi,
           count(DISTINCT match_id) AS n
    FROM match_feed GROUP BY ALL
)
SELECT user_lo, user_hi, coalesce(e.n, 0) AS expected_matches, coalesce(a.n, 0) AS announced_matches,
       if(announced_matches < expected_matches, 'missed', 'unsupported') AS finding
FROM expected e FULL JOIN announced a USING (user_lo, user_hi) WHERE e.n IS DISTINCT FROM a.n
"""

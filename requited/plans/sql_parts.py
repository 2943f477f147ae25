"""Common table expressions (CTEs) shared by the jobs' SQL statements."""

FIFTEEN_DAYS_US = 15 * 86_400_000_000
LAKE_COLUMNS = "user_id, target_id, is_like, event_timestamp, ingest_time, ingest_date, subscription_tier, region"
STORED_LAKE = "SELECT * REPLACE (nullif(region, '') AS region) FROM swipe_lake"


def replay_likes_sql(
    name: str,
    swipes: str,
    tie_break: str = "request_id",
    lifetime_us: int = FIFTEEN_DAYS_US,
) -> str:
    """Build the CTE ``<name>``, which labels each like with its ``outcome`` and ``wait_no``.

    ``wait_no`` is the per-pair sequence number (``turn``) of the associated pending like.
    """
    return f"""
{name}_likes AS MATERIALIZED (
    SELECT *, least(user_id, target_id) AS lo, greatest(user_id, target_id) AS hi, epoch_us(ingest_time) AS us,
           row_number() OVER (PARTITION BY least(user_id, target_id), greatest(user_id, target_id)
                              ORDER BY ingest_time, {tie_break}) AS turn
    FROM {swipes} WHERE is_like AND user_id IS NOT NULL AND target_id IS NOT NULL
), {name}_steps AS (
    SELECT lo, hi, turn, 'stored' AS outcome, user_id AS waiter, us AS wait_us, turn AS wait_no
    FROM {name}_likes WHERE turn = 1
    UNION ALL
    SELECT lo, hi, turn, CASE WHEN fresh THEN 'stored' WHEN user_id = waiter THEN 'duplicate' ELSE 'matched' END,
           if(fresh, user_id, waiter), if(fresh, us, wait_us), if(fresh, turn, wait_no)
    FROM (SELECT l.lo, l.hi, l.turn, l.user_id, l.us, s.waiter, s.wait_us, s.wait_no,
                 s.outcome = 'matched' OR l.us - s.wait_us >= {lifetime_us} AS fresh
          FROM {name}_steps s JOIN {name}_likes l ON l.lo = s.lo AND l.hi = s.hi AND l.turn = s.turn + 1)
), {name} AS MATERIALIZED (SELECT * FROM {name}_likes JOIN {name}_steps USING (lo, hi, turn))"""


REQUEST_WAITS = f"""{replay_likes_sql("steps", "swipe_requests")},
waits AS (
    SELECT lo, hi, waiter, if(waiter = lo, hi, lo) AS awaited, arg_min(request_id, turn) AS request_id,
           min(ingest_time) AS since, min(ingest_time) + INTERVAL 360 HOUR AS deadline,
           count(*) FILTER (outcome = 'duplicate') AS repeats,
           max(request_id) FILTER (outcome = 'matched') AS reply_id,
           max(ingest_time) FILTER (outcome = 'matched') AS matched_at
    FROM steps GROUP BY lo, hi, waiter, wait_no
)"""

UNAMBIGUOUS_USERS = """
users AS (SELECT * FROM (SELECT DISTINCT * FROM user_dim) QUALIFY count(*) OVER (PARTITION BY user_id) = 1)"""

LIKE_EDGES = """
edges AS MATERIALIZED (
    SELECT DISTINCT user_id AS src, target_id AS dst FROM swipe_lake WHERE is_like AND user_id <> target_id
)"""


def _decode_varint_sql(hex_expr: str) -> str:
    byte_expr = f"('0x' || substr({hex_expr}, 2 * i + 1, 2))::INT"
    return f"list_sum([({byte_expr} % 128)::HUGEINT << (7 * i) FOR i IN range(length({hex_expr}) // 2)])"


_VARINT_DIGITS = "'^([89A-F].){0,9}[0-7].'"

DECODED_SWIPES = f"""
fields AS (
    SELECT log_partition, log_offset, hex(payload) AS rest, '' AS user_id, '' AS target_id, false AS is_like,
           0::BIGINT AS event_timestamp
    FROM swipe_log WHERE octet_length(payload) > 0
    UNION ALL
    SELECT log_partition, log_offset, substr(body, width::BIGINT + 1),
           if(tag = 10, text, user_id), if(tag = 18, text, target_id), if(tag = 24, number <> 0, is_like),
           if(tag = 32, (number - (number >> 63 << 64))::BIGINT, event_timestamp)
    FROM (
        SELECT *, TRY(decode(unhex(substr(body, length(number_digits) + 1, 2 * number::INT)))) AS text,
               CASE tag % 8 WHEN 0 THEN nullif(length(number_digits), 0) WHEN 1 THEN 16 WHEN 5 THEN 8
                            WHEN 2 THEN length(number_digits) + 2 * number END AS width
        FROM (
            SELECT *, {_decode_varint_sql("tag_digits")} AS tag, {_decode_varint_sql("number_digits")} AS number
            FROM (SELECT *, regexp_extract(rest, {_VARINT_DIGITS}) AS tag_digits,
                         substr(rest, length(tag_digits) + 1) AS body,
                         regexp_extract(body, {_VARINT_DIGITS}) AS number_digits
                  FROM fields)))
    WHERE tag >= 8 AND width <= length(body) AND (tag NOT IN (10, 18) OR text IS NOT NULL)
), decoded_swipes AS MATERIALIZED (
    SELECT l.*, user_id, target_id, is_like, event_timestamp, log_time AS ingest_time, log_time::DATE AS ingest_date
    FROM swipe_log l LEFT JOIN (SELECT * FROM fields WHERE rest = '') USING (log_partition, log_offset)
)"""

INGESTED_SWIPES = f"""{DECODED_SWIPES},
ingested AS (
    SELECT {LAKE_COLUMNS}
    FROM decoded_swipes LEFT JOIN (SELECT * REPLACE (nullif(region, '') AS region) FROM user_dim) USING (user_id)
)"""

DECODED_MATCHES = """
decoded_matches AS MATERIALIZED (
    SELECT *, doc ->> 'matchId' AS match_id, doc ->> 'userAId' AS user_a_id, doc ->> 'userBId' AS user_b_id,
           TRY_CAST(regexp_extract(doc ->> 'timestamp', '^-?[0-9]+$') AS BIGINT) AS match_timestamp,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN octet_length(payload) = 0 THEN 'empty_payload'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN match_id || user_a_id || user_b_id || (doc ->> 'timestamp') IS NULL THEN 'missing_field'
                WHEN match_timestamp IS NULL OR NOT list_has_all(
                    ['VARCHAR', 'BIGINT', 'UBIGINT'], json_type(doc, ['matchId', 'userAId', 'userBId']))
                THEN 'bad_field' END AS reason
    FROM (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS doc FROM match_log)
)"""


def daily_trends_sql(lake_table: str) -> str:
    """Build a query that counts daily swipes and likes by region and subscription tier."""
    return f"""
SELECT date_trunc('day', ingest_time) AS swipe_date, region, subscription_tier,
       count(*) AS total_swipes, count(*) FILTER (is_like) AS total_likes
FROM {lake_table} GROUP BY ALL"""


def fan_out_sql(matches_table: str) -> str:
    """Build a subquery that emits two rows per match, with ``side``, ``owner_id``, ``partner_id`` and timeline key."""
    return f"""(
    SELECT *, 'USER#' || owner_id AS pk, 'MATCH#' || match_timestamp AS sk
    FROM (SELECT *, 'a' AS side, user_a_id AS owner_id, user_b_id AS partner_id FROM {matches_table}
          UNION ALL SELECT *, 'b', user_b_id, user_a_id FROM {matches_table}))"""

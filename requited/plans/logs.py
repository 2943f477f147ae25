"""Jobs that publish, decode and audit the swipe and match logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited import schemas
from requited.operators import records
from requited.operators.log_gaps import offset_gaps
from requited.plans.sql_parts import DECODED_MATCHES, DECODED_SWIPES
from requited.sources.inputs import read_input
from requited.sources.scratch import new_folder
from requited.sources.tables import SnapshotTable
from requited.sources.warehouse import Warehouse
from requited.streaming.consumers import publish_deliveries, publish_swipes


def _hex(name: str) -> Column:
    return F.lower(F.hex(name))


def swipe_intake_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all requests to a new swipe log and return its records.

    Requests are not validated. Records are Protobuf-encoded and keyed by swiper to preserve per-user ordering.
    """
    log = Warehouse.fresh(spark).swipe_log
    publish_swipes(read_input(spark, sf_dir, "swipe_requests"), log)
    return log.read().select(
        F.col("origin_id").alias("request_id"),
        "topic",
        _hex("record_key").alias("key_hex"),
        _hex("payload").alias("payload_hex"),
        "log_time",
        "log_partition",
        "log_offset",
    )


def publish_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the notification history to a new match log for replay and return its records.

    Records are JSON-encoded and keyed by match ID.
    """
    log = Warehouse.fresh(spark).match_log
    publish_deliveries(read_input(spark, sf_dir, "match_feed"), log)
    string_cols = [F.col(name).cast("string") for name in ("record_key", "payload")]
    return log.read().select(
        F.col("origin_id").alias("delivery_id"), "topic", *string_cols
    )


PUBLISH_MATCHES_SQL = """
SELECT delivery_id, 'matches' AS topic, match_id AS record_key,
       json_object('matchId', match_id, 'userAId', user_a_id, 'userBId', user_b_id,
                   'timestamp', match_timestamp)::VARCHAR AS payload
FROM match_feed
"""


def decode_swipes_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each log partition's swipes up to its first malformed record and report per-partition progress.

    Shows the offset at which a strict matcher would fail and how many records would be blocked.
    """
    output_table = SnapshotTable(
        spark, new_folder(spark, "decoded-swipes"), records.POSITIONED_SWIPE
    )
    return records.decode_until_failure(
        read_input(spark, sf_dir, "swipe_log"), output_table
    )


DECODE_SWIPES_STRICT_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES}
SELECT log_partition, if(failed_offset IS NULL, 'ok', 'failed') AS status, failed_offset,
       count(*) FILTER ((log_offset >= failed_offset) IS NOT TRUE) AS decoded,
       count(*) FILTER ((log_offset >= failed_offset) IS NOT TRUE AND is_like) AS likes,
       count(*) FILTER (log_offset >= failed_offset) AS blocked
FROM (SELECT *, min(log_offset) FILTER (user_id IS NULL AND octet_length(payload) IS DISTINCT FROM 0)
                OVER (PARTITION BY log_partition) AS failed_offset
      FROM decoded_swipes)
GROUP BY log_partition, failed_offset
"""


def decode_swipes_permissive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the swipe log into flat columns, keeping undecodable records with null swipe fields."""
    swipes = records.decode_swipes(read_input(spark, sf_dir, "swipe_log"))
    return swipes.select(
        "log_partition",
        "log_offset",
        *schemas.SWIPE.names,
        "ingest_time",
        "ingest_date",
    )


DECODE_SWIPES_PERMISSIVE_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES}
SELECT log_partition, log_offset, user_id, target_id, is_like, event_timestamp, ingest_time, ingest_date
FROM decoded_swipes
"""


def decode_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and deduplicate the match log, write the result to a table and return it.

    The log has at-least-once delivery, so only the first valid record of each match is kept.
    """
    table = SnapshotTable(spark, new_folder(spark, "matches"), records.DISTINCT_MATCH)
    table.overwrite(records.distinct_matches(read_input(spark, sf_dir, "match_log")))
    return table.read()


DECODE_MATCHES_SQL = f"""
WITH {DECODED_MATCHES}
SELECT match_id, user_a_id, user_b_id, match_timestamp, log_time AS first_seen,
       count(*) OVER (PARTITION BY match_id) AS deliveries
FROM decoded_matches WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY log_time, log_partition, log_offset) = 1
"""


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine undecodable records from both logs and return them with their rejection reasons.

    Raw payloads are retained so that a faulty producer can be traced.
    """
    swipes = records.filter_rejected(
        records.decode_swipes(read_input(spark, sf_dir, "swipe_log")), "swipe_log"
    )
    matches = records.filter_rejected(
        records.decode_matches(read_input(spark, sf_dir, "match_log")), "match_log"
    )
    quarantine = Warehouse.fresh(spark).quarantine("audit")
    quarantine.append(swipes.unionByName(matches))
    return (
        quarantine.read()
        .withColumn("payload", _hex("payload"))
        .withColumnRenamed("payload", "payload_hex")
    )


REJECTED_RECORDS_SQL = f"""
WITH RECURSIVE {DECODED_SWIPES}, {DECODED_MATCHES}
SELECT 'swipe_log' AS source_log, log_partition, log_offset, log_time, lower(hex(payload)) AS payload_hex,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN octet_length(payload) = 0 THEN 'empty_payload'
            ELSE 'malformed' END AS reason
FROM decoded_swipes WHERE user_id IS NULL
UNION ALL
SELECT 'match_log', log_partition, log_offset, log_time, lower(hex(payload)), reason
FROM decoded_matches WHERE reason IS NOT NULL
"""


def log_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing offset ranges in the swipe and match logs.

    Surfaces data loss that ingestion silently tolerates.
    """

    def find_gaps(log_name: str) -> DataFrame:
        return offset_gaps(read_input(spark, sf_dir, log_name)).select(
            F.lit(log_name).alias("source_log"), "*"
        )

    return find_gaps("swipe_log").unionByName(find_gaps("match_log"))


LOG_OFFSET_GAPS_SQL = """
SELECT source_log, log_partition, lag(log_offset) OVER in_order + 1 AS first_missing, log_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(log_time) OVER in_order AS time_before, log_time AS time_after
FROM (SELECT 'swipe_log' AS source_log, * FROM swipe_log
      UNION ALL BY NAME SELECT 'match_log' AS source_log, * FROM match_log)
WINDOW in_order AS (PARTITION BY source_log, log_partition ORDER BY log_offset)
QUALIFY missing > 0
"""

"""Schemas for all tables that the library reads or writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by those in ``field_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


SWIPE = columns(user_id=TEXT, target_id=TEXT, is_like=FLAG, event_timestamp=LONG)
SWIPE_REQUEST = columns(columns(request_id=LONG), SWIPE, ingest_time=TIME)
LAKE = columns(
    SWIPE, ingest_time=TIME, ingest_date=DATE, subscription_tier=TEXT, region=TEXT
)
USER = columns(user_id=TEXT, subscription_tier=TEXT, region=TEXT)

MATCH = columns(match_id=TEXT, user_a_id=TEXT, user_b_id=TEXT, match_timestamp=LONG)
MATCH_DELIVERY = columns(columns(delivery_id=LONG), MATCH, received_at=TIME)
TIMELINE_ITEM = columns(pk=TEXT, sk=TEXT, partner_id=TEXT, match_id=TEXT)
# The JSON fields sent to subscribers, followed by the source record's log partition and offset.
NOTIFICATION = columns(
    userA=TEXT,
    userB=TEXT,
    matchId=TEXT,
    timestamp=LONG,
    logPartition=INT,
    logOffset=LONG,
)

# Sort key for log records. ``origin_id`` is the source request or delivery ID. It preserves producer order
# among records with the same timestamp, and is null in logs written by other producers.
LOG_POSITION = columns(
    log_time=TIME, origin_id=LONG, log_partition=INT, log_offset=LONG
)
LOG_RECORD = columns(LOG_POSITION, topic=TEXT, record_key=BYTES, payload=BYTES)
REJECTED_RECORD = columns(
    source_log=TEXT,
    log_partition=INT,
    log_offset=LONG,
    log_time=TIME,
    payload=BYTES,
    reason=TEXT,
)

INPUT_TABLES = {
    "swipe_requests": SWIPE_REQUEST,
    "swipe_log": LOG_RECORD,
    "swipe_lake": LAKE,
    "user_dim": USER,
    "match_log": LOG_RECORD,
    "match_feed": MATCH_DELIVERY,
    "match_timeline": TIMELINE_ITEM,
}

"""Encode and decode swipe and match log records. Everything except the strict decoding report supports streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited import schemas
from requited.functions import match_payload as match_json
from requited.functions.swipe_payload import parse_swipe, encode_swipe_payload
from requited.functions.times import utc_date
from requited.sources.scratch import materialize
from requited.sources.tables import SnapshotTable

POSITIONED_SWIPE = schemas.columns(schemas.LOG_POSITION, schemas.SWIPE)
DISTINCT_MATCH = schemas.columns(
    schemas.MATCH, first_seen=schemas.TIME, deliveries=schemas.LONG
)


class UndecodableRecordError(ValueError):
    """Raised when a record cannot be decoded in strict mode."""


def encode_swipes(requests: DataFrame) -> DataFrame:
    """Encode swipe requests as log records keyed by ``user_id``, without validation."""
    return requests.select(
        F.coalesce("user_id", F.lit("")).cast("binary").alias("record_key"),
        encode_swipe_payload().alias("payload"),
        F.col("ingest_time").alias("log_time"),
        F.col("request_id").alias("origin_id"),
    )


def encode_matches(matches: DataFrame, time: str, origin: str) -> DataFrame:
    """Encode matches as JSON records keyed by ``match_id``, with metadata from the ``time`` and ``origin`` columns."""
    return matches.select(
        F.col("match_id").cast("binary").alias("record_key"),
        match_json.encode_match_payload().alias("payload"),
        F.col(time).alias("log_time"),
        F.col(origin).alias("origin_id"),
    )


def _missing_payload_reason() -> Column:
    return F.when(F.col("payload").isNull(), "null_payload").when(
        F.length("payload") == 0, "empty_payload"
    )


def is_valid() -> Column:
    """Return a predicate that is true for decoded records with no rejection reason."""
    return F.col("reason").isNull()


def decode_swipes(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add the decoded swipe fields, ``ingest_time``, ``ingest_date`` and a rejection ``reason`` (null if valid).

    A null, empty or malformed payload yields null swipe fields. With ``strict``, an empty payload decodes to default
    values (``is_like`` is false), and a null or malformed one fails the job with its partition and offset.
    """
    parsed = records.withColumn("swipe", parse_swipe(F.col("payload")))
    if strict:
        error_msg = F.format_string(
            "undecodable swipe in partition %d at offset %d",
            "log_partition",
            "log_offset",
        )
        swipe, reason = F.coalesce("swipe", F.raise_error(error_msg)), F.lit(None).cast(
            "string"
        )
    else:
        swipe = F.when(F.length("payload") > 0, F.col("swipe"))
        reason = _missing_payload_reason().when(F.col("swipe").isNull(), "malformed")
    return parsed.select(
        *records.columns,
        *[swipe[name].alias(name) for name in schemas.SWIPE.names],
        F.col("log_time").alias("ingest_time"),
        utc_date("log_time").alias("ingest_date"),
        reason.alias("reason"),
    )


def decode_matches(records: DataFrame) -> DataFrame:
    """Add the four decoded match fields to each record. They are valid only where ``reason`` is null."""
    payload = F.col("payload")
    fields = F.col("fields")
    # Explode a single-element array so the optimizer does not inline the parse into every downstream filter.
    parsed = records.withColumn(
        "parsed", F.explode(F.array(match_json.parse_with_marker(payload)))
    )
    reason = (
        _missing_payload_reason()
        .when(fields.isNull(), "malformed")
        .when(match_json.has_missing_field(fields), "missing_field")
        .when(
            match_json.match_timestamp(fields).isNull()
            | ~match_json.has_valid_ids(payload, fields),
            "bad_field",
        )
    )
    return parsed.withColumn(
        "fields", match_json.extract_single_object(payload, F.col("parsed"))
    ).select(
        *records.columns,
        *[fields[key].alias(name) for name, key in match_json.ID_KEYS.items()],
        match_json.match_timestamp(fields).alias("match_timestamp"),
        reason.alias("reason"),
    )


def filter_rejected(decoded: DataFrame, source_log: str) -> DataFrame:
    """Return the records that have a rejection ``reason``, with their raw payloads."""
    invalid = decoded.filter(~is_valid()).withColumn("source_log", F.lit(source_log))
    return invalid.select(*schemas.REJECTED_RECORD.names)


def as_deliveries(records: DataFrame) -> DataFrame:
    """Convert valid match log records to the deliveries a subscriber would receive."""
    matches = (
        decode_matches(records)
        .filter(is_valid())
        .withColumnRenamed("log_time", "received_at")
    )
    return matches.withColumn(
        "delivery_id", F.coalesce("origin_id", "log_offset")
    ).select(schemas.MATCH_DELIVERY.names)


def distinct_matches(records: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log by ``match_id``, keeping the first record and counting deliveries."""
    value_cols = ("user_a_id", "user_b_id", "match_timestamp")
    first_record = F.min(F.struct(*schemas.LOG_POSITION.names, *value_cols))
    return (
        decode_matches(records)
        .filter(is_valid())
        .groupBy("match_id")
        .agg(
            *[first_record[name].alias(name) for name in value_cols],
            first_record["log_time"].alias("first_seen"),
            F.count("*").alias("deliveries"),
        )
    )


def decode_until_failure(records: DataFrame, output: SnapshotTable) -> DataFrame:
    """Write each log partition's swipes up to its first null or malformed payload, and report the failed offsets.

    The first failed offset is aggregated and joined back, so no single task has to read a whole log partition.
    """
    parsed = records.select(
        *schemas.LOG_POSITION.names, parse_swipe(F.col("payload")).alias("swipe")
    )
    parsed = materialize(parsed, "parsed-swipes")
    invalid = parsed.filter(F.col("swipe.is_like").isNull())
    failures = materialize(
        invalid.groupBy("log_partition").agg(
            F.min("log_offset").alias("failed_offset")
        ),
        "stops",
    )
    is_blocked = (F.col("log_offset") >= F.col("failed_offset")).eqNullSafe(True)
    joined = parsed.join(failures, "log_partition", "left")
    output.overwrite(
        joined.filter(~is_blocked).select(*schemas.LOG_POSITION.names, "swipe.*")
    )
    status = F.when(F.col("failed_offset").isNull(), "ok").otherwise("failed")
    return joined.groupBy("log_partition", status.alias("status"), "failed_offset").agg(
        F.count_if(~is_blocked).alias("decoded"),
        F.count_if(~is_blocked & F.col("swipe.is_like")).alias("likes"),
        F.count_if(is_blocked).alias("blocked"),
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise an error listing any failed partitions and offsets in a :func:`decode_until_failure` report."""
    failures = (
        report.filter(F.col("status") == "failed").orderBy("log_partition").collect()
    )
    if failures:
        positions = ", ".join(
            f"partition {row.log_partition} at offset {row.failed_offset}"
            for row in failures
        )
        raise UndecodableRecordError(f"undecodable swipe in {positions}")

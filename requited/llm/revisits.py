"""Resolve "not modified" revisit records in a web archive to their original full responses.

A crawler stores no payload for an HTTP 304 response. The payload comes from the latest preceding full response for
the same URL, provided that their cache validators match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.urls import canonical_url
from requited.operators.ordering import sort_with_sequence_id, with_preceding_aggregates
from requited.sources.scratch import materialize

# Headers that a 304 may update (RFC 9110, 15.4.5). Excludes headers that describe the payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`requited.llm.warc.parse_warc`.

    Each row contains the revisit's ``record_id``, ``target_uri``, canonical ``url`` and ``captured_at``, the
    ``original_id`` and ``original_captured_at`` of the latest strictly earlier, untruncated response with status 200,
    and an ``outcome``:

    - ``resolved``: ``headers`` are the original's, updated by the revisit's, and ``payload_sha256`` is the original's.
    - ``validator_mismatch``: the first comparable validator differs. Precedence is ETag, then Last-Modified, then the
      id of the record that the revisit refers to.
    - ``no_validator``: none of these validators can be compared.
    - ``no_earlier_response``: no original was found, or the revisit has no valid URL or timestamp.

    Timestamp ties between responses are broken by the highest record id. The as-of join is range-partitioned and
    propagates a single sequence id between ranges, so it tolerates arbitrary URL skew. Payloads are never shuffled.
    """
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
    )
    is_revisit = (F.col("record_type") == "revisit") & (
        F.col("profile").contains("server-not-modified") | (F.col("status") == 304)
    )
    captures = records.filter(is_full_response | is_revisit).select(
        *["record_id", "target_uri", "captured_at", "refers_to", "headers"],
        canonical_url("target_uri").alias("url"),
        (F.col("record_type") == "response").alias("is_response"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )
    order_by = ["url", "captured_at", "is_response", "record_id", "payload_sha256"]
    timeline = sort_with_sequence_id(materialize(captures, "captures"), order_by)

    is_original = F.col("is_response") & F.isnotnull("url") & F.isnotnull("captured_at")
    metadata = F.struct(
        "record_id",
        "target_uri",
        "captured_at",
        "refers_to",
        "headers",
        "payload_sha256",
    )
    events = timeline.select(
        *["url", "_range", "_serial"],
        F.when(is_original, F.col("_serial")).alias("response"),
        F.when(~F.col("is_response"), metadata).alias("revisit"),
    )
    as_of = with_preceding_aggregates(
        events,
        ["_serial"],
        F.col("_range"),
        {"latest": (F.max, "response")},
        within=["url"],
    )
    revisits = materialize(
        as_of.filter(F.isnotnull("revisit")).select("url", "revisit", "latest"),
        "revisits",
    )
    originals = timeline.filter(is_original).select(
        F.col("_serial").alias("latest"), metadata.alias("original")
    )

    is_match = _validators_match(F.col("revisit"), F.col("original"))
    outcome = F.when(F.isnull("original"), "no_earlier_response").when(
        F.isnull(is_match), "no_validator"
    )
    joined = revisits.join(originals, "latest", "left")
    classified = joined.withColumn(
        "outcome", outcome.when(is_match, "resolved").otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    headers = _merge_headers(
        F.col("original.headers"), F.col("revisit.headers"), updatable_headers
    )
    return classified.select(
        *[
            "revisit.record_id",
            "revisit.target_uri",
            "url",
            "revisit.captured_at",
            "outcome",
        ],
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        F.when(is_resolved, headers).alias("headers"),
        F.when(is_resolved, F.col("original.payload_sha256")).alias("payload_sha256"),
    )


def with_payloads(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Add a ``payload`` column to the output of :func:`resolve_revisits`. It is null for unresolved revisits."""
    payloads = records.filter(F.col("status") == 200).select(
        F.sha2("payload", 256).alias("payload_sha256"), "payload"
    )
    hashes = resolved.select("payload_sha256").distinct()
    deduplicated = materialize(
        payloads.dropDuplicates(hashes.columns).join(hashes, hashes.columns, "semi"),
        "payloads",
    )
    return resolved.join(deduplicated, "payload_sha256", "left").select(
        *resolved.columns, "payload"
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _validators_match(revisit: Column, original: Column) -> Column:
    """Compare the strongest validator present in both records, returning null if there is none.

    A weak ETag on the revisit also matches the corresponding strong ETag on the original.
    """
    new_etag = _get_header(revisit["headers"], "etag")
    old_etag = _get_header(original["headers"], "etag")
    return F.coalesce(
        (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag)),
        _get_header(revisit["headers"], "last-modified")
        == _get_header(original["headers"], "last-modified"),
        revisit["refers_to"] == original["record_id"],
    )


def _merge_headers(
    stored: Column, incoming: Column, updatable_headers: Sequence[str]
) -> Column:
    """Upsert the allowed incoming headers into the stored headers, replacing all entries with the same name."""
    allowed_names = [name.lower() for name in updatable_headers]
    updates = F.filter(
        F.coalesce(incoming, F.array()),
        lambda header: F.lower(header["name"]).isin(allowed_names),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    return F.concat(
        F.filter(
            stored,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        ),
        updates,
    )

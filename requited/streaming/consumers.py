"""Producers and consumers of the swipe and match logs: intake, lake ingestion and the match consumer."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited import schemas
from requited.operators.enrichment import UserDimension, enrich_swipes
from requited.operators.records import (
    decode_matches,
    decode_swipes,
    encode_matches,
    encode_swipes,
    is_valid,
    filter_rejected,
)
from requited.operators.timelines import timeline_puts
from requited.sources.catalog import PARTITION, CatalogLake
from requited.sources.logs import Log
from requited.sources.tables import AppendTable, Batch
from requited.sources.timeline import write_position
from requited.sources.warehouse import Warehouse
from requited.streaming.runtime import (
    DEFAULT_INTERVAL,
    StreamRun,
    cached,
    start_foreach_batch,
)

# Maps column names to notification payload keys.
NOTIFICATION_KEYS = {
    "log_partition": "logPartition",
    "log_offset": "logOffset",
    "user_a_id": "userA",
    "user_b_id": "userB",
    "match_id": "matchId",
    "match_timestamp": "timestamp",
}


def publish_swipes(
    requests: DataFrame, log: Log, run: StreamRun | None = None
) -> StreamingQuery | None:
    """Publish swipe requests to the log, as a batch write or as a streaming query configured by ``run``."""
    return _publish(requests, encode_swipes, log, run)


def publish_deliveries(
    deliveries: DataFrame, log: Log, run: StreamRun | None = None
) -> StreamingQuery | None:
    """Republish received notifications to the match log, as a batch write or as a stream configured by ``run``."""
    return _publish(
        deliveries,
        partial(encode_matches, time="received_at", origin="delivery_id"),
        log,
        run,
    )


def _publish(
    df: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    log: Log,
    run: StreamRun | None,
) -> StreamingQuery | None:
    if not df.isStreaming:
        return log.publish(encode(df))
    if run is None:
        raise ValueError("publishing a stream needs a StreamRun with its checkpoint")
    return start_foreach_batch(
        df, lambda batch_df, batch: log.publish(encode(batch_df), batch), run
    )


def start_lake_ingestion(
    warehouse: Warehouse, users: UserDimension, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Ingest the swipe log into the lake exactly once from the earliest offset, keeping malformed records as nulls."""
    run = StreamRun(warehouse.lake.checkpoint, every)

    def append_batch(records: DataFrame, batch: Batch) -> None:
        warehouse.lake.store(users.enrich(decode_swipes(records)), batch)

    return start_foreach_batch(
        warehouse.swipe_log.subscribe(run.checkpoint), append_batch, run
    )


def start_catalog_ingestion(
    log: Log,
    users: DataFrame,
    lake: CatalogLake,
    run: StreamRun,
    files_per_partition: int = 2,
) -> StreamingQuery:
    """Ingest the swipe log into a table of any format, relying on its streaming sink for exactly-once writes.

    Salting caps each batch at ``files_per_partition`` files per partition and spreads a skewed region over as many tasks.
    """
    swipes = decode_swipes(log.subscribe(run.checkpoint))
    salt = F.pmod(
        F.hash(*schemas.SWIPE.names, "ingest_time"), F.lit(files_per_partition)
    )
    enriched = enrich_swipes(swipes, users).repartition(*PARTITION, salt)
    writer = (
        enriched.writeStream.format(lake.table_format)
        .partitionBy(*PARTITION)
        .trigger(**run.trigger())
    )
    return writer.toTable(lake.table, checkpointLocation=run.checkpoint)


def start_match_consumer(
    warehouse: Warehouse, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert each match into both users' timelines before writing its notification. Quarantine invalid records.

    The consumer resumes from its checkpoint, or starts at the earliest offset if there is none. All three writes
    are idempotent per batch, so stopping between them causes no data loss or duplicates.
    """
    warehouse.timeline.set_up()
    run = StreamRun(warehouse.checkpoint("match-consumer"), every)
    quarantine = warehouse.quarantine("match-consumer")

    def process_batch(records: DataFrame, batch: Batch) -> None:
        with cached(decode_matches(records)) as decoded:
            matches = decoded.filter(is_valid())
            position = write_position(
                **{name: F.col(name) for name in schemas.LOG_POSITION.names}
            )
            warehouse.timeline.upsert(timeline_puts(matches, position), batch)
            warehouse.notifications.append(
                matches.withColumnsRenamed(NOTIFICATION_KEYS), batch
            )
            quarantine.append(filter_rejected(decoded, "match_log"), batch)

    return start_foreach_batch(
        warehouse.match_log.subscribe(run.checkpoint), process_batch, run
    )


def read_notifications(feed: AppendTable) -> DataFrame:
    """Read the notification feed, mapping payload keys back to the library's column names."""
    return feed.read().select(
        *[F.col(key).alias(name) for name, key in NOTIFICATION_KEYS.items()]
    )

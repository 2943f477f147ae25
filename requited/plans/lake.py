"""Data lake ingestion, maintenance, validation and query jobs."""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import timestamp_literal
from requited.operators import lake_queries, lake_repair
from requited.operators.compaction import TARGET_FILE_BYTES, compact, layout_report
from requited.operators.enrichment import (
    UserDimension,
    blank_region_as_null,
    enrich_swipes,
)
from requited.operators.joins import null_safe_join
from requited.operators.records import decode_swipes
from requited.plans.sql_parts import (
    INGESTED_SWIPES,
    STORED_LAKE,
    UNAMBIGUOUS_USERS,
    daily_trends_sql,
)
from requited.sources.catalog import PARTITION, CatalogLake, create_namespace
from requited.sources.inputs import read_input
from requited.sources.lake import Lake
from requited.sources.logs import SWIPE_TOPIC
from requited.sources.scratch import materialize, new_folder
from requited.sources.tables import AppendTable
from requited.sources.warehouse import Warehouse
from requited.streaming.consumers import start_catalog_ingestion, start_lake_ingestion
from requited.streaming.end_to_end import run_analytics_pipeline
from requited.streaming.replay import Replay
from requited.streaming.runtime import StreamRun, await_queries, start_foreach_batch

SLICE_RANGE = (
    datetime(2025, 1, 13, 12, tzinfo=UTC),
    datetime(2025, 1, 20, 12, tzinfo=UTC),
)
SLICE_REGIONS = ("XA_NORTH", "XD/OUTER ISLES")
BACKFILL_RANGE = (
    datetime(2025, 2, 16, 18, tzinfo=UTC),
    datetime(2025, 3, 17, tzinfo=UTC),
)
MAINTENANCE_TIME = datetime(2025, 2, 3, 12, tzinfo=UTC)
LOOKUPS = {
    "by_user": {"user_id": "d98e7f21-cf25-4a57-8e24-f841e6c89280"},
    "by_target": {"target_id": "04266d37-9139-4951-919b-61c57b050c42"},
    "by_pair": {
        "user_id": "afbea71f-e1e6-42b0-bd94-dfe67dc087f9",
        "target_id": "13c44a2e-a88a-4db7-835c-5e9fa6a8f279",
    },
}


def _build_lake(spark: SparkSession, sf_dir: str) -> Lake:
    lake = Warehouse.fresh(spark).lake
    lake.store(read_input(spark, sf_dir, "swipe_lake"))
    return lake


def _build_fragmented_lake(spark: SparkSession, sf_dir: str) -> Lake:
    """Write the full history in three appends (likes, passes, nulls) to create multiple files per partition."""
    lake = Warehouse.fresh(spark).lake
    history = read_input(spark, sf_dir, "swipe_lake")
    for is_like in (True, False, None):
        lake.store(history.filter(F.col("is_like").eqNullSafe(is_like)))
    return lake


def lake_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the swipe log into an empty lake and return the ingested rows.

    Each record is decoded, enriched with the swiper's tier and region, and written exactly once.
    """
    replay = Replay(read_input(spark, sf_dir, "swipe_log"), F.unix_micros("log_time"))
    warehouse = Warehouse.fresh(spark, swipe_log=replay.as_log(SWIPE_TOPIC))
    user_dim = UserDimension(lambda: read_input(spark, sf_dir, "user_dim"))
    replay.feed(lambda _: start_lake_ingestion(warehouse, user_dim, every=None))
    return warehouse.lake.read()


LAKE_INGEST_STREAM_SQL = f"WITH RECURSIVE {INGESTED_SWIPES} SELECT * FROM ingested"


def catalog_ingest_stream(
    spark: SparkSession, sf_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Stream the swipe log into a table in a new catalog namespace and return its trends view.

    Intended for deployments that use a table format such as Iceberg.
    """
    replay = Replay(read_input(spark, sf_dir, "swipe_log"), F.unix_micros("log_time"))
    swipe_log = replay.as_log(SWIPE_TOPIC)
    users = read_input(spark, sf_dir, "user_dim")
    lake = CatalogLake(spark, f"swipes_{uuid4().hex}", table_format, replay.output)
    lake.set_up()
    replay.feed(lambda _: start_catalog_ingestion(swipe_log, users, lake, replay.run))
    return lake.trends()


CATALOG_INGEST_STREAM_SQL = (
    f"WITH RECURSIVE {INGESTED_SWIPES} {daily_trends_sql('ingested')}"
)


def swipe_log_to_trends_end_to_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the swipe log to the existing lake, compact and verify after each segment, and return the trends."""
    history, records, users = (
        read_input(spark, sf_dir, name)
        for name in ("swipe_lake", "swipe_log", "user_dim")
    )
    replay = Replay(records, F.unix_micros("log_time"), min_segments=2)
    warehouse = Warehouse.fresh(spark, swipe_log=replay.as_log(SWIPE_TOPIC))
    warehouse.lake.store(history)
    expected_count = history.unionByName(
        enrich_swipes(decode_swipes(records), users)
    ).count()
    for is_last in replay.deliveries():
        trends = run_analytics_pipeline(
            warehouse, UserDimension(lambda: users), expected_count if is_last else None
        )
    return trends


SWIPE_LOG_TO_TRENDS_END_TO_END_SQL = f"""
WITH RECURSIVE {INGESTED_SWIPES}, combined AS ({STORED_LAKE} UNION ALL BY NAME SELECT * FROM ingested)
{daily_trends_sql("combined")}
"""


def lake_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lake's row count and five sample rows, or a flag indicating that it is empty."""
    return lake_queries.verify_lake(
        lake_queries.read_lake(spark, f"{sf_dir}/swipe_lake.parquet")
    )


def lake_zorder_compaction(
    spark: SparkSession, sf_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a fragmented lake and return its rows.

    Small files are merged and Z-ordered by user and target ID to enable data skipping. The rows are unchanged.
    """
    lake = _build_fragmented_lake(spark, sf_dir)
    compact(lake, target_file_bytes)
    return lake.read()


LAKE_ZORDER_COMPACTION_SQL = STORED_LAKE


def lake_layout_report(
    spark: SparkSession, sf_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report file statistics and ID overlap per partition, before and after (``*_after``) compaction.

    Use this to choose partitions to compact and measure the improvement.
    """
    lake = _build_fragmented_lake(spark, sf_dir)
    before = materialize(layout_report(lake, target_file_bytes), "layout")
    compact(lake, target_file_bytes)
    metric_cols = (
        "files",
        "total_bytes",
        "files_per_user_lookup",
        "files_per_target_lookup",
    )
    after = layout_report(lake, target_file_bytes).select(*PARTITION, *metric_cols)
    return null_safe_join(
        before,
        after.withColumnsRenamed({name: f"{name}_after" for name in metric_cols}),
        PARTITION,
    )


def table_setup_and_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the state of both warehouse tables after setup, loading, repeated setup and a lake reset.

    Demonstrates that setup is idempotent and that only an explicit reset drops data.
    """
    warehouse = Warehouse.fresh(spark)

    def load_tables() -> None:
        warehouse.lake.store(read_input(spark, sf_dir, "swipe_lake"))
        warehouse.timeline.restore(read_input(spark, sf_dir, "match_timeline"))

    steps = {
        "created": warehouse.set_up,
        "loaded": load_tables,
        "setup_again": warehouse.set_up,
        "reset": lambda: warehouse.set_up(reset_lake=True),
    }
    reports = []
    for stage, step in steps.items():
        step()
        reports.append(warehouse.describe().select(F.lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, reports)


TABLE_SETUP_AND_RESET_SQL = """
SELECT stage, table_name, if(stage = 'created' OR (stage, table_name) = ('reset', 'lake'), 0, loaded) AS row_count,
       column_names
FROM (
    SELECT unnest(['created', 'loaded', 'setup_again', 'reset']) AS stage, *
    FROM (SELECT 'lake' AS table_name, count(*) AS loaded,
                 'event_timestamp,ingest_date,ingest_time,is_like,region,subscription_tier,target_id,user_id'
                 AS column_names
          FROM swipe_lake
          UNION ALL SELECT 'timeline', count(*), 'match_id,partner_id,pk,sk' FROM match_timeline))
"""


def catalog_lake_maintenance(
    spark: SparkSession,
    sf_dir: str,
    table_format: str = "parquet",
    location: str | None = None,
    pause_at: datetime = MAINTENANCE_TIME,
) -> DataFrame:
    """Reset an outdated catalog table, stream into it, compact it and resume ingestion.

    Returns a snapshot of the trends view after each stage. The view is created once and all reads use catalog
    names, demonstrating that maintenance is transparent to readers.
    """
    history, location = read_input(spark, sf_dir, "swipe_lake"), location or new_folder(
        spark, "catalog"
    )
    lake = Lake(spark, f"swipes_{uuid4().hex}", f"{location}/lake", table_format)
    staging_table = AppendTable(spark, new_folder(spark, "incoming"), schemas.LAKE)
    is_before_pause = F.col("ingest_time") < timestamp_literal(pause_at)

    def create_outdated_table() -> None:
        create_namespace(spark, lake.namespace, location)
        outdated_df = blank_region_as_null(history).drop("ingest_date")
        outdated_df.write.saveAsTable(
            lake.table, table_format, path=lake.root.fresh("outdated").qualified
        )
        lake.create_trends_view()

    def ingest_swipes(df: DataFrame) -> None:
        staging_table.append(df)
        await_queries(
            start_foreach_batch(
                staging_table.stream(),
                lake.store,
                StreamRun(lake.checkpoint, every=None),
            )
        )

    steps = {
        "outdated": create_outdated_table,
        "reset": lake.reset,
        "loaded": lambda: ingest_swipes(history.filter(is_before_pause)),
        "compacted": lambda: compact(Lake.named(spark, lake.table)),
        "resumed": lambda: ingest_swipes(history.filter(~is_before_pause)),
    }
    reports = []
    for stage, step in steps.items():
        step()
        reports.append(
            materialize(
                _trends_with_row_count(lake).select(F.lit(stage).alias("stage"), "*"),
                stage,
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _trends_with_row_count(lake: CatalogLake) -> DataFrame:
    """Return the trends view with the table's row and column counts, using one placeholder row for an empty table."""
    table, trends = lake.spark.table(lake.table), lake.spark.table(lake.trends_view)
    if not (n_rows := table.count()):
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in trends.schema
        ]
        trends = lake.spark.range(1).select(*null_cols).fillna(0)
    return trends.withColumns(
        {
            "table_rows": F.lit(n_rows).cast("bigint"),
            "table_columns": F.lit(len(table.columns)),
        }
    )


CATALOG_LAKE_MAINTENANCE_SQL = f"""
WITH whole AS ({STORED_LAKE}), early AS (FROM whole WHERE ingest_time < '{MAINTENANCE_TIME}'), trends AS (
    SELECT unnest(['outdated', 'resumed']) AS stage, * FROM ({daily_trends_sql("whole")})
    UNION ALL SELECT unnest(['loaded', 'compacted']), * FROM ({daily_trends_sql("early")})
)
SELECT stage, swipe_date, region, subscription_tier, coalesce(total_swipes, 0) AS total_swipes,
       coalesce(total_likes, 0) AS total_likes,
       coalesce(sum(total_swipes) OVER (PARTITION BY stage), 0)::BIGINT AS table_rows,
       if(stage = 'outdated', 7, 8) AS table_columns
FROM (SELECT unnest(['outdated', 'reset', 'loaded', 'compacted', 'resumed']) AS stage) LEFT JOIN trends USING (stage)
"""


def lake_slice(
    spark: SparkSession,
    sf_dir: str,
    time_range: tuple[datetime, datetime] = SLICE_RANGE,
    regions: Collection[str] = SLICE_REGIONS,
) -> DataFrame:
    """Build a partitioned lake and filter it by time range and region using partition pruning."""
    return lake_queries.filter_swipes(
        _build_lake(spark, sf_dir).read(), *time_range, regions
    )


LAKE_SLICE_SQL = f"""
SELECT * FROM swipe_lake
WHERE ingest_time >= '{SLICE_RANGE[0]}' AND ingest_time < '{SLICE_RANGE[1]}' AND region IN {SLICE_REGIONS}
  AND ingest_date BETWEEN '{SLICE_RANGE[0].date()}' AND '{SLICE_RANGE[1].date()}'
"""


def who_swiped_whom(
    spark: SparkSession, sf_dir: str, lookups: Mapping[str, Mapping[str, str]] = LOOKUPS
) -> DataFrame:
    """Return the lake rows matching each named lookup by swiper, target or both."""
    return lake_queries.run_lookups(read_input(spark, sf_dir, "swipe_lake"), lookups)


WHO_SWIPED_WHOM_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup, * FROM swipe_lake WHERE "
    + " AND ".join(f"{key} = '{ids[key]}'" for key in ids)
    for name, ids in LOOKUPS.items()
)


def lake_reenrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill tier and region for swipers who were unknown at ingestion, and return all lake rows.

    Repaired rows move to their region's partition. Rows that already have a tier or a region are unchanged.
    """
    lake = _build_lake(spark, sf_dir)
    lake_repair.reenrich(lake, read_input(spark, sf_dir, "user_dim"))
    return lake.read()


LAKE_REENRICH_SQL = f"""
WITH {UNAMBIGUOUS_USERS}
SELECT l.* REPLACE (coalesce(l.subscription_tier, u.subscription_tier) AS subscription_tier,
                    coalesce(l.region, nullif(u.region, '')) AS region)
FROM ({STORED_LAKE}) l
LEFT JOIN users u ON u.user_id = if(l.subscription_tier IS NULL AND l.region IS NULL, l.user_id, NULL)
"""


def lake_backfill(
    spark: SparkSession,
    sf_dir: str,
    time_range: tuple[datetime, datetime] = BACKFILL_RANGE,
) -> DataFrame:
    """Backfill a time range from the swipe log and return all lake rows.

    Existing rows in the range are overwritten, so the job is idempotent.
    """
    lake = _build_lake(spark, sf_dir)
    records = read_input(spark, sf_dir, "swipe_log")
    users = read_input(spark, sf_dir, "user_dim")
    lake_repair.backfill(lake, records, users, *time_range)
    return lake.read()


LAKE_BACKFILL_SQL = f"""
WITH RECURSIVE {INGESTED_SWIPES}
{STORED_LAKE} WHERE ingest_time < '{BACKFILL_RANGE[0]}' OR ingest_time >= '{BACKFILL_RANGE[1]}'
UNION ALL BY NAME
SELECT * FROM ingested WHERE ingest_time >= '{BACKFILL_RANGE[0]}' AND ingest_time < '{BACKFILL_RANGE[1]}'
"""


def lake_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily counts of undecodable, unenriched, duplicate and otherwise suspect rows.

    Ingestion performs no validation, so data quality issues are detected here.
    """
    return lake_queries.quality_report(read_input(spark, sf_dir, "swipe_lake"))


LAKE_QUALITY_REPORT_SQL = """
SELECT ingest_date, count(*) AS total_rows, count(*) FILTER (blank) AS undecodable,
       count(*) FILTER (user_id = '' OR target_id = '') AS empty_ids,
       count(*) FILTER (user_id = target_id) AS self_swipes,
       count(user_id) FILTER (subscription_tier IS NULL AND region IS NULL) AS unenriched,
       count(*) FILTER (event_timestamp NOT BETWEEN 1000000000000 AND 9999999999999) AS bad_client_times,
       count(*) FILTER (NOT blank)
       - count(DISTINCT (user_id, target_id, is_like, event_timestamp)) FILTER (NOT blank) AS repeats
FROM (SELECT *, user_id IS NULL AND target_id IS NULL AND is_like IS NULL AND event_timestamp IS NULL AS blank
      FROM swipe_lake)
GROUP BY ingest_date
"""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import DAY, HOUR
from requited.functions.z_order import RankScale, interleave_bits
from requited.operators.compaction import CompactionReport, compact, layout_report
from requited.operators.enrichment import UserDimension
from requited.operators.lake_queries import (
    UnreadableTableError,
    read_lake,
    filter_swipes,
    verify_lake,
)
from requited.operators.lake_repair import backfill, reenrich
from requited.sources.catalog import CatalogLake
from requited.sources.inputs import read_users
from requited.sources.lake import Lake, RowCountError
from requited.sources.tables import WriteConflictError
from requited.streaming.consumers import start_catalog_ingestion, start_lake_ingestion
from requited.streaming.end_to_end import run_analytics_pipeline
from requited.streaming.runtime import StreamRun, await_queries
from tests.helpers import (
    START,
    append_records,
    assert_rows,
    to_multiset,
    delete_last_commit,
    make_df,
    make_like_record,
    get_query_plan,
    make_log_record,
    stopped_before_commit,
)


def make_lake_row(user_id, region, tier=None, time=START):
    return (user_id, "target", True, 0, time, time.date(), tier, region)


@pytest.fixture
def users(spark):
    rows = [
        ("a", "plus", "NORTH"),
        ("blank", "plus", ""),
        ("torn", "plus", "NORTH"),
        ("torn", "plus", "SOUTH"),
    ]
    return make_df(spark, schemas.USER, rows)


@pytest.fixture
def dimension(users):
    return UserDimension(lambda: users)


@pytest.fixture
def scattered(spark):
    """Return unsorted swipes in one large and one small partition, with a third of the rows from one user pair."""
    return spark.range(90_000).selectExpr(
        "'user_' || if(id % 3 = 0, 7, pmod(hash(id), 5000)) AS user_id",
        "'user_' || if(id % 3 = 0, 8, pmod(hash(-id), 5000)) AS target_id",
        "true AS is_like",
        "xxhash64(id) AS event_timestamp",
        "TIMESTAMP '2025-03-03 00:00:00Z' AS ingest_time",
        "DATE '2025-03-03' AS ingest_date",
        "'plus' AS subscription_tier",
        "if(id < 50, 'SMALL', 'LARGE') AS region",
    )


@pytest.mark.parametrize("step", ["_staged", f"ingest_date={START.date()}", "_done"])
def test_ingestion_is_exactly_once_after_failure_and_lost_commit(
    spark, warehouse, dimension, step
):
    warehouse.lake.store(make_df(spark, schemas.LAKE, [make_lake_row("old", "NORTH")]))
    # The second payload is synthetic and deliberately malformed.
    append_records(
        warehouse.swipe_log, make_like_record(0, "a", "b"), make_log_record(5, b"\x0a")
    )
    with stopped_before_commit(step):
        await_queries(start_lake_ingestion(warehouse, dimension, every=None))
    await_queries(start_lake_ingestion(warehouse, dimension, every=None))
    delete_last_commit(warehouse.lake.checkpoint)
    append_records(warehouse.swipe_log, make_like_record(6, "torn", "a"))
    await_queries(start_lake_ingestion(warehouse, dimension, every=None))

    expected = [
        ("old", "NORTH"),
        ("a", "NORTH"),
        (None, None),
        ("torn", "NORTH"),
        ("torn", "SOUTH"),
    ]
    assert_rows(warehouse.lake.read().select("user_id", "region"), expected)


def test_reset_clears_lake_and_checkpoint(warehouse, dimension):
    append_records(warehouse.swipe_log, make_like_record(0, "a", "b"))
    await_queries(start_lake_ingestion(warehouse, dimension, every=None))
    warehouse.set_up(reset_lake=True)
    assert warehouse.lake.read().isEmpty()
    await_queries(start_lake_ingestion(warehouse, dimension, every=None))
    assert warehouse.lake.read().count() == 1


def test_analytics_pipeline_detects_missing_rows(warehouse, dimension):
    append_records(warehouse.swipe_log, make_like_record(0, "a", "b"))
    assert_rows(
        run_analytics_pipeline(warehouse, dimension, expected_rows=1),
        [(START, "NORTH", "plus", 1, 1)],
    )
    with pytest.raises(RowCountError):
        run_analytics_pipeline(warehouse, dimension, expected_rows=2)


def test_read_lake_distinguishes_missing_from_empty_table(spark, warehouse):
    with pytest.raises(UnreadableTableError):
        read_lake(spark, warehouse.lake.table)
    warehouse.set_up()
    assert_rows(
        verify_lake(read_lake(spark, warehouse.lake.table)),
        [(0, 0, "empty", *[None] * 8)],
    )


def test_filter_swipes_prunes_partitions(spark, warehouse):
    rows = [
        make_lake_row("a", region, time=START + day * DAY)
        for region in ("X/Y Z", "x/y z", None)
        for day in range(4)
    ]
    warehouse.lake.store(make_df(spark, schemas.LAKE, rows))
    filtered_df = filter_swipes(
        spark.table(warehouse.lake.table), START + HOUR, START + 3 * DAY, ["X/Y Z"]
    )
    assert len(filtered_df.inputFiles()) == 3
    assert_rows(filtered_df.select(*schemas.LAKE.names), rows[1:3])


def test_z_order_interleaves_rank_bits(spark):
    ids_df = make_df(
        spark,
        schemas.columns(id=schemas.TEXT),
        [(None,), ("a",), ("b",), ("c",), ("d",), ("z",)],
    )
    rank = RankScale(["b", "d", "d"]).rank(F.col("id"))
    assert_rows(
        ids_df.select(rank, interleave_bits(rank, F.lit(2))),
        [(0, 0b0100), (1, 0b0110), (3, 0b1110)] * 2,
    )


def test_compaction_enables_data_skipping_on_user_and_target_ids(warehouse, scattered):
    lake, target_bytes = warehouse.lake, 40_000
    for batch in range(3):
        lake.store(scattered.where(F.pmod("event_timestamp", F.lit(3)) == batch))
    with stopped_before_commit("_staged"):
        compact(lake, target_bytes)
    assert to_multiset(lake.read()) == to_multiset(scattered)

    report = compact(lake, target_bytes)
    assert (report.partitions_rewritten, report.rows_before, report.rows_after) == (
        2,
        90_000,
        90_000,
    )
    assert to_multiset(
        lake.spark.newSession().table(lake.table), *scattered.columns
    ) == to_multiset(scattered)
    large, small = layout_report(lake, target_bytes).orderBy("region").collect()
    assert small.files == 1 and large.files > 20
    assert large.largest_file_bytes < 2 * target_bytes
    assert (
        max(large.files_per_user_lookup, large.files_per_target_lookup)
        < large.files / 3
    )
    assert compact(lake, target_bytes) == CompactionReport()


def test_compaction_z_orders_rows_within_file(warehouse, scattered):
    warehouse.lake.store(scattered.where("region = 'LARGE' AND user_id <> 'user_7'"))
    assert compact(warehouse.lake).files_after == 1
    (file_uri,) = warehouse.lake.read().inputFiles()
    pdf = pq.ParquetFile(unquote(urlparse(file_uri).path)).read().to_pandas()
    first_tenth = pdf[: len(pdf) // 10]
    for column in ("user_id", "target_id"):
        assert (
            first_tenth[column].max()
            <= pdf[column].sort_values().iloc[len(pdf) * 6 // 10]
        )


def test_reenrich_rewrites_only_partitions_with_moved_or_updated_rows(
    spark, warehouse, users
):
    next_day = START + DAY
    unchanged_rows = [
        make_lake_row("torn", None, time=next_day),
        make_lake_row("a", None, "basic", next_day),
        make_lake_row("a", "SOUTH"),
    ]
    stale_rows = [
        make_lake_row("a", None),
        make_lake_row("a", ""),
        make_lake_row("blank", None),
        make_lake_row(None, None),
    ]
    lake = warehouse.lake
    lake.store(make_df(spark, schemas.LAKE, unchanged_rows + stale_rows))
    dirs_before = lake.partitions()
    with stopped_before_commit(f"ingest_date={START.date()}"):
        reenrich(lake, users)
    reenrich(lake, users)

    repaired_rows = [make_lake_row("a", "NORTH", "plus")] * 2 + [
        make_lake_row("blank", None, "plus"),
        make_lake_row(None, None),
    ]
    assert_rows(lake.read(), unchanged_rows + repaired_rows)
    dirs_after = lake.partitions()
    assert [
        directory.partition for directory in dirs_before if directory not in dirs_after
    ] == [(START.date(), None)]
    reenrich(lake, users)
    assert lake.partitions() == dirs_after


def test_backfill_is_idempotent_and_preserves_other_dates(spark, warehouse, users):
    start, end = START + 36 * HOUR, START + 3 * DAY
    preserved_rows = [
        make_lake_row("old", "NORTH", time=ts) for ts in (START, START + DAY, end)
    ]
    replaced_rows = [
        make_lake_row("old", "NORTH", time=start),
        make_lake_row("old", "SOUTH", time=end - HOUR),
    ]
    log_df = make_df(
        spark,
        schemas.LOG_RECORD,
        [make_like_record(n, "a", "target", ts) for n, ts in enumerate([start, end])],
    )
    lake = warehouse.lake
    lake.store(make_df(spark, schemas.LAKE, preserved_rows + replaced_rows))
    unaffected_dirs = {
        directory
        for directory in lake.partitions()
        if directory.partition.ingest_date in (START.date(), end.date())
    }
    with stopped_before_commit(f"ingest_date={start.date()}"):
        backfill(lake, log_df, users, start, end)
    for _ in range(2):
        backfill(lake, log_df, users, start, end)
        assert_rows(
            lake.read(), [*preserved_rows, make_lake_row("a", "NORTH", "plus", start)]
        )
        assert unaffected_dirs <= set(lake.partitions())


def test_reset_replaces_table_with_incompatible_schema(spark, tmp_path, warehouse):
    spark.sql(f"CREATE NAMESPACE {warehouse.namespace}")
    spark.range(3).write.saveAsTable(warehouse.lake.table, path=str(tmp_path / "stale"))
    with pytest.raises(ValueError, match="different table"):
        warehouse.set_up()
    warehouse.set_up(reset_lake=True)
    assert_rows(
        warehouse.describe().select("table_name", "row_count"),
        [("lake", 0), ("timeline", 0)],
    )
    assert sorted(spark.table(warehouse.lake.table).columns) == sorted(
        schemas.LAKE.names
    )
    assert spark.read.parquet(str(tmp_path / "stale")).count() == 3


def test_maintenance_preserves_view_for_lake_with_custom_name_and_format(
    spark, tmp_path, warehouse
):
    table_name = f"{warehouse.namespace}.history"
    lake = Lake.at(spark, table_name, (tmp_path / "history").as_uri(), "orc")

    def get_counts_from_new_session():
        session = spark.newSession()
        return session.table(table_name).count(), [
            row.total_swipes for row in session.table(lake.trends_view).collect()
        ]

    for user in "ab":
        lake.store(make_df(spark, schemas.LAKE, [make_lake_row(user, "NORTH")]))
    spark.sql(f"ALTER VIEW {lake.trends_view} SET TBLPROPERTIES (made = 'once')")
    assert compact(Lake.named(spark, table_name))[1:3] == (2, 1)
    assert get_counts_from_new_session() == (2, [2])
    Lake.named(spark, table_name).reset()
    assert get_counts_from_new_session() == (0, [])
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {lake.trends_view}").collect())["made"]
        == "once"
    )


def test_view_reflects_new_writes_and_dropped_table_is_recovered(spark, warehouse):
    lake = warehouse.lake
    region = "it's ${odd}, 100% \\ {a,b}"
    for total in (1, 2):
        lake.store(make_df(spark, schemas.LAKE, [make_lake_row("a", region)]))
        assert_rows(
            spark.table(lake.trends_view), [(START, region, None, total, total)]
        )
    assert compact(Lake.named(spark, lake.table)).files_after == 1
    spark.sql(f"DROP TABLE {lake.table}")
    assert_rows(
        Lake(spark, lake.namespace, lake.root.uri).read(),
        [make_lake_row("a", region)] * 2,
    )


def test_rewrite_fails_on_row_loss_or_concurrent_append(spark, warehouse):
    lake = warehouse.lake
    df = make_df(spark, schemas.LAKE, [make_lake_row("a", "NORTH")])
    lake.store(df)
    partition_snapshot = lake.partitions()
    with pytest.raises(RowCountError):
        lake.write(df.limit(0), replacing=partition_snapshot, expected_rows=1)
    lake.store(df)
    with pytest.raises(WriteConflictError):
        lake.write(df, replacing=partition_snapshot)
    assert lake.read().count() == 2


def test_interrupted_compaction_preserves_completed_dates(spark, warehouse):
    lake = warehouse.lake
    rows = [make_lake_row("a", "NORTH", time=START + day * DAY) for day in range(3)]
    lake.store(make_df(spark, schemas.LAKE, rows))
    with stopped_before_commit(f"ingest_date={(START + DAY).date()}"):
        compact(lake, group_bytes=1)
    assert compact(lake, group_bytes=1).partitions_rewritten == 1
    assert_rows(lake.read(), rows)


def test_user_dimension_refreshes_after_max_age(spark, tmp_path, users):
    users.write.parquet(users_path := str(tmp_path / "users"))
    dimension = UserDimension(lambda: read_users(spark, users_path), max_age=0 * HOUR)
    assert dimension.current().count() == 4
    pq.write_table(users.limit(1).toArrow(), f"{users_path}/more.parquet")
    assert dimension.current().unpersist().count() == 5


def test_catalog_ingestion_coalesces_output_files(spark, tmp_path, warehouse, users):
    for start in range(0, 40, 10):
        append_records(
            warehouse.swipe_log,
            *[
                make_like_record(offset, "a", str(offset))
                for offset in range(start, start + 10)
            ],
        )
    lake = CatalogLake(spark, warehouse.namespace)
    lake.set_up()
    await_queries(
        start_catalog_ingestion(
            warehouse.swipe_log,
            users,
            lake,
            StreamRun(str(tmp_path / "run"), every=None),
        )
    )
    assert (
        lake.trends().first().total_swipes == 40
        and len(spark.table(lake.table).inputFiles()) <= 2
    )


def make_swipes_for_days(spark, *day_offsets):
    """Return a DataFrame with one lake row per day offset from START, with null IDs and region."""
    timestamps = [START + offset * DAY for offset in day_offsets]
    return make_df(
        spark,
        schemas.LAKE,
        [{"ingest_time": ts, "ingest_date": ts.date()} for ts in timestamps],
    )


def test_analytics_pipeline_reuses_compaction_row_counts(
    spark, warehouse, dimension, monkeypatch
):
    warehouse.lake.store(make_swipes_for_days(spark, 0))
    compact(warehouse.lake)
    warehouse.lake.store(make_swipes_for_days(spark, 1, 1, 2))
    dataframe_cls = type(warehouse.lake.read())
    scanned_row_counts = []
    original_count = dataframe_cls.count

    def record_count(df):
        if "PushedAggregation: [COUNT(*)]" not in get_query_plan(df.groupBy().count()):
            scanned_row_counts.append(original_count(df))
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", record_count)
    trends_df = run_analytics_pipeline(warehouse, dimension)
    assert scanned_row_counts == [1, 4]
    assert_rows(
        trends_df,
        [
            (START + day * DAY, None, None, total, 0)
            for day, total in enumerate((1, 2, 1))
        ],
    )


def test_analytics_pipeline_resumes_interrupted_compaction_and_detects_row_loss(
    spark, warehouse, dimension, monkeypatch
):
    warehouse.lake.store(make_swipes_for_days(spark, 0, 0))
    with stopped_before_commit(f"ingest_date={START.date()}"):
        compact(warehouse.lake)
    assert_rows(
        run_analytics_pipeline(warehouse, dimension), [(START, None, None, 2, 0)]
    )

    def compact_and_drop_first_partition(lake):
        report = compact(lake)
        lake.write(
            make_swipes_for_days(spark),
            replacing=lake.partitions()[:1],
            expected_rows=0,
        )
        return report

    warehouse.lake.store(make_swipes_for_days(spark, 1))
    monkeypatch.setattr(
        "requited.streaming.end_to_end.compact", compact_and_drop_first_partition
    )
    with pytest.raises(RowCountError, match="1 rows instead of 3"):
        run_analytics_pipeline(warehouse, dimension)

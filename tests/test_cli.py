import pytest

from requited import schemas
from requited.cli import REQUEST_STREAMS, main
from tests.helpers import (
    START,
    append_records,
    assert_rows,
    make_df,
    make_log_record,
    swipes,
)


@pytest.fixture
def cli(warehouse, capsys):
    def run_cli(*args, status=0):
        assert (
            main(
                [
                    "--warehouse",
                    warehouse.root.uri,
                    "--namespace",
                    warehouse.namespace,
                    *args,
                ]
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(name, schema, rows):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def requests(stored):
    return stored("requests", schemas.SWIPE_REQUEST, swipes("A>B C!A B>A@1"))


def test_live_pipeline_commands(cli, warehouse, requests):
    cli("publish-swipes", requests, "--follow", "--once")
    cli("match", "--start", "earliest", "--grace-days", "2", "--once")
    cli("consume-matches", "--once")
    cli("live-path", requests, "--once")
    assert_rows(warehouse.notifications.read().select("userA", "userB"), [("A", "B")])
    assert "USER#B" in cli(
        "sql", f"SELECT pk FROM {warehouse.timeline.view} WHERE partner_id = 'A'"
    )
    assert "|1 " in cli("dashboard", "--once")
    assert "|2025-03-03|1 " in cli("match-day", "2025-03-03", requests)


@pytest.mark.parametrize("table", REQUEST_STREAMS)
def test_track_prints_table_rows(cli, stored, table):
    fan_likes = " ".join(f"fan{i}>star" for i in range(10))
    requests_path = stored(
        "requests", schemas.SWIPE_REQUEST, swipes(fan_likes + " A>B@16" * 100)
    )
    header, *rows = [
        line
        for line in cli("track", table, requests_path, "--once").splitlines()
        if line.startswith("|")
    ]
    assert header and rows


def test_lake_lifecycle_commands(cli, warehouse, requests, stored):
    users_path = stored("users", schemas.USER, [("A", "plus", "NORTH")])
    new_users_path = stored(
        "more-users", schemas.USER, [("B", "plus", "SOUTH"), ("C", "basic", "SOUTH")]
    )
    assert "no table" in cli("verify", status=1)
    cli("setup")
    assert "empty" in cli("verify")
    cli("publish-swipes", requests)
    cli("ingest", "--users", users_path, "--once")
    assert "rows_before=3, rows_after=3" in cli("compact")
    cli("backfill", "--users", new_users_path, "2025-03-04", "2025-03-05")
    cli("reenrich", "--users", new_users_path)
    assert_rows(
        warehouse.lake.read().select("user_id", "region"),
        [("A", "NORTH"), ("B", "SOUTH"), ("C", "SOUTH")],
    )
    slice_output = cli(
        "slice-lake",
        "2025-03-03",
        "2025-03-04",
        "--region",
        "SOUTH",
        "--table",
        warehouse.lake.table,
    )
    assert "|C " in slice_output and "|B " not in slice_output
    assert "NORTH" in cli("analytics-path", "--users", users_path) and "SOUTH" in cli(
        "layout"
    )
    assert "ingest_date=2025-03-03/version=1/region=NORTH" in cli("retired")
    cli("setup", "--reset-lake")
    assert "empty" in cli("verify")


def test_load_lake_is_idempotent_and_matches_can_be_replayed(
    cli, warehouse, awkward_dir
):
    for _ in range(2):
        cli("load-lake", f"{awkward_dir}/swipe_lake.parquet")
    assert warehouse.lake.read().count() == 720
    cli("publish-matches", f"{awkward_dir}/match_feed.parquet")
    cli(
        "consume-matches",
        "--restore",
        f"{awkward_dir}/match_timeline.parquet",
        "--once",
    )
    assert warehouse.notifications.read().count() == 90


def test_ingest_to_catalog_reads_user_dimension_from_catalog(cli, spark, requests):
    make_df(spark, schemas.USER, [("A", "plus", "NORTH")]).write.saveAsTable(
        "known_users"
    )
    cli("publish-swipes", requests)
    for _ in range(2):
        assert "NORTH" in cli(
            "ingest-to-catalog", "history", "--users", "known_users", "--once"
        )
    assert (
        spark.sql("SELECT sum(total_swipes) FROM history.daily_swipe_trends").first()[0]
        == 3
    )
    assert "|3 " in cli("verify", "history.swipes")


def test_decode_strict_reports_partition_and_offset_of_invalid_record(
    cli, warehouse, tmp_path
):
    append_records(warehouse.swipe_log, make_log_record(41, None, partition=2))
    assert "partition 2 at offset 41" in cli(
        "decode-strict", str(tmp_path / "decoded"), status=1
    )


def test_verify_fails_on_unreadable_table(cli, tmp_path):
    (tmp_path / "lake.parquet").write_text("made up for the test: not a Parquet file")
    assert "cannot be read" in cli("verify", str(tmp_path / "lake.parquet"), status=1)


def test_run_job_by_name(cli, spark, awkward_dir, tmp_path):
    cli("run-job", "recent_matches", awkward_dir, "--output", str(tmp_path / "result"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50


def test_match_on_arrival_publishes_match(cli, warehouse, requests):
    cli("publish-swipes", requests)
    cli("match-on-arrival", "--once")
    assert warehouse.match_log.read().count() == 1


def test_account_maintenance_commands(cli, warehouse, stored):
    users_path = stored(
        "users", schemas.USER, [("A", "elite", "NORTH"), ("B", "plus", "NORTH")]
    )
    history_rows = [
        ("A", target, True, 0, START, START.date(), "plus", "NORTH")
        for target in ("B", "closed")
    ]
    cli("load-lake", stored("history", schemas.LAKE, history_rows))
    cli(
        "load-deliveries",
        stored(
            "feed", schemas.MATCH_DELIVERY, [(0, "m", "A", "closed", 10**12, START)]
        ),
    )
    assert "|1      |2    |" in cli("outages")
    assert "|A      |2      |elite" in cli(
        "user-history", "--users", users_path, "2025-04-01"
    )

    header, *directories = cli("erase-closed", users_path).splitlines()
    assert (
        header.startswith("Not complete")
        and directories == cli("retired").splitlines()
        and len(directories) == 2
    )
    assert_rows(warehouse.lake.read().select("target_id"), [("B",)])
    cli("reset-lake", warehouse.lake.table)
    assert "empty" in cli("verify", warehouse.lake.table)

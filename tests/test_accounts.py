from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import DAY
from requited.operators import erasure
from requited.operators.erasure import (
    FEED,
    LAKE,
    TIMELINE,
    erase_closed_accounts,
    erasure_audit_table,
    stored_pairs,
)
from requited.operators.user_history import UserHistory
from requited.session import temporary_settings
from requited.sources.timeline import write_position
from requited.sources.warehouse import Warehouse
from tests.helpers import (
    START,
    assert_rows,
    to_multiset,
    make_df,
    stopped_before_commit,
)

RETAINED_ROWS = 2 * [(LAKE, "a", "")] + [
    (LAKE, None, "a"),
    (TIMELINE, "a", ""),
    (TIMELINE, None, "a"),
    (FEED, "", "a"),
]


def day(offset):
    return START + offset * DAY


def make_lake_row(user, target=None, day_offset=0, tier=None, region=None):
    return user, target, True, 0, day(day_offset), day(day_offset).date(), tier, region


def test_history_is_built_from_lake_and_merge_is_idempotent(spark, tmp_path):
    observations = [
        (0, "basic", ""),
        (0, "basic", None),
        (1, "plus", "N"),
        (2, "elite", "N"),
        (2, "basic", "S"),
    ]
    observations += [(3, "plus", "N"), (4, None, ""), (5, "basic", None)]
    rows = [make_lake_row("a", None, *values) for values in observations] + [
        make_lake_row(user, region="N") for user in ("", "absent")
    ]
    users = [
        ("a", "plus", None),
        ("", None, "N"),
        ("new", "plus", ""),
        ("torn", "plus", "N"),
        ("torn", "plus", "S"),
    ]
    users = make_df(spark, schemas.USER, users)
    history = UserHistory(spark, str(tmp_path / "history"))
    history.load(make_df(spark, schemas.LAKE, rows))
    with stopped_before_commit("history"):
        history.merge(users, day(6))
    for _ in range(2):
        history.merge(users, day(6))
    expected = [
        ("a", 1, "basic", None, day(0), day(1)),
        ("a", 2, "plus", "N", day(1), day(5)),
        ("a", 3, "basic", None, day(5), day(6)),
        ("a", 4, "plus", None, day(6), None),
        ("", 1, None, "N", day(0), None),
        ("absent", 1, None, "N", day(0), None),
        ("new", 1, "plus", None, day(6), None),
    ]
    assert_rows(history.read(), expected)


@pytest.fixture
def open_accounts(spark, warehouse):
    """Seed the lake, timeline and feed with the closed account "gone" and return the open accounts "a" and ""."""
    swipes = [("a", ""), ("a", ""), ("a", "gone"), ("gone", None, 1), (None, "a", 2)]
    warehouse.lake.store(
        make_df(spark, schemas.LAKE, [make_lake_row(*swipe) for swipe in swipes])
    )
    items = [
        ("USER#a", "1", "gone", "m"),
        ("USER#gone", "1", "a", "m"),
        ("unprefixed", "1", "a", "m"),
    ]
    warehouse.timeline.restore(make_df(spark, schemas.TIMELINE_ITEM, items))
    updates_df = make_df(spark, schemas.TIMELINE_ITEM, [("USER#a", "1", "", "n")])
    warehouse.timeline.upsert(
        updates_df.select("*", write_position(log_offset=F.lit(1)))
    )
    deliveries = [(0, "m", "a", "gone", 1, START), (1, "n", "", "a", 1, START)]
    warehouse.deliveries.add(make_df(spark, schemas.MATCH_DELIVERY, deliveries))
    return make_df(
        spark, schemas.USER, [{"user_id": user} for user in ("a", "a", "", None)]
    )


def find_files_containing_user(user, warehouse):
    files = Path(warehouse.root.uri).rglob("*.parquet")
    return [
        file for file in files if user in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_account_from_all_files_and_is_idempotent(
    spark, warehouse, open_accounts
):
    assert erase_closed_accounts(warehouse, open_accounts) == []
    assert not find_files_containing_user("gone", warehouse)
    assert erase_closed_accounts(warehouse, open_accounts) == []
    assert_rows(stored_pairs(warehouse), RETAINED_ROWS)
    first_audit = [(LAKE, 5, 2, 3, 0), (TIMELINE, 3, 1, 2, 0), (FEED, 2, 1, 1, 0)]
    second_audit = [
        (table, n_retained, 0, n_retained, 0)
        for table, _, _, n_retained, _ in first_audit
    ]
    assert_rows(
        erasure_audit_table(warehouse).read().drop("at"), first_audit + second_audit
    )

    updates_df = make_df(spark, schemas.TIMELINE_ITEM, [("USER#", "2", "a", "o")])
    warehouse.timeline.upsert(updates_df.select("*", write_position()))
    assert_rows(
        spark.table(warehouse.timeline.view).select("match_id"),
        [("m",), ("n",), ("o",)],
    )


def test_interrupted_erasure_can_be_retried(warehouse, open_accounts):
    for directory in ("ingest_date=2025-03-04", "timeline"):
        with stopped_before_commit(directory):
            erase_closed_accounts(warehouse, open_accounts)
    erase_closed_accounts(warehouse, open_accounts)
    assert_rows(stored_pairs(warehouse), RETAINED_ROWS)
    assert not find_files_containing_user("gone", warehouse)


def test_files_from_previous_run_are_reported_but_not_deleted(
    spark, warehouse, open_accounts
):
    original_files = find_files_containing_user("gone", warehouse)
    reopened_warehouse = Warehouse(spark, warehouse.root.uri, warehouse.namespace)
    remaining_dirs = erase_closed_accounts(reopened_warehouse, open_accounts)
    assert_rows(stored_pairs(reopened_warehouse), RETAINED_ROWS)
    assert set(find_files_containing_user("gone", warehouse)) == set(original_files)
    assert {str(file.parent) for file in original_files} <= set(remaining_dirs)
    assert set(
        to_multiset(
            erasure_audit_table(reopened_warehouse).read(), "table_name", "folders_left"
        )
    ) == {(LAKE, 2), (TIMELINE, 2), (FEED, 1)}


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_rows_are_checked_for_closed_accounts_only_once(
    spark, warehouse, monkeypatch, broadcast_limit
):
    swipes = 2 * [("a", "w"), (None, None)] + [
        ("v", "w"),
        ("x", None, 0, None, "N/1"),
        ("a", None, 1),
    ]
    warehouse.lake.store(
        make_df(spark, schemas.LAKE, [make_lake_row(*swipe) for swipe in swipes])
    )
    warehouse.timeline.restore(
        make_df(
            spark,
            schemas.TIMELINE_ITEM,
            [("USER#y", "1", None, "m"), ("y", "1", "a", "m")],
        )
    )
    warehouse.deliveries.add(
        make_df(spark, schemas.MATCH_DELIVERY, 2 * [(0, "m", "a", "z", 1, START)])
    )
    checked_row_counts = Counter()
    original_marked = erasure._marked

    def count_rows(df, table, closed_accounts):
        checked_row_counts[table] += df.count()
        return original_marked(df, table, closed_accounts)

    monkeypatch.setattr(erasure, "_marked", count_rows)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        erase_closed_accounts(
            warehouse,
            make_df(spark, schemas.USER, [{"user_id": "a"}, {"user_id": None}]),
        )
    assert checked_row_counts == {LAKE: 7, TIMELINE: 2, FEED: 2}
    assert_rows(
        stored_pairs(warehouse),
        2 * [(LAKE, None, None)] + [(LAKE, "a", None), (TIMELINE, None, "a")],
    )
    assert_rows(
        erasure_audit_table(warehouse).read().drop("at"),
        [(LAKE, 7, 4, 3, 0), (TIMELINE, 2, 1, 1, 0), (FEED, 2, 2, 0, 0)],
    )


def test_erasure_purges_account_found_only_in_overwritten_row(spark, warehouse):
    warehouse.timeline.restore(
        make_df(spark, schemas.TIMELINE_ITEM, [("USER#a", "1", "gone", "m")])
    )
    updates_df = make_df(spark, schemas.TIMELINE_ITEM, [("USER#a", "1", "a", "n")])
    warehouse.timeline.upsert(
        updates_df.select("*", write_position(log_offset=F.lit(1)))
    )
    assert (
        erase_closed_accounts(
            warehouse, make_df(spark, schemas.USER, [{"user_id": "a"}])
        )
        == []
    )
    assert not find_files_containing_user("gone", warehouse)
    assert_rows(
        erasure_audit_table(warehouse).read().drop("at"),
        [(LAKE, 0, 0, 0, 0), (TIMELINE, 1, 0, 1, 0), (FEED, 0, 0, 0, 0)],
    )


def test_empty_warehouse_produces_zero_count_audit_rows(spark, warehouse):
    assert erase_closed_accounts(warehouse, make_df(spark, schemas.USER, [])) == []
    assert_rows(
        erasure_audit_table(warehouse).read().drop("at"),
        [(table, 0, 0, 0, 0) for table in (LAKE, TIMELINE, FEED)],
    )

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from requited.functions.times import EPOCH, SECOND
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.paths import SharedPath
from requited.sources.scratch import (
    WorkingTable,
    materialize,
    scratch_scope,
    shared_folder,
)
from requited.sources.tables import (
    AppendTable,
    Batch,
    SnapshotTable,
    UpsertTable,
    WriteConflictError,
)
from requited.streaming.recent_rows import RecentRows
from tests.helpers import assert_rows, make_df, stopped_before_commit

COUNTER_SCHEMA = columns(key=TEXT, total=LONG)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COUNTER_SCHEMA, values)


def test_append_is_idempotent_across_batch_retries(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), COUNTER_SCHEMA)
    with stopped_before_commit("table"):
        table.append(rows(("a", 1)), Batch("writer", 0))
    assert table.read().isEmpty()
    for batch in (
        Batch("writer", 0),
        Batch("writer", 0),
        Batch("other", 0),
        Batch("writer", 1),
        Batch("writer", 0),
    ):
        table.append(rows(tuple(batch)), batch)
    assert_rows(table.read(), [("writer", 0), ("other", 0), ("writer", 1)])


def test_concurrent_appends_all_succeed(spark, tmp_path, rows):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda n: AppendTable(spark, str(tmp_path), COUNTER_SCHEMA).append(
                    rows(("a", n))
                ),
                range(8),
            )
        )
    assert_rows(
        AppendTable(spark, str(tmp_path), COUNTER_SCHEMA).read(),
        [("a", n) for n in range(8)],
    )


def test_conflicting_write_does_not_overwrite_committed_version(spark, tmp_path, rows):
    table, other_writer = (
        SnapshotTable(spark, str(tmp_path), COUNTER_SCHEMA) for _ in range(2)
    )
    table.overwrite(rows(("a", 1)))
    previous_snapshot = table.read()
    other_writer.overwrite(rows(("a", 2)))
    with pytest.raises(WriteConflictError):
        table.publish(2, rows(("a", 3)), None, None)
    assert_rows(table.read(), [("a", 2)])
    assert_rows(previous_snapshot, [("a", 1)])


def test_snapshot_retention_deletes_only_versions_from_current_run(
    spark, tmp_path, rows
):
    SnapshotTable(spark, str(tmp_path), COUNTER_SCHEMA, keep=1).overwrite(
        rows(("earlier run", 0))
    )
    state = SnapshotTable(spark, str(tmp_path), COUNTER_SCHEMA, keep=1)
    for total in range(3):
        state.overwrite(rows(("a", total)))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=4",
    ]
    assert_rows(state.read(), [("a", 2)])


def test_upserts_are_compacted_without_listing_version_history(spark, tmp_path, rows):
    table = UpsertTable(
        spark,
        str(tmp_path),
        COUNTER_SCHEMA,
        ["key"],
        lambda: [F.sum("total").alias("total")],
    )
    table.changes.RADIX = 3
    table.upsert(
        spark.range(5000).selectExpr("CAST(id AS string) AS key", "1 AS total")
    )
    with patch.object(SharedPath, "find", side_effect=AssertionError("listed")):
        for _ in range(12):
            table.upsert(rows(("0", 1), (None, 2)))
        AppendTable(spark, str(tmp_path / "appended"), COUNTER_SCHEMA).append(
            rows(("a", 1)), Batch("writer", 0)
        )
        assert_rows(table.read().filter("total > 1"), [("0", 13), (None, 24)])
    assert table.read().count() == 5001
    assert (
        table.changes.parts(13) == [13, 12, 9]
        and len(table.changes.retired_folders()) == 10
    )


def test_recent_rows_deletes_expired_files_as_retention_cutoff_advances(
    spark, tmp_path
):
    recent = RecentRows(spark, str(tmp_path), columns(time=TIME), "time")
    recent.RADIX = 2
    for second in range(4):
        batch_df = make_df(spark, recent.schema, [(EPOCH + second * SECOND,)])
        recent.advance(batch_df, (second - 1) * 1_000_000, Batch("stream", second))
    assert [path.name for path in tmp_path.iterdir()] == ["version=4"]
    assert spark.read.parquet(str(tmp_path)).count() == recent.read().count() == 2


def test_scratch_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        state = WorkingTable(spark.range(3), "tidy-state")
        state.update(state.rows.filter("id > 0"), largest=F.max("id"))
        materialize(state.rows, "tidy-copy")
        assert (state.count, state.measured["largest"]) == (2, 2)
        assert len(list(checkpoint_dir.glob("tidy-*"))) == 2
    assert not list(checkpoint_dir.glob("tidy-*"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)

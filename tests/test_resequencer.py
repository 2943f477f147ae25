"""Test which columns the resequencer shuffles. The malformed payloads are synthetic."""

from requited.functions.times import HOUR
from requited.sources import scratch
from requited.sources.tables import Batch
from requited.streaming.resequencer import Resequencer
from tests.helpers import (
    START,
    append_records,
    assert_rows,
    make_like_record,
    make_log_record,
)
from tests.models import encode_swipe


def get_shuffle_inputs(plan):
    """Return the input line of each shuffle (Exchange node) in a formatted query plan."""
    nodes = [node.splitlines() for node in plan.split("\n\n") if node.strip()]
    return [lines[1] for lines in nodes if lines[0].rstrip().endswith(") Exchange")]


def test_quarantines_late_records_and_their_duplicates_without_shuffling_payloads(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    earlier_time = START - HOUR
    pass_payload = encode_swipe("a", "c", False, 0)
    late_like = make_like_record(2, "late", "x", earlier_time)
    on_time_like = make_like_record(5, "timely", "x")
    other_records = [
        make_log_record(1, pass_payload),
        make_log_record(3, pass_payload, earlier_time),
        make_log_record(4, b"\x0a", earlier_time),
        make_log_record(6, b"\x0a"),
    ]
    lagging_partition_like = make_like_record(2, "slow", "x", earlier_time, partition=1)
    append_records(
        warehouse.swipe_log,
        late_like,
        late_like,
        on_time_like,
        on_time_like,
        lagging_partition_like,
        *other_records
    )
    quarantine = warehouse.quarantine("resequencer")
    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, path: df.explain("formatted") or original_store(df, path),
    )

    resequencer = Resequencer(spark, str(tmp_path / "likes"), [0, 1], quarantine)
    resequencer._handle(warehouse.swipe_log.read(), Batch("test", 0))
    resequencer.close()

    assert_rows(
        resequencer.ordered.read().select("user_id"),
        [("slow",), ("timely",), ("timely",)],
    )
    expected_late = [(2, late_like["payload"], "late")] * 2 + [
        (3, pass_payload, "late"),
        (4, b"\x0a", "late"),
    ]
    assert_rows(
        quarantine.read().select("log_offset", "payload", "reason"),
        [*expected_late, (6, b"\x0a", "malformed")],
    )
    shuffle_inputs = get_shuffle_inputs(capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )

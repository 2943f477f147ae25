from requited import schemas
from requited.functions.times import EPOCH, MICROSECOND, MILLISECOND, SECOND
from requited.operators.outages import find_outages
from tests.helpers import START, assert_rows, make_df


def feed(spark, *deliveries):
    """Build a deliveries DataFrame from (match ID, user pair, match time, receipt time), in seconds from START."""
    rows = [
        (
            delivery_id,
            match_id,
            *users,
            (START + matched_sec * SECOND - EPOCH) // MILLISECOND,
            START + received_sec * SECOND,
        )
        for delivery_id, (match_id, users, matched_sec, received_sec) in enumerate(
            deliveries
        )
    ]
    return make_df(spark, schemas.MATCH_DELIVERY, rows)


def test_merges_overlapping_and_adjacent_intervals_across_midnight(spark):
    deliveries = feed(
        spark,
        ("long", "ab", -160, 100),
        ("inside", "ac", -60, 30),
        ("touching", ("", "a"), 40, 200),
        ("apart", "dd", 140.001, 200.001001),
        ("just in time", "ef", 1000, 1060),
        ("just in time", "ef", 1000, 9000),
    )
    next_outage_start = START + 200_001 * MILLISECOND
    expected = [
        (START - 100 * SECOND, START + 200 * SECOND, 3, 4, 2, 260_000),
        (next_outage_start, next_outage_start + MICROSECOND, 1, 1, 1, 60_000),
    ]
    assert_rows(find_outages(deliveries), expected)
    assert find_outages(deliveries, 260 * SECOND).isEmpty()


def test_ignores_implausible_match_timestamps(spark):
    rows = [
        (index, str(index), "a", "b", timestamp, START)
        for index, timestamp in enumerate([10**9, -(2**63), 2**63 - 1])
    ]
    assert find_outages(make_df(spark, schemas.MATCH_DELIVERY, rows)).isEmpty()

"""Test reports on datasets small enough to verify by hand."""

from requited import schemas
from requited.functions.times import DAY, HOUR, MILLISECOND, SECOND
from requited.operators import engagement, match_analysis, rates, traffic, trends
from requited.operators.lake_queries import quality_report, run_lookups, lookup_swipes
from requited.operators.sketches import ActiveUsers
from requited.operators.timelines import find_unmirrored_items
from tests.helpers import START, assert_rows, make_df, swipes

MONDAY = START.date()
NEXT_MONDAY = (START + 7 * DAY).date()
USERS = [
    ("A", "plus", "NORTH"),
    ("B", "basic", "SOUTH"),
    ("C", "plus", "NORTH"),
    ("C", "plus", "SOUTH"),
]


def lake(spark, script):
    """Build a lake DataFrame from a swipe script. Only user A has a subscription tier and region."""
    segment = {"subscription_tier": "plus", "region": "NORTH"}
    rows = [
        swipe | {"ingest_date": swipe["ingest_time"].date()} for swipe in swipes(script)
    ]
    return make_df(
        spark,
        schemas.LAKE,
        [row | segment if row["user_id"] == "A" else row for row in rows],
    )


def feed(spark, *deliveries):
    rows = [
        (0, match_id, *users, 0, START + day * DAY)
        for match_id, users, day in deliveries
    ]
    return make_df(spark, schemas.MATCH_DELIVERY, rows)


def test_weekly_rollup(spark):
    rollup = trends.weekly_rollup(lake(spark, "A>B A!C@6 A>B@7 B>A@8 B>C@13"))
    overall = rollup.filter("grain = 'all'").drop(
        "grain", "region", "subscription_tier"
    )
    assert_rows(overall, [(MONDAY, 2, 1, 1, None), (NEXT_MONDAY, 3, 3, 2, 1.5)])
    assert_rows(
        rollup.filter("grain = 'region'").select("region", "growth"),
        [("NORTH", None), ("NORTH", 0.5), (None, None)],
    )


def test_like_concentration(spark):
    # W, X, Y and Z have 3, 1, 0 and 0 distinct likers. The six pairwise absolute differences sum to 10.
    concentration = traffic.like_concentration(
        lake(spark, "B>W B>W C>W D>W B>X B!Y B!Z B>B")
    )
    assert_rows(concentration, [(None, 4, 2, 4, 0.75, 10 / 16)])


def test_like_flows(spark):
    flows = trends.like_flows(
        lake(spark, "A>B A!B A>C B>A D>A"), make_df(spark, schemas.USER, USERS)
    )
    expected = [
        ("NORTH", "SOUTH", 2, 0.5),
        ("NORTH", None, 1, 1.0),
        ("SOUTH", "NORTH", 1, 1.0),
        (None, "NORTH", 1, 1.0),
    ]
    assert_rows(
        flows.select("user_region", "target_region", "swipes", "like_rate"), expected
    )


def test_retention(spark):
    cohorts = engagement.retention_cohorts(
        lake(spark, "A>B B>A C>A A>B@7 C>A@14"),
        feed(spark, ("m", "AB", 1), ("n", "AC", 7)),
    )
    expected = [(True, 0, 2), (True, 1, 1), (False, 0, 1), (False, 2, 1)]
    assert_rows(
        cohorts.select("matched_first_week", "weeks_since", "active_users"), expected
    )


def test_engagement(spark):
    deliveries = feed(
        spark, ("m", "AB", 1), ("m", "AB", 2), ("n", "BA", 3), ("o", "AA", 3)
    )
    summary = engagement.engagement_summary(
        lake(spark, "A>B A!C A>B@2 B!A"), deliveries
    )
    expected = [
        ("A", 3, 2, 1, 0, 2, START + 2 * DAY, 3, 1),
        ("B", 1, 0, 2, 2, 1, START, 2, 1),
    ]
    assert_rows(summary, [*expected, ("C", 0, 0, 1, 0, 0, None, 0, 0)])


def test_lake_quality(spark):
    undecodable = make_df(spark, schemas.LAKE, [{"ingest_date": MONDAY}] * 2)
    assert_rows(
        quality_report(lake(spark, "A>B A>B A>A >B").union(undecodable)),
        [(MONDAY, 6, 2, 1, 1, 1, 4, 1)],
    )


def test_finds_unmirrored_timeline_items(spark):
    items = [
        ("A", 1, "B", "m"),
        ("B", 1, "A", "m"),
        ("A", 2, "C", "n"),
        ("C", 1, "A", "o"),
        ("D", 3, None, "p"),
    ]
    timeline = make_df(
        spark,
        schemas.TIMELINE_ITEM,
        [
            (f"USER#{user}", f"MATCH#{timestamp}", *rest)
            for user, timestamp, *rest in items
        ],
    )
    expected = [("n", "mirror_missing"), ("o", "mirror_differs"), ("p", "incomplete")]
    assert_rows(find_unmirrored_items(timeline).select("match_id", "problem"), expected)


def test_time_to_match(spark):
    requests = make_df(
        spark, schemas.SWIPE_REQUEST, swipes("A>B C>D@2 E>F@3 B>A@4 D>C@4 F>E@4")
    )
    day_ms = 86_400_000
    assert_rows(
        match_analysis.match_delay_percentiles(requests, (33, 34)),
        [((START + 4 * DAY).date(), 3, day_ms, 2 * day_ms, 4 * day_ms)],
    )


def test_funnel(spark):
    requests = make_df(spark, schemas.SWIPE_REQUEST, swipes("A>B A>B A>C A!D B>A"))
    funnel = match_analysis.funnel_by_segment(
        requests, make_df(spark, schemas.USER, USERS)
    )
    assert_rows(
        funnel,
        [
            ("NORTH", "plus", 1, 4, 3, 2, 1, 0.5),
            ("SOUTH", "basic", 1, 1, 1, 0, 0, None),
        ],
    )


def test_cold_start(spark):
    requests = make_df(
        spark, schemas.SWIPE_REQUEST, swipes("A>B B>A@2 A>B@3 C>D@4 D>C@5")
    )
    difference = match_analysis.cold_start_difference(requests, START + DAY)
    assert_rows(
        difference.select("request_id", "user_a_id", "effect"),
        [(1, "A", "lost"), (2, "B", "extra")],
    )


def test_reconciliation(spark):
    deliveries = feed(spark, ("m", "BA", 1), ("m", "BA", 2), ("n", "EF", 20))
    discrepancies = match_analysis.reconcile_matches(
        lake(spark, "A>B B>A C>D D>C E>F F>E@20"), deliveries
    )
    assert_rows(
        discrepancies, [("C", "D", 1, 0, "missed"), ("E", "F", 0, 1, "unsupported")]
    )


def test_match_rates(spark):
    timestamps = [START + ms * MILLISECOND for ms in (0, 400, 999, 1000, 3500)]
    deliveries = make_df(
        spark,
        schemas.MATCH_DELIVERY,
        [{"received_at": timestamp} for timestamp in timestamps],
    )
    velocity = rates.match_velocity(deliveries)

    assert_rows(rates.match_stats(velocity), [(5, START + 3 * SECOND, 1, 3, START)])
    assert_rows(
        rates.rate_chart(velocity, 4).drop("second_start"), enumerate([3, 1, 0, 1], 1)
    )
    assert_rows(
        rates.rate_chart(velocity, 4, START + 2.5 * SECOND).drop("second_start"),
        enumerate([0, 3, 1, 0], 1),
    )
    assert_rows(
        rates.rate_chart(velocity, 2, START - DAY).drop("second_start"),
        [(1, 0), (2, 0)],
    )
    assert_rows(rates.match_velocity(deliveries, HOUR), [(START, 5)])


def test_throughput_counts_idle_buckets(spark):
    throughput = rates.swipe_throughput(
        make_df(spark, schemas.SWIPE_REQUEST, swipes("A>B A!C A>D@2")), DAY
    )
    assert_rows(
        throughput.select("total_swipes", "elapsed_seconds"),
        [(2, 86_400), (3, 3 * 86_400)],
    )


def test_serial_swiper_and_hot_target_thresholds_ignore_duplicates_passes_and_self_likes(
    spark,
):
    requests = make_df(
        spark,
        schemas.SWIPE_REQUEST,
        swipes("A>X A>X A>Y B>X B>X B>B B!Y B>Y@1 C>X X>X"),
    )
    assert_rows(traffic.serial_swipers(requests, min_targets=2), [("A", START, 2, 3)])
    assert_rows(
        traffic.hot_targets(requests, min_fans=2), [("X", 3, 5, 1), ("Y", 2, 2, 2)]
    )


def test_lookups(spark):
    requests = make_df(spark, schemas.SWIPE_REQUEST, swipes("A>B A!C B>A >B"))
    assert_rows(lookup_swipes(requests, user_id="").select("request_id"), [(3,)])
    lookups = {
        "by A": {"user_id": "A"},
        "A on B": {"user_id": "A", "target_id": "B"},
        "nobody": {"target_id": "a"},
    }
    hits = run_lookups(requests, lookups).select("lookup", "request_id")
    assert_rows(hits, [("by A", 0), ("by A", 1), ("A on B", 0)])


def test_active_user_sketches_merge_overlapping_batches(spark, tmp_path):
    active_users = ActiveUsers(spark, str(tmp_path))
    for visits in ([("", 0), ("a", 0)], [("a", 0), ("a", 6), ("b", 7), (None, 8)]):
        rows = [
            {"user_id": user, "ingest_date": (START + day * DAY).date()}
            for user, day in visits
        ]
        active_users.add(make_df(spark, schemas.LAKE, rows))
    assert_rows(
        active_users.estimates().drop("ingest_date", "region"),
        [(2, 2, 2), (1, 2, 2), (1, 2, 3)],
    )

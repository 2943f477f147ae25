"""Tests for the physical plan properties that jobs rely on at scale, and for the skew-handling helpers."""

import random
import re
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.search import search_sorted
from requited.graph.edges import Adjacency
from requited.operators.enrichment import UserDimension, enrich_swipes
from requited.operators.joins import tiled_skew_join
from requited.operators.ordering import with_row_number, with_preceding_aggregates
from requited.operators.records import decode_swipes, distinct_matches, encode_swipes
from requited.plans.index import JOBS
from requited.session import temporary_settings
from requited.sources import scratch
from requited.sources.inputs import read_input
from tests.helpers import to_multiset, make_df, get_query_plan

JOBS_WITHOUT_SINGLE_TASK_STAGE = [
    "detect_matches",
    "time_to_match",
    "log_offset_gaps",
    "like_concentration",
    "weekly_trend_rollup",
    "like_triangles",
    "lookalike_swipers_approx",
    "exclusive_pairing",
]


def get_final_plan(df):
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def readings(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([None, "a", "a", "b"]), step, rng.choice([None, step % 17]))
        for step in range(-50, 400)
    ]
    return make_df(
        spark,
        schemas.columns(group=schemas.TEXT, step=schemas.LONG, value=schemas.LONG),
        rows,
    )


def test_with_row_number_matches_window_function(readings):
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("value"), "step")
    )
    with temporary_settings(
        readings.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        actual = with_row_number(
            readings, [F.desc("value"), "step"], "position", within=["group"]
        )
    assert to_multiset(actual) == to_multiset(
        readings.withColumn("position", row_number)
    )


def test_preceding_aggregates_match_window_functions(readings):
    aggregates = {
        "total": (F.sum, "value"),
        "high": (F.max, "value"),
        "low": (F.min, "value"),
    }
    window = (
        Window.partitionBy("group")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = readings.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert to_multiset(
        with_preceding_aggregates(
            readings, ["step"], F.floor(F.col("step") / 7), aggregates, ["group"]
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("length", [0, 1, 2, 11, 15, 16])
def test_search_sorted_matches_bisect_and_avoids_lambda_for_short_lists(spark, length):
    boundaries = [i // 2 * 2 for i in range(length)]
    values = spark.range(-2, 18).select(F.nullif("id", F.lit(-2)).alias("value"))
    actual = values.select("value", search_sorted(F.col("value"), boundaries, "bigint"))
    assert set(to_multiset(actual)) == {
        (None, 0),
        *[(value, bisect_right(boundaries, value)) for value in range(-1, 18)],
    }
    assert ("lambdafunction" in get_query_plan(actual)) == (length in (0, 16))


def test_tiled_skew_join_matches_inner_join(readings):
    left = readings.select("group", "step")
    right = readings.select("group", "value").filter("value < 3")
    assert to_multiset(
        tiled_skew_join(left, right, "group", tile_rows=150)
    ) == to_multiset(left.join(right, "group"))


def test_high_degree_node_sends_to_all_neighbors_across_split_adjacency_lists(spark):
    edges = spark.range(300).selectExpr("if(id < 200, 0, id) AS src", "id + 1 AS dst")
    values = edges.selectExpr("src AS node", "src AS value").distinct()
    assert to_multiset(Adjacency(edges, list_length=10).send(values)) == to_multiset(
        edges, "dst", "src"
    )


def test_dimension_pruning_preserves_enrichment_results(spark, awkward_dir):
    swipes = decode_swipes(read_input(spark, awkward_dir, "swipe_log"))
    users = read_input(spark, awkward_dir, "user_dim")
    assert to_multiset(UserDimension(lambda: users).enrich(swipes)) == to_multiset(
        enrich_swipes(swipes, users)
    )


def test_detect_matches_pushes_down_like_filter_and_shuffles_once(spark, awkward_dir):
    plan = get_query_plan(JOBS["detect_matches"](spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(is_like), EqualTo(is_like,true)" in plan
    assert "event_timestamp" not in plan


def test_expiry_what_if_reuses_likes_exchange_across_ttls(spark, awkward_dir):
    comparison = JOBS["expiry_what_if"](spark, awkward_dir)
    comparison.collect()
    assert (
        len(
            re.findall(
                r"ReusedExchange \[user_lo\S* user_hi\S* from_lo",
                get_query_plan(comparison),
            )
        )
        == 4
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SINGLE_TASK_STAGE)
def test_jobs_avoid_single_partition_stages_and_cross_joins(
    spark, awkward_dir, name, monkeypatch
):
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, folder: plans.append(get_query_plan(df))
        or original_store(df, folder),
    )
    plans.append(get_query_plan(JOBS[name](spark, awkward_dir)))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "name", ["hot_targets", "running_match_peak", "swipe_throughput"]
)
def test_global_ordering_shuffles_only_block_aggregates_to_single_partition(
    spark, awkward_dir, name
):
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)",
        get_query_plan(JOBS[name](spark, awkward_dir)),
    )
    assert len(exchange_inputs) == 1 and re.search(
        r"HashAggregate\(keys=\[_(range|block)#\w+\]", exchange_inputs[0]
    )


@pytest.mark.parametrize("name", ["user_timeline", "top_targets_by_region_day"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(JOBS[name](spark, awkward_dir))
    )


def test_only_swipe_decoding_uses_python_udf_and_payloads_are_parsed_once(
    spark, awkward_dir
):
    assert "Python" not in get_query_plan(
        encode_swipes(read_input(spark, awkward_dir, "swipe_requests"))
    )
    matches_plan = get_query_plan(
        distinct_matches(read_input(spark, awkward_dir, "match_log"))
    )
    assert (
        "Python" not in matches_plan and matches_plan.count("from_json(ArrayType") == 1
    )
    likes = JOBS["decode_swipes_permissive"](spark, awkward_dir).filter("is_like")
    assert get_query_plan(likes).count("ArrowEvalPython") == 1


def test_enrichment_broadcasts_small_dimension_and_falls_back_to_skew_join(
    spark, awkward_dir
):
    users = read_input(spark, awkward_dir, "user_dim")
    swipes = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'a', CAST(id AS string)) AS user_id",
        "md5(CAST(id AS string)) AS target_id",
        *[
            f"NULL AS {name}"
            for name in ("is_like", "event_timestamp", "ingest_time", "ingest_date")
        ],
    )
    assert "BroadcastHashJoin" in get_query_plan(enrich_swipes(swipes, users))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512KB",
    }
    with temporary_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            enrich_swipes(swipes, users).agg(F.max("target_id"), F.max("region"))
        )

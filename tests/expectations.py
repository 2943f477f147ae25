"""Output checks for jobs that have no SQL equivalent, with one ``check_<job>(rows, tables)`` function per job.

Exact jobs are compared with a sequential reference implementation, approximate jobs with the exact values, and
predictions with a baseline on held-out labels. Each check returns the metric it computed, if any.
"""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from requited.functions.times import DAY, EPOCH, HOUR, to_micros
from tests import models


class InputTables:
    """Load and cache the input tables as lists of dictionaries."""

    def __init__(self, data_dir):
        self.rows = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )

    def swipes(self, table="swipe_lake"):
        """Return the swipes with non-null user and target IDs, excluding self-swipes."""
        return [
            row
            for row in self.rows(table)
            if None not in ids(row) and row["user_id"] != row["target_id"]
        ]

    def like_edges(self, table="swipe_lake"):
        return {ids(row) for row in self.swipes(table) if row["is_like"]}

    def match_edges(self):
        return {
            (row["user_a_id"], row["user_b_id"]) for row in self.rows("match_feed")
        } - {(row["user_a_id"], row["user_a_id"]) for row in self.rows("match_feed")}

    def by_swiper(self):
        return group_by(
            [row for row in self.rows("swipe_lake") if row["user_id"] is not None],
            "user_id",
        )


def ids(row):
    return row["user_id"], row["target_id"]


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def by_user(rows, *columns):
    result = {row["user_id"]: tuple(row[column] for column in columns) for row in rows}
    assert len(result) == len(rows)
    return result


def log_loss(labels, probabilities):
    assert all(0 < probability < 1 for probability in probabilities)
    return -fmean(
        math.log(p if label else 1 - p)
        for label, p in zip(labels, probabilities, strict=True)
    )


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()[np.array(labels)]
    positives = sum(labels)
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def assert_close_counts(pairs, min_fraction):
    assert all(
        abs(estimate - exact) <= max(5, 0.15 * exact) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    ) >= min_fraction * len(pairs)


def check_swipe_intake_publish(rows, tables):
    fields = ("user_id", "target_id", "is_like", "event_timestamp")
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        (
            request["request_id"],
            "swipes",
            (request["user_id"] or "").encode().hex(),
            models.encode_swipe(*map(request.get, fields)).hex(),
            request["ingest_time"],
        )
        for request in tables.rows("swipe_requests")
    )
    assert len(group_by(rows, "key_hex", "log_partition")) == len(
        group_by(rows, "key_hex")
    )
    for records in group_by(rows, "log_partition").values():
        sorted_records = sorted(
            records, key=lambda record: (record["log_time"], record["request_id"])
        )
        assert [record["log_offset"] for record in sorted_records] == list(
            range(len(records))
        )


def check_lake_verify(rows, tables):
    lake = tables.rows("swipe_lake")
    if not lake:
        assert [tuple(row.values()) for row in rows] == [(0, 0, "empty", *[None] * 8)]
        return
    headers = sorted(tuple(row.values())[:3] for row in rows)
    assert headers == [(i + 1, len(lake), "ok") for i in range(min(5, len(lake)))]
    assert Counter(tuple(row.values())[3:] for row in rows) <= Counter(
        tuple(row.values()) for row in lake
    )


def check_lake_layout_report(rows, tables):
    partition_sizes = Counter(
        (row["ingest_date"], row["region"] or None) for row in tables.rows("swipe_lake")
    )
    assert {
        (row["ingest_date"], row["region"]): row["row_count"] for row in rows
    } == partition_sizes
    for row in rows:
        assert row["files_after"] == 1
        assert row["needs_compaction"] == (row["files"] > 1)
        assert (row["files_per_user_lookup"] or 0) <= row["files"]


def check_hot_keys_approx_stream(rows, tables):
    requests = tables.rows("swipe_requests")
    counts = Counter(
        key
        for row in requests
        for key in zip(("swiper", "target"), ids(row))
        if key[1] is not None
    )
    hot_keys = {(row["key_role"], row["key_id"]): row for row in rows}
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(requests)
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert row["total_rows"] == len(requests)
        assert counts[key] >= 0.005 * len(requests)
        assert 0 <= counts[key] - row["estimated_swipes"] <= 0.001 * len(requests)


def check_active_users_approx(rows, tables):
    groups = group_by(
        [row for row in tables.rows("swipe_lake") if row["user_id"] is not None],
        "ingest_date",
        "region",
    )
    users = {key: {row["user_id"] for row in swipes} for key, swipes in groups.items()}
    assert Counter((row["ingest_date"], row["region"]) for row in rows) == Counter(
        users.keys()
    )

    def count_users(row, days):
        keys = [
            (row["ingest_date"] - offset * DAY, row["region"]) for offset in range(days)
        ]
        return len({user for key in keys for user in users.get(key, ())})

    assert_close_counts(
        [
            (row[f"users_{days}d"], count_users(row, days))
            for row in rows
            for days in (1, 7, 28)
        ],
        0.95,
    )


def check_fan_counts_approx(rows, tables):
    targets = group_by(tables.swipes() + tables.swipes("swipe_requests"), "target_id")
    assert {row["target_id"]: row["swipes"] for row in rows} == {
        key: len(swipes) for key, swipes in targets.items()
    }
    pairs = []
    for row in rows:
        swipes = targets[row["target_id"]]
        fan_count = len({swipe["user_id"] for swipe in swipes if swipe["is_like"]})
        assert fan_count or row["fans"] == 0
        pairs += [
            (row["viewers"], len({swipe["user_id"] for swipe in swipes})),
            (row["fans"], fan_count),
        ]
    assert_close_counts(pairs, 0.99)


def check_ingest_lag_quantiles_approx(rows, tables):
    valid_rows = [
        row
        for row in tables.rows("swipe_lake")
        if 10**12 <= (row["event_timestamp"] or 0) < 10**13
    ]
    groups = group_by(valid_rows, "ingest_date", "region")
    assert len(rows) == len(groups)
    for row in rows:
        swipes = groups[row["ingest_date"], row["region"]]
        lags = sorted(
            to_micros(swipe["ingest_time"] - EPOCH) // 1000 - swipe["event_timestamp"]
            for swipe in swipes
        )
        assert (row["swipes"], row["max_lag_ms"]) == (len(lags), lags[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        for percent in (50, 95, 99):
            lower = math.floor((percent - 0.5) * len(lags) / 100)
            upper = math.ceil((percent + 0.5) * len(lags) / 100)
            assert row[f"p{percent}_ms"] in lags[max(lower, 1) - 1 : upper]


def check_like_triangle_count_approx(rows, tables):
    edges = tables.like_edges()
    exact_count, (row,) = len(models.triangles(edges)), rows
    assert (row["users"], row["edges"]) == (len(models.successors(edges)), len(edges))
    assert row["triangles"] == pytest.approx(exact_count, rel=0.1)
    return row["triangles"], exact_count


def check_match_components(rows, tables):
    assert by_user(
        rows, "component_id", "component_size"
    ) == models.connected_components(tables.match_edges())


def check_like_strong_components(rows, tables):
    assert by_user(rows, "component_id", "component_size") == models.strong_components(
        tables.like_edges()
    )


def check_like_pagerank(rows, tables):
    assert {row["user_id"]: row["score"] for row in rows} == pytest.approx(
        models.pagerank(tables.like_edges()), 1e-9
    )


def check_match_core_numbers(rows, tables):
    assert by_user(rows, "partners", "core_number") == models.core_numbers(
        tables.match_edges()
    )


def check_match_hops_from_hub(rows, tables):
    assert by_user(rows, "hops", "via_user_id") == models.hops_from_hub(
        tables.match_edges()
    )


def check_like_communities(rows, tables):
    edges = tables.like_edges()
    community = by_user(rows, "community_id")
    assert community.keys() == models.successors(edges).keys()
    for community_id, members in group_by(rows, "community_id").items():
        assert community_id == min(member["user_id"] for member in members)
        assert {member["community_size"] for member in members} == {len(members)}
    if len(rows) >= 500:
        volumes = Counter(community[user] for edge in edges for user in edge)
        expected_fraction = sum(
            (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
        )
        modularity = (
            fmean(community[src] == community[dst] for src, dst in edges)
            - expected_fraction
        )
        assert modularity > 0.25
        return modularity


def check_exclusive_pairing(rows, tables):
    likes = [
        (*ids(row), to_micros(row["ingest_time"] - EPOCH))
        for row in tables.swipes()
        if row["is_like"]
    ]
    actual_pairs = [
        (row["user_lo"], row["user_hi"], to_micros(row["last_like_at"] - EPOCH))
        for row in rows
    ]
    assert sorted(actual_pairs) == sorted(models.exclusive_pairs(likes))


def check_desirability_rating(rows, tables):
    pairs = group_by(
        [row for row in tables.swipes() if row["is_like"] is not None],
        "user_id",
        "target_id",
    )
    expected = models.ratings(
        {pair: any(row["is_like"] for row in swipes) for pair, swipes in pairs.items()}
    )
    made = Counter(user for user, _ in pairs)
    received = Counter(target for _, target in pairs)
    counts = {user: (made[user], received[user]) for user in expected}
    assert by_user(rows, "decisions_made", "decisions_received") == counts
    for user, (appeal, choosiness) in by_user(rows, "appeal", "choosiness").items():
        assert (appeal, choosiness) == pytest.approx(expected[user], abs=0.02)
        assert (received[user] or appeal == 0) and (made[user] or choosiness == 0)


def check_like_prediction(rows, tables):
    lake, requests = (
        [row for row in tables.rows(table) if None not in (*ids(row), row["is_like"])]
        for table in ("swipe_lake", "swipe_requests")
    )
    assert sorted(tuple(row.values())[:2] for row in rows) == sorted(
        (r["request_id"], r["is_like"]) for r in requests
    )
    assert all(0 < row["like_probability"] < 1 for row in rows)
    if len(rows) >= 1000:
        base_rate = fmean(row["is_like"] for row in lake)
        views = Counter(r["target_id"] for r in lake)
        likes = Counter(r["target_id"] for r in lake if r["is_like"])
        baseline = [
            (likes[row["target_id"]] + 5 * base_rate) / (views[row["target_id"]] + 5)
            for row in requests
        ]
        loss = log_loss(
            [row["is_like"] for row in rows], [row["like_probability"] for row in rows]
        )
        ratio = loss / log_loss([row["is_like"] for row in requests], baseline)
        assert ratio <= 0.97, ratio
        return ratio


def _get_labeled_first_likes(tables, table):
    likes = group_by(
        [row for row in tables.swipes(table) if row["is_like"]], "user_id", "target_id"
    )
    first = {
        pair: min(row["ingest_time"] for row in rows) for pair, rows in likes.items()
    }
    end_time = max((row["ingest_time"] for row in tables.rows(table)), default=None)
    delays = {
        pair: first[pair[::-1]] - time if pair[::-1] in first else timedelta.max
        for pair, time in first.items()
    }
    return [
        (*pair, time, delays[pair] < 15 * DAY)
        for pair, time in first.items()
        if delays[pair] > timedelta(0) and end_time - time >= 15 * DAY
    ]


def check_like_back_prediction(rows, tables):
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(
        _get_labeled_first_likes(tables, "swipe_requests")
    )
    assert all(0 < row["probability"] < 1 for row in rows)
    if len(rows) >= 1000:
        base_rate = fmean(
            first_like[3]
            for first_like in _get_labeled_first_likes(tables, "swipe_lake")
        )
        labels = [row["liked_back"] for row in rows]
        ratio = log_loss(labels, [row["probability"] for row in rows]) / log_loss(
            labels, [base_rate] * len(rows)
        )
        assert ratio <= 0.97, ratio
        return ratio


def check_target_recommendations(rows, tables):
    edges = tables.like_edges()
    holdout = tables.like_edges("swipe_requests")
    swiped = models.successors({ids(row) for row in tables.swipes()})
    fan_counts = Counter(dst for _, dst in edges)
    popular = sorted(fan_counts, key=lambda target: (-fan_counts[target], target))
    recs_by_user = group_by(rows, "user_id")
    likers = {src for src, _ in edges}
    baseline_hits = 0
    assert recs_by_user.keys() <= likers
    for user in likers:
        excluded = swiped[user] | {user}
        baseline_recs = [
            target for target in popular[: len(excluded) + 10] if target not in excluded
        ][:10]
        baseline_hits += sum((user, target) in holdout for target in baseline_recs)
        recs = sorted(recs_by_user[user], key=lambda row: row["rec_rank"])
        assert [row["rec_rank"] for row in recs] == list(
            range(1, len(baseline_recs) + 1)
        )
        assert len(
            {row["target_id"] for row in recs if row["target_id"] in fan_counts}
            - excluded
        ) == len(recs)
        assert [row["score"] for row in recs] == sorted(
            (row["score"] for row in recs), reverse=True
        )
    assert all(row["liked_later"] == (ids(row) in holdout) for row in rows)
    if len(likers) >= 500:
        lift = sum(row["liked_later"] for row in rows) / baseline_hits
        assert lift >= 1.1, lift
        return lift


def check_churn_prediction(rows, tables):
    cutoff = (
        max((row["ingest_time"] for row in tables.rows("swipe_lake")), default=EPOCH)
        - 14 * DAY
    )
    times_by_user = {
        user: [row["ingest_time"] for row in swipes]
        for user, swipes in tables.by_swiper().items()
    }
    assert by_user(rows, "last_swipe_at", "churned") == {
        user: (max(time for time in times if time <= cutoff), max(times) <= cutoff)
        for user, times in times_by_user.items()
        if min(times) <= cutoff
    }
    labels = [row["churned"] for row in rows]
    scores = [row["churn_probability"] for row in rows]
    assert all(0 < score < 1 for score in scores)
    if len(rows) >= 500:
        ratio = log_loss(labels, scores) / log_loss(labels, [fmean(labels)] * len(rows))
        recency_auc = area_under_curve(
            labels, [-row["last_swipe_at"].timestamp() for row in rows]
        )
        auc_gain = area_under_curve(labels, scores) - recency_auc
        assert ratio <= 0.9 and auc_gain >= -0.02, (ratio, auc_gain)
        return ratio, auc_gain


def check_swiper_segments(rows, tables):
    assert by_user(rows, "swipes", "like_rate", "active_days") == {
        user: (
            len(group),
            sum(bool(row["is_like"]) for row in group) / len(group),
            len(group_by(group, "ingest_date")),
        )
        for user, group in tables.by_swiper().items()
    }
    rows_by_features = group_by(rows, "swipes", "like_rate", "active_days")
    assert all(
        len(group_by(group, "segment")) == 1 for group in rows_by_features.values()
    )
    assert group_by(rows, "segment").keys() == set(range(min(5, len(rows_by_features))))
    if len(rows) >= 500:
        rows = sorted(rows, key=lambda row: (row["swipes"], row["user_id"]))
        points = np.array(
            [
                (
                    math.log(row["swipes"]),
                    row["like_rate"],
                    math.log(row["active_days"]),
                )
                for row in rows
            ]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        indices = np.arange(len(rows))

        def squared_distances(labels):
            return np.stack(
                [
                    ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                    for k in range(5)
                ]
            )

        segments = np.array([row["segment"] for row in rows])
        quintiles = indices * 5 // len(rows)
        nearest_centroid_rate = (
            squared_distances(segments).argmin(axis=0) == segments
        ).mean()
        ratio = (
            squared_distances(segments)[segments, indices].sum()
            / squared_distances(quintiles)[quintiles, indices].sum()
        )
        assert nearest_centroid_rate >= 0.97 and ratio <= 0.7, (
            nearest_centroid_rate,
            ratio,
        )
        return nearest_centroid_rate, ratio


def check_swipe_volume_forecast(rows, tables):
    counts = Counter(
        row["ingest_time"].replace(minute=0, second=0, microsecond=0)
        for row in tables.rows("swipe_lake")
    )
    hours = (
        [max(counts).replace(hour=23) - offset * HOUR for offset in range(168)]
        if counts
        else []
    )
    expected = [(hour, counts[hour], counts[hour - 7 * DAY]) for hour in hours]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    assert all(0 <= row["forecast_swipes"] < math.inf for row in rows)
    if counts.total() >= 1000:
        actual = [row["actual_swipes"] for row in rows]
        model_error = math.dist(actual, [row["forecast_swipes"] for row in rows])
        baseline_error = math.dist(
            actual, [row["previous_week_swipes"] for row in rows]
        )
        assert model_error < baseline_error, model_error / baseline_error
        return model_error / baseline_error


def check_automated_account_scores(rows, tables):
    assert by_user(rows, "swipes") == {
        user: (len(swipes),) for user, swipes in tables.by_swiper().items()
    }
    assert all(0 < row["automation_score"] < 1 for row in rows)
    flagged_count = sum(row["automation_score"] > 0.5 for row in rows)
    assert flagged_count <= max(1, 0.02 * len(rows))
    return flagged_count

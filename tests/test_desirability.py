"""Ratings converge to the optimum without shuffling the bucketed swipe decisions."""

import math
import random
from unittest.mock import patch

from requited import schemas
from requited.graph import edges, parcels
from requited.models.desirability import rate_users
from requited.sources.scratch import BucketedWorkingTable
from tests.helpers import make_df, get_query_plan


def test_ratings_converge_across_buckets_and_hubs_without_shuffling_decisions(
    spark, monkeypatch
):
    rng = random.Random(10)
    users = [f"u{i}" for i in range(60)]
    pairs = {
        (user, target)
        for user in users
        for target in ["star", *rng.sample(users, 3)]
        if user != target
    }
    rows = [
        (*pair, rng.random() < 0.6, 0)
        for pair in sorted(pairs | {("fan", user) for user in users})
    ]
    monkeypatch.setattr(edges, "_MAX_BUCKET_EDGES", 100)
    monkeypatch.setattr(parcels, "HUB_DEGREE", 30)
    with patch.object(
        BucketedWorkingTable,
        "update",
        autospec=True,
        side_effect=BucketedWorkingTable.update,
    ) as spy:
        ratings = {
            row.user_id: row
            for row in rate_users(make_df(spark, schemas.SWIPE, rows)).collect()
        }

    gradients = {
        (user, param): row[param]
        for user, row in ratings.items()
        for param in ("appeal", "choosiness")
    }
    for user, target, is_like, _ in rows:
        residual = (
            1 / (1 + math.exp(ratings[user].choosiness - ratings[target].appeal))
            - is_like
        )
        gradients[user, "choosiness"] -= residual
        gradients[target, "appeal"] += residual
    assert max(map(abs, gradients.values())) <= 0.015
    assert ratings["star"].choosiness == ratings["fan"].appeal == 0
    scans = [
        line
        for line in get_query_plan(spy.call_args.args[1]).splitlines()
        if "FileScan" in line and "targets" in line
    ]
    assert scans and all("Bucketed: true" in scan for scan in scans)

"""Iterative whole-graph algorithms never use broadcast joins, even on small tables."""

from itertools import combinations
from unittest.mock import patch

import pytest

from requited import schemas
from requited.graph import centrality
from requited.sources.scratch import WorkingTable
from tests.helpers import assert_rows, make_df, get_query_plan

EDGE_SCHEMA = schemas.columns(src=schemas.TEXT, dst=schemas.TEXT)


@pytest.fixture
def plans():
    query_plans = []
    original_update = WorkingTable.update

    def record_plan(table, df, **metrics):
        df.collect()
        query_plans.append(get_query_plan(df))
        original_update(table, df, **metrics)

    with patch.object(WorkingTable, "update", record_plan):
        yield query_plans


def test_core_numbers_does_not_broadcast(spark, plans):
    cores_df = centrality.core_numbers(
        make_df(spark, EDGE_SCHEMA, [*combinations("abc", 2), ("c", "d")])
    )
    assert_rows(cores_df, [("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 1, 1)])
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_pagerank_does_not_broadcast(spark, plans):
    scores_df = centrality.pagerank(
        make_df(spark, EDGE_SCHEMA, [("a", "b")]), iterations=2, damping=0.5
    )
    assert_rows(scores_df, [("a", 0.40625), ("b", 0.59375)])
    assert plans and not any("BroadcastExchange" in plan for plan in plans)

"""Entry points for the live and analytics pipelines."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from requited.operators.compaction import compact, find_partitions_to_compact
from requited.operators.enrichment import UserDimension
from requited.sources.lake import RowCountError
from requited.sources.logs import EARLIEST
from requited.sources.warehouse import Warehouse
from requited.streaming.consumers import (
    publish_swipes,
    start_lake_ingestion,
    start_match_consumer,
)
from requited.streaming.matcher import start_matcher
from requited.streaming.runtime import StreamRun, await_queries
from requited.streaming.wait_state import WaitPolicy


def start_live_pipeline(
    warehouse: Warehouse,
    requests: DataFrame,
    run: StreamRun,
    policy: WaitPolicy = WaitPolicy(),
) -> Iterator[StreamingQuery]:
    """Lazily start and yield the intake, matcher and match consumer queries, in that order."""
    yield publish_swipes(requests, warehouse.swipe_log, run.part("intake"))
    yield start_matcher(
        warehouse.swipe_log, warehouse.match_log, run.part("matcher"), EARLIEST, policy
    )
    yield start_match_consumer(warehouse, run.every)


def run_live_pipeline(
    warehouse: Warehouse,
    requests: DataFrame,
    run: StreamRun,
    policy: WaitPolicy = WaitPolicy(),
) -> None:
    """Stream requests through the swipe log, the matcher and the match log into timelines and notifications.

    The stages run concurrently until stopped. If ``run`` has no trigger interval, they process the available data
    sequentially and the call returns.
    """
    queries = start_live_pipeline(warehouse, requests, run, policy)
    if run.every:
        await_queries(*queries)
    else:
        for query in queries:
            await_queries(query)


def run_analytics_pipeline(
    warehouse: Warehouse, users: UserDimension, expected_rows: int | None = None
) -> DataFrame:
    """Ingest new swipe log records into the lake, compact it, validate its row count and return the trends view.

    The row count after compaction must equal ``expected_rows``, which defaults to the row count after ingestion.
    """
    lake = warehouse.lake
    await_queries(start_lake_ingestion(warehouse, users, every=None))
    if expected_rows is None:
        # Compaction only counts rows in the partitions it selects. Resolve staged writes first so that set is stable.
        lake.set_up()
        untouched_row_count = lake.read_except(find_partitions_to_compact(lake)).count()
        expected_rows = untouched_row_count + compact(lake).rows_before
    else:
        compact(lake)
    if (actual_rows := lake.read().count()) != expected_rows:
        raise RowCountError(
            f"{lake.table} holds {actual_rows} rows instead of {expected_rows}"
        )
    return lake.trends()

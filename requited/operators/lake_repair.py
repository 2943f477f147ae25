"""Jobs that repair existing lake rows. Each ends in a single write, so an interrupted run is safe to retry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requited.functions.times import timestamp_literal
from requited.operators.enrichment import (
    SEGMENT,
    blank_region_as_null,
    enrich_swipes,
    unambiguous_users,
)
from requited.operators.lake_queries import ingested_between, is_unenriched
from requited.operators.records import decode_swipes
from requited.sources.catalog import PARTITION
from requited.sources.lake import Lake, Partition, PartitionFolder
from requited.sources.scratch import scratch_scope


def _folders_containing(
    folders: list[PartitionFolder], df: DataFrame
) -> list[PartitionFolder]:
    """Return the folders whose partition values appear in ``df``."""
    partitions = {
        Partition(*values) for values in df.select(*PARTITION).distinct().collect()
    }
    return [folder for folder in folders if folder.partition in partitions]


@scratch_scope()
def reenrich(lake: Lake, users: DataFrame) -> None:
    """Fill in the current tier and region on swipes whose user was unknown at ingest time.

    Only null-region partitions with such swipes are rewritten. Repaired rows are appended to their new region.
    """
    known_users = blank_region_as_null(unambiguous_users(users)).dropna(
        how="all", subset=list(SEGMENT)
    )
    lake.set_up()
    null_region_folders = [
        folder for folder in lake.partitions() if folder.partition.region is None
    ]
    stale_folders = _folders_containing(
        null_region_folders,
        lake.read(null_region_folders)
        .filter(is_unenriched())
        .join(known_users, "user_id", "semi"),
    )
    if stale_folders:
        rows = lake.read(stale_folders)
        repaired_rows = (
            rows.filter(is_unenriched())
            .drop(*SEGMENT)
            .join(known_users, "user_id", "left")
        )
        lake.store(
            rows.filter(~is_unenriched()).unionByName(repaired_rows),
            replacing=stale_folders,
        )


def backfill(
    lake: Lake, records: DataFrame, users: DataFrame, start: datetime, end: datetime
) -> None:
    """Overwrite the lake rows in ``[start, end)`` with the swipe log records for the same range.

    Only partitions with rows in the range are rewritten. They are found by ``ingest_time`` because imported
    history may be partitioned under a different date; file statistics let that scan skip the other days' rows.
    """
    lake.set_up()
    stale_folders = _folders_containing(
        lake.partitions(), lake.read().filter(ingested_between(start, end))
    )
    records_in_range = records.filter(
        (F.col("log_time") >= timestamp_literal(start))
        & (F.col("log_time") < timestamp_literal(end))
    )
    retained_rows = lake.read(stale_folders).filter(~ingested_between(start, end))
    lake.store(
        retained_rows.unionByName(
            enrich_swipes(decode_swipes(records_in_range), users)
        ),
        replacing=stale_folders,
    )

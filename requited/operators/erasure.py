"""Erase closed accounts from the lake, the timeline and the notification history."""

from collections.abc import Callable, Container, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from requited.operators.timelines import item_owner_id
from requited.schemas import LONG, TEXT, TIME, columns
from requited.sources.catalog import PARTITION
from requited.sources.lake import Lake, PartitionFolder
from requited.sources.paths import SharedPath
from requited.sources.scratch import materialize, scratch_scope
from requited.sources.tables import AppendTable
from requited.sources.warehouse import Warehouse

LAKE = "swipe_lake"
TIMELINE = "match_timeline"
FEED = "match_feed"
RECEIPT = columns(
    table_name=TEXT,
    rows_before=LONG,
    rows_erased=LONG,
    rows_kept=LONG,
    folders_left=LONG,
    at=TIME,
)
# The lake is rewritten in batches of this many partitions, which limits the work lost on failure.
_PARTITIONS_PER_SWAP = 500
# A location is the unit of rewrite: a lake partition, or an entire non-lake table (with null partition columns).
_PLACE = pa.schema(
    {"table_name": pa.string(), "ingest_date": pa.date32(), "region": pa.string()}
)


class _ErasureCounts(NamedTuple):
    before: int
    erased: int

    @property
    def kept(self) -> int:
        return self.before - self.erased


def user_id_columns(table: str) -> tuple[Column, Column]:
    """Return the table's two user ID columns, aliased as ``first_id`` and ``second_id``."""
    first, second = {
        LAKE: (F.col("user_id"), F.col("target_id")),
        TIMELINE: (item_owner_id(), F.col("partner_id")),
        FEED: (F.col("user_a_id"), F.col("user_b_id")),
    }[table]
    return first.alias("first_id"), second.alias("second_id")


def stored_pairs(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``first_id`` and ``second_id`` for every current row in the three tables."""
    return _pairs_with_location(warehouse, warehouse.timeline.read()).drop(*PARTITION)


def erasure_audit_table(warehouse: Warehouse) -> AppendTable:
    """Return the audit table, which has one row per table per erasure run. It stores counts but no user IDs."""
    return AppendTable(
        warehouse.spark, warehouse.table_location("erasure_receipts"), RECEIPT
    )


@scratch_scope()
def erase_closed_accounts(warehouse: Warehouse, open_accounts: DataFrame) -> list[str]:
    """Delete every row in which either user is missing from the ``user_id`` column of ``open_accounts``.

    A null ID never triggers a deletion. Retained rows are written before they replace the old data, so an
    interrupted run is safe to retry. Stop any streams that write to these tables first.

    Superseded files are deleted only if this run wrote them. Folders with other superseded files are returned and
    counted in the audit record's ``folders_left``. Erased rows remain readable there until their owner removes them.
    """
    lake = warehouse.lake
    timeline = warehouse.timeline
    feed = warehouse.deliveries
    warehouse.set_up()
    # Read the change log: overwritten items are gone from the current timeline but still exist in the files.
    timeline_changes = timeline.changes.read()
    closed, affected_keys = _find_closed_accounts(
        _pairs_with_location(warehouse, timeline_changes), open_accounts
    )
    folders = lake.partitions()
    known_affected = {
        location
        for key, location in _places(warehouse, folders).items()
        if key in affected_keys
    }

    remaining_folders = _write_audit_record(
        warehouse,
        LAKE,
        _erase_from_lake(lake, folders, closed, known_affected),
        lake.retired_folders(),
    )
    if (TIMELINE, None, None) in known_affected or _count_erasures(
        _marked(timeline_changes, TIMELINE, closed)
    ).erased:
        timeline_counts = _erase_from_table(
            _marked(timeline.read(), TIMELINE, closed), timeline.replace
        )
    else:
        timeline_counts = _ErasureCounts(timeline.read().count(), 0)
    remaining_folders += _write_audit_record(
        warehouse, TIMELINE, timeline_counts, timeline.changes.retired_folders()
    )
    flagged_feed = _marked(feed.read(), FEED, closed)
    if (FEED, None, None) in known_affected or (
        feed_counts := _count_erasures(flagged_feed)
    ).erased:
        feed_counts = _erase_from_table(flagged_feed, feed.replace)
    return remaining_folders + _write_audit_record(
        warehouse, FEED, feed_counts, feed.retired_folders()
    )


def _pairs_with_location(warehouse: Warehouse, timeline: DataFrame) -> DataFrame:
    """Return both user IDs and the location (table and partition) of every row."""
    tables = {
        LAKE: warehouse.lake.read(),
        TIMELINE: timeline,
        FEED: warehouse.deliveries.read(),
    }
    pairs = [
        rows.select(
            F.lit(name).alias("table_name"),
            *user_id_columns(name),
            *(PARTITION if name == LAKE else ()),
        )
        for name, rows in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), pairs)


def _location_key() -> Column:
    """Hash a row's location to a numeric key, which unlike a string can be aggregated without a sort."""
    return F.xxhash64(*_PLACE.names).alias("place")


def _places(
    warehouse: Warehouse, folders: Sequence[PartitionFolder]
) -> dict[int, tuple]:
    """Return all locations, indexed by hash key."""
    locations = [
        (TIMELINE, None, None),
        (FEED, None, None),
        *[(LAKE, *folder.partition) for folder in folders],
    ]
    locations_df = warehouse.spark.createDataFrame(
        pa.table(list(zip(*locations)), schema=_PLACE)
    )
    return {
        key: tuple(location)
        for key, *location in locations_df.select(
            _location_key(), *_PLACE.names
        ).collect()
    }


def _find_closed_accounts(
    pairs: DataFrame, open_accounts: DataFrame
) -> tuple[DataFrame, set[int]]:
    """Return closed account IDs and the keys of some locations that contain them and so need no further check.

    Each account contributes one location, chosen by hash so that the accounts cover many different locations.
    """
    user_locations = pairs.select(
        _location_key(), F.explode(F.array("first_id", "second_id")).alias("user_id")
    )
    open_users = open_accounts.select("user_id", F.lit(True).alias("is_open"))
    closed = (
        user_locations.unionByName(open_users, allowMissingColumns=True)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.max("is_open").alias("is_open"),
            F.min_by("place", F.xxhash64("user_id", "place")).alias("place"),
        )
        .filter("is_open IS NULL")
    )
    observation = Observation()
    closed_ids = materialize(
        closed.observe(observation, F.collect_set("place").alias("places")).select(
            "user_id"
        ),
        "closed",
    )
    return closed_ids, set(observation.get["places"])


def _marked(rows: DataFrame, table: str, closed: DataFrame) -> DataFrame:
    """Add an ``is_erased`` flag that is true for rows referencing a closed account."""
    joined = rows.select("*", *user_id_columns(table))
    for side in ("first", "second"):
        joined = joined.join(
            closed.toDF(f"{side}_closed"),
            F.col(f"{side}_id") == F.col(f"{side}_closed"),
            "left",
        )
    return joined.select(
        *rows.columns,
        F.coalesce("first_closed", "second_closed").isNotNull().alias("is_erased"),
    )


def _erasure_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("before"), F.count_if("is_erased").alias("erased")


def _count_erasures(flagged_rows: DataFrame) -> _ErasureCounts:
    return _ErasureCounts(*flagged_rows.agg(*_erasure_aggregates()).first())


def _retained_rows(flagged_rows: DataFrame, observation: Observation) -> DataFrame:
    """Count and drop erased rows. Do not shuffle before writing: only the final stage counts a retried task once."""
    return flagged_rows.observe(observation, *_erasure_aggregates()).filter(
        "NOT is_erased"
    )


def _erase_from_table(
    flagged_rows: DataFrame, replace: Callable[[DataFrame], None]
) -> _ErasureCounts:
    observation = Observation()
    replace(_retained_rows(flagged_rows, observation))
    return _ErasureCounts(**observation.get)


def _erase_from_lake(
    lake: Lake,
    folders: Sequence[PartitionFolder],
    closed: DataFrame,
    known_affected: Container,
) -> _ErasureCounts:
    """Rewrite only partitions that reference a closed account. Those not in ``known_affected`` are scanned first."""
    folders_to_scan = {
        folder for folder in folders if (LAKE, *folder.partition) not in known_affected
    }
    totals = (
        _marked(lake.read(folders_to_scan), LAKE, closed)
        .groupBy(*PARTITION)
        .agg(*_erasure_aggregates())
    )
    partition_counts = {
        (day, region): _ErasureCounts(*count)
        for day, region, *count in totals.collect()
    }
    flagged_partitions = {
        partition for partition, count in partition_counts.items() if count.erased
    }
    affected_folders = [
        folder
        for folder in folders
        if folder not in folders_to_scan or folder.partition in flagged_partitions
    ]
    counts = [count for count in partition_counts.values() if not count.erased]
    for start in range(0, len(affected_folders), _PARTITIONS_PER_SWAP):
        counts.append(
            _erase_from_partitions(
                lake, affected_folders[start : start + _PARTITIONS_PER_SWAP], closed
            )
        )
    lake.discard_own_retired_files()
    return _ErasureCounts(
        sum(count.before for count in counts), sum(count.erased for count in counts)
    )


def _erase_from_partitions(
    lake: Lake, group: Sequence[PartitionFolder], closed: DataFrame
) -> _ErasureCounts:
    """Rewrite the given partitions, validating the retained row count before the swap."""
    observation = Observation()
    rows = _retained_rows(
        _marked(lake.read(group), LAKE, closed).hint("rebalance", *PARTITION),
        observation,
    )
    lake.write(
        rows,
        replacing=group,
        expected_rows=lambda: _ErasureCounts(**observation.get).kept,
    )
    return _ErasureCounts(**observation.get)


def _write_audit_record(
    warehouse: Warehouse, table: str, count: _ErasureCounts, retired_folders: list[str]
) -> list[str]:
    """Append a table's audit record and return its retired folders that still contain data."""
    remaining_folders = [
        folder
        for folder in retired_folders
        if SharedPath(warehouse.spark, folder).size()
    ]
    values = [
        *map(F.lit, (table, *count, count.kept, len(remaining_folders))),
        F.current_timestamp(),
    ]
    audit_columns = [
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, RECEIPT)
    ]
    erasure_audit_table(warehouse).append(
        warehouse.spark.range(1, numPartitions=1).select(*audit_columns)
    )
    return remaining_folders

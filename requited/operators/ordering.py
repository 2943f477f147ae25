"""Ranking and running aggregates that avoid shuffling an entire table or group to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited.operators.joins import null_safe_join
from requited.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]

# Null-safe functions for merging two partial results of each supported aggregate.
_COMBINE = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


def top_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their row number in ``rank_col``.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def sort_with_sequence_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize ``df``.

    Adds the partition id as ``_range`` and an increasing ``_serial`` that is consecutive within each partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    return materialize(numbered, "sorted")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a ``row_number`` that scales to any group size, using range partitioning and per-partition offsets."""
    numbered = sort_with_sequence_id(df, [*within, *order_by])
    range_stats = numbered.groupBy(*within, "_range").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    running_count = F.sum("rows").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = range_stats.select(
        *within, "_range", (running_count - F.col("last")).alias("_shift")
    )
    with_offsets = null_safe_join(numbered, offsets, [*within, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    block: Column,
    aggregates: Mapping[str, tuple[Aggregate, str]],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum, max or min of a column over all preceding rows in the group (null for the first row).

    ``block`` splits the ordered rows into ranges that fit in one task, such as hours, and must be non-decreasing in
    sort order. The row-level window is partitioned by block; the group-level window sees only one row per block.
    """

    def preceding(keys: Sequence[str], sort_cols: Sequence[str]):
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [*within, "_block"]
    with_block = df.withColumn("_block", block)
    partials = with_block.groupBy(*block_key).agg(
        *[fn(column).alias(name) for name, (fn, column) in aggregates.items()]
    )
    prefix_aggs = partials.select(
        *block_key,
        *[
            fn(name).over(preceding(within, ["_block"])).alias(f"_carried_{name}")
            for name, (fn, _) in aggregates.items()
        ],
    )
    result_cols = [
        _COMBINE[fn](
            F.col(f"_carried_{name}"), fn(column).over(preceding(block_key, order_by))
        ).alias(name)
        for name, (fn, column) in aggregates.items()
    ]
    return null_safe_join(with_block, prefix_aggs, block_key).select(
        *df.columns, *result_cols
    )

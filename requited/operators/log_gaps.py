"""Detect missing offsets in a log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requited.functions.times import floor_div


def offset_gaps(records: DataFrame, block_size: int = 50_000) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records of a log partition.

    A log has few partitions, so for parallelism adjacent records are compared within blocks of offsets and then
    across block boundaries.
    """
    record = F.struct("log_offset", "log_time")
    records_with_block = records.select(
        "log_partition", "log_offset", "log_time"
    ).withColumn("block", floor_div(F.col("log_offset"), block_size))
    block_window = Window.partitionBy("log_partition", "block").orderBy("log_offset")
    within_block_pairs = records_with_block.select(
        "log_partition",
        F.lag(record).over(block_window).alias("before"),
        record.alias("after"),
    )

    def get_boundary_record(offset_agg, time_agg) -> Column:
        log_time = time_agg("log_time", "log_offset")
        return F.struct(
            offset_agg("log_offset").alias("log_offset"), log_time.alias("log_time")
        )

    block_bounds = records_with_block.groupBy("log_partition", "block").agg(
        get_boundary_record(F.min, F.min_by).alias("after"),
        get_boundary_record(F.max, F.max_by).alias("last"),
    )
    partition_window = Window.partitionBy("log_partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        "log_partition", F.lag("last").over(partition_window).alias("before"), "after"
    )

    prev_offset = F.col("before.log_offset")
    next_offset = F.col("after.log_offset")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(prev_offset + 1 < next_offset)
        .select(
            "log_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - 1 - prev_offset).alias("missing"),
            F.col("before.log_time").alias("time_before"),
            F.col("after.log_time").alias("time_after"),
        )
    )

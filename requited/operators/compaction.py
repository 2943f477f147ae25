"""Z-order compaction and file layout metrics for the lake."""

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.functions.z_order import NUM_RANKS, interleave_bits, compute_rank_scales
from requited.sources.catalog import PARTITION
from requited.sources.lake import Lake, PartitionFolder

TARGET_FILE_BYTES = 512 * 2**20
# Days are rewritten and committed in groups of about this size, which bounds the work lost on failure.
GROUP_BYTES = 2**40
CLUSTER_BY = ("user_id", "target_id")

log = logging.getLogger(__name__)


class CompactionReport(NamedTuple):
    """File and row counts of the rewritten partitions."""

    partitions_rewritten: int = 0
    files_before: int = 0
    files_after: int = 0
    rows_before: int = 0
    rows_after: int = 0


class _PartitionStats(NamedTuple):
    folder: PartitionFolder
    size: int
    rows: int


def compact(
    lake: Lake,
    target_file_bytes: int = TARGET_FILE_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> CompactionReport:
    """Rewrite each partition that changed since its last compaction, Z-ordered by swiper and target.

    A partition within the target size becomes one file. Larger ones are range-partitioned by Z-value and written
    in parallel, so a lookup by either id can skip most files. Each group of days is committed only if the old and
    new row counts match, and an interrupted run resumes with the remaining groups.
    """
    lake.set_up()
    label = _compaction_label(target_file_bytes)
    report = CompactionReport()
    pending = {
        folder.partition: folder
        for folder in find_partitions_to_compact(lake, target_file_bytes)
    }
    totals = (
        _file_stats(lake.read(pending.values()))
        .groupBy(*PARTITION)
        .agg(F.sum("bytes"), F.sum("rows"))
        .collect()
    )
    partition_stats = sorted(
        _PartitionStats(pending[day, region], size, num_rows)
        for day, region, size, num_rows in totals
    )
    for group in _group_days_by_size(partition_stats, group_bytes):
        old_folders, num_rows = [part.folder for part in group], sum(
            part.rows for part in group
        )
        lake.write(
            _cluster_by_zorder(lake, group, target_file_bytes),
            replacing=old_folders,
            label=label,
            expected_rows=num_rows,
        )
        rewritten = {folder.partition for folder in old_folders}
        new_folders = [
            folder
            for folder in lake.partitions({folder.day for folder in old_folders})
            if folder.partition in rewritten
        ]
        file_counts = [
            sum(len(folder.files) for folder in folders)
            for folders in (old_folders, new_folders)
        ]
        report = CompactionReport(
            *map(sum, zip(report, (len(old_folders), *file_counts, num_rows, num_rows)))
        )
        log.info("compacted %s up to %s: %s", lake.table, old_folders[-1].day, report)
    return report


def find_partitions_to_compact(
    lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[PartitionFolder]:
    """Return the partitions that changed since they were last compacted to this file size."""
    return [
        folder
        for folder in lake.partitions()
        if folder.label != _compaction_label(target_file_bytes)
    ]


def _compaction_label(target_file_bytes: int) -> str:
    return f"z{target_file_bytes}"


def _group_days_by_size(
    partition_stats: Sequence[_PartitionStats], group_bytes: int
) -> Iterator[list[_PartitionStats]]:
    group: list[_PartitionStats] = []
    for _, day_partitions in groupby(partition_stats, lambda part: part.folder.day):
        group += day_partitions
        if sum(part.size for part in group) >= group_bytes:
            yield group
            group = []
    if group:
        yield group


def _cluster_by_zorder(
    lake: Lake, group: Sequence[_PartitionStats], target_file_bytes: int
) -> DataFrame:
    def read_partitions(parts: Sequence[_PartitionStats]) -> DataFrame:
        return lake.read([part.folder for part in parts])

    def estimate_file_count(parts: Sequence[_PartitionStats]) -> int:
        return max(1, math.ceil(sum(part.size for part in parts) / target_file_bytes))

    small_parts = [part for part in group if part.size <= target_file_bytes]
    large_parts = [part for part in group if part.size > target_file_bytes]
    scales = compute_rank_scales(
        read_partitions(group), CLUSTER_BY, sum(part.rows for part in group)
    )
    z_value = interleave_bits(
        *[scale.rank(F.col(name)) for name, scale in zip(CLUSTER_BY, scales)]
    )
    num_tasks = max(
        lake.spark.sparkContext.defaultParallelism, estimate_file_count(small_parts)
    )
    small_df = (
        read_partitions(small_parts)
        .repartition(num_tasks, *PARTITION)
        .withColumn("z", z_value)
    )
    # The row number is a tiebreaker, so a hot pair's rows can be split across ranges despite sharing a Z-value.
    numbered_df = read_partitions(large_parts).withColumns(
        {"z": z_value, "row_number": F.monotonically_increasing_id()}
    )
    large_df = numbered_df.repartitionByRange(
        estimate_file_count(large_parts), *PARTITION, "z", "row_number"
    )
    return small_df.unionByName(large_df.drop("row_number")).sortWithinPartitions(
        *PARTITION, "z"
    )


def _file_stats(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per source file of ``df``, with its partition, ``bytes``, ``rows`` and any extra aggregates."""
    metadata = F.col("_metadata")
    with_file_info = df.withColumns(
        {"file": F.xxhash64(metadata["file_path"]), "bytes": metadata["file_size"]}
    )
    return with_file_info.groupBy("file", "bytes", *PARTITION).agg(
        F.count("*").alias("rows"), *aggregates
    )


def layout_report(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Report each partition's file count, file sizes, id range overlap and whether it needs compaction.

    Overlap is the mean number of files whose min/max range contains an id drawn from the lake's id distribution.
    It equals the file count when every file spans all ids, and is at most 1 when the ranges are disjoint.
    """
    df = lake.read()
    file_stats = _file_stats(
        df,
        *[F.min(name).alias(f"min_{name}") for name in CLUSTER_BY],
        *[F.max(name).alias(f"max_{name}") for name in CLUSTER_BY],
    )
    scales = dict(zip(CLUSTER_BY, compute_rank_scales(df, CLUSTER_BY, df.count())))

    def files_per_lookup(name: str) -> Column:
        rank_span = (
            scales[name].rank(F.col(f"max_{name}"))
            - scales[name].rank(F.col(f"min_{name}"))
            + 1
        )
        return F.sum(rank_span) / NUM_RANKS

    return file_stats.groupBy(*PARTITION).agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("total_bytes"),
        F.min("bytes").alias("smallest_file_bytes"),
        F.max("bytes").alias("largest_file_bytes"),
        files_per_lookup("user_id").alias("files_per_user_lookup"),
        files_per_lookup("target_id").alias("files_per_target_lookup"),
        (F.count("*") > F.ceil(2 * F.sum("bytes") / target_file_bytes)).alias(
            "needs_compaction"
        ),
    )

"""Heavy-hitter detection for swipers and targets, using bounded state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requited.operators.ordering import top_per_group
from requited.schemas import LONG, TEXT, columns
from requited.sources.tables import Batch, SnapshotTable
from requited.streaming.runtime import StreamRun, start_foreach_batch

_COUNTER = columns(key_role=TEXT, key_id=TEXT, swipes=LONG)


class HotKeys:
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) with ``num_counters`` entries per role.

    Each batch's counts are added to the summary, then the count ranked ``num_counters`` + 1 is subtracted from all.
    After N rows an estimate never overcounts, and undercounts by at most N / (``num_counters`` + 1).
    """

    def __init__(self, spark: SparkSession, location: str, num_counters: int = 999):
        self.summary = SnapshotTable(spark, location, _COUNTER, keep=1)
        self._counters = num_counters

    def start(self, swipes: DataFrame, run: StreamRun) -> StreamingQuery:
        return start_foreach_batch(swipes, self.add, run)

    def add(self, swipes: DataFrame, batch: Batch) -> None:
        """Merge a batch of swipes into the summary, skipping it if it was already committed."""
        roles = swipes.select(
            F.col("user_id").alias("swiper"), F.col("target_id").alias("target")
        )
        keys = (
            roles.unpivot([], None, "key_role", "key_id")
            .dropna()
            .withColumn("swipes", F.lit(1))
        )
        with_summary = keys.unionByName(self.summary.read())
        counts = with_summary.groupBy("key_role", "key_id").agg(
            F.sum("swipes").alias("swipes")
        )
        top_keys = top_per_group(
            counts,
            ["key_role"],
            [F.desc("swipes"), "key_id"],
            self._counters + 1,
            "place",
        )
        overflow_count = F.when(
            F.col("place") > self._counters, F.col("swipes")
        ).otherwise(0)
        decrement = F.max(overflow_count).over(Window.partitionBy("key_role"))
        decremented = top_keys.withColumn("swipes", F.col("swipes") - decrement)
        self.summary.overwrite(
            decremented.filter(F.col("swipes") > 0),
            batch,
            {"rows": self._rows() + swipes.count()},
        )

    def read(self, share: float = 0.01) -> DataFrame:
        """Return every key with at least ``share`` of the rows. May include false positives within the error bound."""
        total_rows = self._rows()
        return (
            self.summary.read()
            .filter(F.col("swipes") >= total_rows * (share - 1 / (self._counters + 1)))
            .select(
                "key_role",
                "key_id",
                F.lit(total_rows).cast("bigint").alias("total_rows"),
                F.col("swipes").alias("estimated_swipes"),
            )
        )

    def _rows(self) -> int:
        return self.summary.progress().get("rows", 0)

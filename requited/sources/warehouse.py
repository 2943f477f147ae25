"""Storage layout for a deployment's tables, logs and checkpoints."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from requited import schemas
from requited.sources.catalog import quote_literal
from requited.sources.lake import Lake
from requited.sources.logs import MATCH_TOPIC, SWIPE_TOPIC, FileLog, Log
from requited.sources.paths import SharedPath
from requited.sources.scratch import new_folder
from requited.sources.tables import AppendTable, IncrementalTable
from requited.sources.timeline import Timeline


class Warehouse:
    """A root directory holding a catalog namespace's tables, streaming checkpoints and, by default, both logs."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = "raw",
        swipe_log: Log | None = None,
        match_log: Log | None = None,
    ):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.namespace = namespace
        self.checkpoints = self.root / "checkpoints" / namespace
        self.swipe_log = swipe_log or FileLog(
            spark, (self.root / "logs" / SWIPE_TOPIC).uri, SWIPE_TOPIC
        )
        self.match_log = match_log or FileLog(
            spark, (self.root / "logs" / MATCH_TOPIC).uri, MATCH_TOPIC
        )
        self.lake = Lake(spark, namespace, self.table_location("lake"))
        self.timeline = Timeline(spark, namespace, self.table_location("timeline"))
        self.notifications = AppendTable(
            spark, self.table_location("notifications"), schemas.NOTIFICATION, "json"
        )
        self.deliveries = IncrementalTable(
            spark, self.table_location("deliveries"), schemas.MATCH_DELIVERY
        )

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        swipe_log: Log | None = None,
        match_log: Log | None = None,
    ) -> "Warehouse":
        """Create an empty warehouse with a unique namespace in the cluster's shared directory."""
        return cls(
            spark,
            new_folder(spark, "warehouse"),
            f"raw_{uuid4().hex}",
            swipe_log,
            match_log,
        )

    def table_location(self, name: str) -> str:
        return (self.root / self.namespace / name).uri

    def checkpoint(self, job_name: str) -> str:
        return (self.checkpoints / job_name).uri

    def quarantine(self, job_name: str) -> AppendTable:
        """Return the quarantine table for a job's rejected records."""
        return AppendTable(
            self.spark,
            self.table_location(f"quarantine/{job_name}"),
            schemas.REJECTED_RECORD,
        )

    def set_up(self, reset_lake: bool = False) -> None:
        """Create the namespace, the lake and the timeline if they do not exist.

        ``reset_lake`` first drops the lake and its checkpoint, so ingestion restarts from the beginning. Their files
        remain until a retention policy removes them, so an accidental reset is recoverable.
        """
        if reset_lake:
            self.lake.reset()
        self.lake.set_up()
        self.timeline.set_up()

    def describe(self) -> DataFrame:
        """Return the current row count and sorted column names of the lake and the timeline in the catalog."""

        def summary_row_sql(name: str, table: str) -> str:
            df = self.spark.table(table)
            return f"('{name}', {df.count()}L, {quote_literal(','.join(sorted(df.columns)))})"

        summary = self.spark.sql(
            f"VALUES {summary_row_sql('lake', self.lake.table)}, {summary_row_sql('timeline', self.timeline.view)}"
        )
        return summary.toDF("table_name", "row_count", "column_names")

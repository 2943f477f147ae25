"""The match timeline: one item per user and match time, keyed by (``pk``, ``sk``) with last-write-wins semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited import schemas
from requited.sources.catalog import create_namespace, create_table
from requited.sources.tables import Batch, UpsertTable

KEY = ("pk", "sk")
_PUT = schemas.columns(schemas.TIMELINE_ITEM, written=schemas.LOG_POSITION)
_LATEST_PUT = "max(struct(written, partner_id, match_id))"


def write_position(**field_values: Column) -> Column:
    """Build the ``written`` log position column for a put. Omitted fields are null and sort before any value."""
    fields = [
        field_values.get(name, F.lit(None)) for name in schemas.LOG_POSITION.names
    ]
    return F.struct(*fields).cast(schemas.LOG_POSITION).alias("written")


def _latest_write() -> list[Column]:
    return [
        F.expr(f"{_LATEST_PUT}.{name} AS {name}")
        for name in ("written", "partner_id", "match_id")
    ]


class Timeline(UpsertTable):
    """An upsert table that orders puts by log position, so results do not depend on batching, retries or replays.

    The catalog exposes the puts as the ``timeline_puts`` table and the current items as the ``timeline`` view.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        super().__init__(spark, location, _PUT, KEY, _latest_write)
        self._spark = spark
        self._namespace = namespace
        self._is_set_up = False
        self.table = f"{namespace}.timeline_puts"
        self.view = f"{namespace}.timeline"

    def set_up(self) -> None:
        """Create the namespace, table and view if they do not exist."""
        if self._is_set_up:
            return
        location = self.changes.root.qualified
        create_namespace(self._spark, self._namespace, location.rpartition("/")[0])
        create_table(
            self._spark,
            self.table,
            schemas.columns(_PUT, version=schemas.LONG),
            ("version",),
            location,
        )
        self._spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.view} AS
            SELECT pk, sk, {_LATEST_PUT}.partner_id AS partner_id, {_LATEST_PUT}.match_id AS match_id
            FROM {self.table} GROUP BY pk, sk
            """)
        self._update_partitions()
        self._is_set_up = True

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        self.set_up()
        super().upsert(rows, batch)
        self._update_partitions()

    def replace(self, puts: DataFrame) -> None:
        """Overwrite the table with ``puts``."""
        self.set_up()
        self.changes.replace(puts)
        self._update_partitions()

    def restore(self, items: DataFrame) -> None:
        """Restore items from a backup, at most once. Any put takes precedence over a restored item."""
        self.upsert(
            items.select(*schemas.TIMELINE_ITEM.names, write_position()),
            Batch("restore", 0),
        )

    def items(self) -> DataFrame:
        """Return a snapshot of the latest item for each key. Unlike the view, it does not reflect later writes."""
        return self.read().select(*schemas.TIMELINE_ITEM.names)

    def _update_partitions(self) -> None:
        """Sync the catalog partitions. Duplicate puts are harmless, so reads stay correct between ADD and DROP."""
        if latest_version := self.changes.latest():
            live = {
                f"PARTITION (version={version})"
                for version in self.changes.parts(latest_version)
            }
            registered = {
                f"PARTITION ({name})"
                for (name,) in self._spark.sql(
                    f"SHOW PARTITIONS {self.table}"
                ).collect()
            }
            self._spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(live)}"
            )
            if registered - live:
                self._spark.sql(
                    f"ALTER TABLE {self.table} DROP IF EXISTS {', '.join(registered - live)}"
                )

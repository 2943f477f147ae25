"""User tier and region history as a Type 2 slowly changing dimension (SCD)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited.functions.times import HOUR, timestamp_literal, period_index
from requited.operators.enrichment import SEGMENT, blank_region_as_null
from requited.operators.ordering import with_row_number, with_preceding_aggregates
from requited.schemas import INT, TEXT, TIME, columns
from requited.sources.scratch import materialize, scratch_scope
from requited.sources.tables import Batch, UpsertTable

PERIOD = columns(
    user_id=TEXT,
    version=INT,
    subscription_tier=TEXT,
    region=TEXT,
    valid_from=TIME,
    valid_to=TIME,
)
_KEY = ("user_id", "version")
_FIRST_LOAD = Batch("lake", 0)


class UserHistory(UpsertTable):
    """SCD Type 2 table with one row per user and validity period.

    ``version`` starts at 1, and the current period has a null ``valid_to``. Input rows with no user id, or with
    neither tier nor region, are ignored, as are conflicting rows for the same user and timestamp. An empty region
    is treated as null.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, PERIOD, _KEY, _prefer_closed_period)

    @scratch_scope()
    def load(self, lake: DataFrame) -> None:
        """Run the one-time initial load from the tier and region recorded on each swipe in the lake."""
        if not self.changes.has(_FIRST_LOAD):
            if self.changes.latest():
                raise ValueError(
                    "the lake must be loaded before any dimension is merged"
                )
            self.upsert(
                _periods(_observations(lake, F.col("ingest_time"))), _FIRST_LOAD
            )

    @scratch_scope()
    def merge(self, users: DataFrame, as_of: datetime) -> None:
        """Merge a dimension snapshot at ``as_of``, closing outdated periods and opening new ones in a single write.

        Only changes are written, so the merge is idempotent. Users missing from the snapshot are left unchanged,
        as are users whose current period starts at or after ``as_of``.
        """
        current = (
            self.read()
            .filter(F.col("valid_to").isNull())
            .select("user_id", F.struct(*PERIOD.names).alias("old"))
        )
        joined = _observations(users, timestamp_literal(as_of)).join(
            current, "user_id", "left"
        )
        segment_changed = F.col("segment") != F.struct(
            *[f"old.{name}" for name in SEGMENT]
        )
        is_change = F.col("old").isNull() | segment_changed & (
            F.col("old.valid_from") < F.col("valid_from")
        )
        changed = materialize(joined.filter(is_change), "changed-users")
        closed = (
            changed.filter(F.col("old").isNotNull())
            .select("old.*")
            .withColumn("valid_to", timestamp_literal(as_of))
        )
        next_version = F.coalesce(F.col("old.version") + 1, F.lit(1)).alias("version")
        opened = changed.select("user_id", next_version, "segment.*", "valid_from")
        if not changed.isEmpty():
            self.upsert(closed.unionByName(opened, allowMissingColumns=True))


def _prefer_closed_period() -> list[Column]:
    """Return aggregates that keep the closed row. Writes of a period differ only in the later setting ``valid_to``."""
    return [F.max(name).alias(name) for name in PERIOD.names if name not in _KEY]


def _observations(df: DataFrame, time: Column) -> DataFrame:
    """Return the ``segment`` per user and timestamp (``valid_from``), dropping those with conflicting values."""
    valid_rows = (
        blank_region_as_null(df)
        .dropna(subset="user_id")
        .dropna(how="all", subset=list(SEGMENT))
    )
    segment = F.struct(*SEGMENT)
    grouped = valid_rows.groupBy("user_id", time.alias("valid_from"))
    min_max = grouped.agg(
        F.min(segment).alias("segment"), F.max(segment).alias("rival")
    )
    return min_max.filter(F.col("segment") == F.col("rival")).drop("rival")


def _periods(observations: DataFrame) -> DataFrame:
    """Build a validity period for each segment change, without shuffling all of a user's rows to one task."""
    events = materialize(observations, "observations").withColumn(
        "seen", F.struct("valid_from", "segment")
    )
    hour = period_index("valid_from", HOUR)
    lagged = with_preceding_aggregates(
        events, ["valid_from"], hour, {"previous": (F.max, "seen")}, within=["user_id"]
    )
    starts = lagged.filter(~F.col("segment").eqNullSafe(F.col("previous.segment")))
    starts = materialize(
        starts.select("user_id", "segment.*", "valid_from"), "period-starts"
    )
    versioned = with_row_number(starts, ["valid_from"], "version", within=["user_id"])
    ends = versioned.selectExpr(
        "user_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versioned.join(ends, list(_KEY), "left").withColumn(
        "version", F.col("version").cast(INT)
    )

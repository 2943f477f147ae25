"""Lake queries and data quality checks."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce
from operator import and_, or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requited import schemas
from requited.functions.times import (
    MICROSECOND,
    to_utc,
    timestamp_literal,
    is_plausible_ms,
)
from requited.sources.inputs import is_path, read_source
from requited.sources.paths import SharedPath


class UnreadableTableError(OSError):
    """Raised when a lake table is missing or unreadable, as opposed to empty."""


def read_lake(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table of any format or a Parquet export, raising if it is missing or unreadable."""
    if not (
        SharedPath(spark, source).exists()
        if is_path(source)
        else spark.catalog.tableExists(source)
    ):
        raise UnreadableTableError(f"no table at {source}")
    try:
        return read_source(spark, source).select(*schemas.LAKE.names)
    except (AnalysisException, Py4JJavaError) as error:
        raise UnreadableTableError(
            f"{source} cannot be read as a lake table"
        ) from error


def ingested_between(start: datetime, end: datetime) -> Column:
    """Return whether ``ingest_time`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (F.col("ingest_time") >= timestamp_literal(start)) & (
        F.col("ingest_time") < timestamp_literal(end)
    )


def filter_swipes(
    lake: DataFrame,
    start: datetime,
    end: datetime,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Return swipes ingested in ``[start, end)`` in the given regions, using partition pruning."""
    first_day, last_day = (
        F.lit(str(to_utc(time).date())).cast("date")
        for time in (start, end - MICROSECOND)
    )
    in_regions = F.lit(True) if regions is None else F.col("region").isin(list(regions))
    return lake.filter(
        F.col("ingest_date").between(first_day, last_day)
        & in_regions
        & ingested_between(start, end)
    )


def _matches_ids(user_id: str | None = None, target_id: str | None = None) -> Column:
    id_filters = {"user_id": user_id, "target_id": target_id}
    return reduce(
        and_,
        [
            F.col(name) == value
            for name, value in id_filters.items()
            if value is not None
        ],
        F.lit(True),
    )


def lookup_swipes(
    swipes: DataFrame, user_id: str | None = None, target_id: str | None = None
) -> DataFrame:
    """Filter swipes by user, target or both. Predicate pushdown enables data skipping on clustered files."""
    return swipes.filter(_matches_ids(user_id, target_id))


def run_lookups(
    swipes: DataFrame, lookups: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Run several named :func:`lookup_swipes` queries in one scan. A row appears once per ``lookup`` it matches."""
    conditions = {name: _matches_ids(**ids) for name, ids in lookups.items()}
    matched_lookups = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    return swipes.filter(reduce(or_, conditions.values())).select(
        F.explode(matched_lookups).alias("lookup"), "*"
    )


def verify_lake(lake: DataFrame, preview_rows: int = 5) -> DataFrame:
    """Preview a few arbitrary rows with the total row count. An empty table yields one row with status ``empty``."""
    total_rows = lake.count()
    if total_rows:
        preview = lake.limit(preview_rows)
        row_number = F.row_number().over(Window.orderBy("ingest_time"))
    else:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in lake.schema
        ]
        preview = lake.sparkSession.range(1).select(*null_columns)
        row_number = F.lit(0)
    return preview.select(
        row_number.alias("preview_no"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
        F.lit("ok" if total_rows else "empty").alias("status"),
        *lake.columns,
    )


def is_unenriched() -> Column:
    """Return whether a row has a ``user_id`` but neither tier nor region."""
    return (
        F.col("user_id").isNotNull()
        & F.col("subscription_tier").isNull()
        & F.col("region").isNull()
    )


def quality_report(lake: DataFrame) -> DataFrame:
    """Count the bad rows admitted by unvalidated ingestion, per ingest date. A row can fail several checks."""
    swipe_counts = lake.groupBy("ingest_date", *schemas.SWIPE.names).agg(
        F.count("*").alias("copies"), F.count_if(is_unenriched()).alias("unenriched")
    )
    is_undecodable = reduce(
        and_, [F.col(name).isNull() for name in schemas.SWIPE.names]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return swipe_counts.groupBy("ingest_date").agg(
        F.sum("copies").alias("total_rows"),
        count_rows_where(is_undecodable).alias("undecodable"),
        count_rows_where((F.col("user_id") == "") | (F.col("target_id") == "")).alias(
            "empty_ids"
        ),
        count_rows_where(F.col("user_id") == F.col("target_id")).alias("self_swipes"),
        F.sum("unenriched").alias("unenriched"),
        count_rows_where(~is_plausible_ms(F.col("event_timestamp"))).alias(
            "bad_client_times"
        ),
        (count_rows_where(~is_undecodable) - F.count_if(~is_undecodable)).alias(
            "repeats"
        ),
    )

"""Readers for the service's input tables, stored as Parquet datasets or catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from requited import schemas


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<input_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def is_path(source: str) -> bool:
    """Return whether ``source`` is a Parquet path rather than a catalog table name."""
    return "/" in source or source.endswith(".parquet")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if is_path(source) else spark.read.table(source)


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the current user dimension from a Parquet path or catalog table."""
    if not is_path(source):
        spark.catalog.refreshTable(source)
    return read_source(spark, source).select(*schemas.USER.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )

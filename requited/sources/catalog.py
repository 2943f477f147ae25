"""Spark catalog definitions for the swipe table and its trends view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from requited import schemas
from requited.functions.times import DAY, to_micros
from requited.operators.trends import TRENDS_VIEW

PARTITION = ("ingest_date", "region")
LAKE_TABLE = "swipes"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.translate(
            {ord(character): f"\\u{ord(character):04x}" for character in "\\'$"}
        )
        + "'"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: tuple[str, ...],
    location: str | None,
    table_format: str = "parquet",
) -> bool:
    """Create a table if it does not exist and return whether it was created.

    Raises ``ValueError`` if an existing table has a different schema or location.
    With a ``location`` the table is external, so dropping it or its partitions does not delete data files.
    """
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if spark.catalog.tableExists(name):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if (
            dict(spark.table(name).dtypes) != expected_dtypes
            or properties.get("folder") != location
        ):
            raise ValueError(
                f"{name} is a different table; reset it or choose another namespace"
            )
        return False
    location_clause = (
        f"LOCATION {quote_literal(location)} TBLPROPERTIES (folder = {quote_literal(location)})"
        if location
        else ""
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()})
        USING {table_format} PARTITIONED BY ({", ".join(partition_by)}) {location_clause}
        """)
    return True


def create_namespace(spark: SparkSession, name: str, location: str | None) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} {f'LOCATION {quote_literal(location)}' if location else ''}"
    )


class CatalogLake:
    """A catalog namespace, such as ``catalog.raw``, containing a swipe table and its trends view.

    Intended for table formats such as Iceberg or Delta, which provide their own streaming sink and compaction.
    :class:`requited.sources.lake.Lake` adds both for plain Parquet or ORC.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        location: str | None = None,
        name: str = LAKE_TABLE,
    ):
        self.spark = spark
        self.namespace = namespace
        self.table_format = table_format
        self._location = location
        self.table = f"{namespace}.{name}"
        self.trends_view = (
            f"{namespace}.{TRENDS_VIEW}"
            if name == LAKE_TABLE
            else f"{self.table}_{TRENDS_VIEW}"
        )

    def set_up(self) -> None:
        """Create the namespace, table and trends view if they do not exist."""
        create_namespace(self.spark, self.namespace, self._location)
        create_table(
            self.spark, self.table, schemas.LAKE, PARTITION, None, self.table_format
        )
        self.create_trends_view()

    def trends(self) -> DataFrame:
        """Refresh the table and return the trends view over all committed data."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.trends_view)

    def create_trends_view(self) -> None:
        """Create the trends view if it does not exist. It resolves the table by name, so it survives a table reset."""
        day_start = f"unix_micros(ingest_time) - pmod(unix_micros(ingest_time), {to_micros(DAY)})"
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.trends_view} AS
            SELECT timestamp_micros({day_start}) AS swipe_date, region, subscription_tier,
                   count(*) AS total_swipes, count_if(is_like) AS total_likes
            FROM {self.table} GROUP BY ALL
            """)

"""The swipe lake: enriched swipe history in a Spark catalog table, partitioned by ingest date and region.

Spark cannot write to such a table atomically, so rows are written to a staging directory and committed only once
they are complete. If a commit is interrupted, the next job finishes it. A rewritten partition gets a new directory
and its catalog location is updated, so existing files are never modified or deleted:

    <location>/life=<number of resets>/ingest_date=<day>/version=<n>/region=<region>/
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requited import schemas
from requited.operators.enrichment import blank_region_as_null
from requited.session import (
    FOOTER_COUNT_SETTINGS,
    LAKE_WRITE_SETTINGS,
    temporary_settings,
)
from requited.sources.catalog import (
    LAKE_TABLE,
    PARTITION,
    CatalogLake,
    create_namespace,
    create_table,
    quote_literal,
)
from requited.sources.paths import OwnPath, SharedPath
from requited.sources.tables import Batch, WriteConflictError, folder_name

FILE_FORMATS = ("parquet", "orc")

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_PLAN_FILE = "_plan.json"
_APPENDED_PREFIX = "appended-"


class RowCountError(RuntimeError):
    """Raised when the stored or staged row count does not match the expected count."""


class Partition(NamedTuple):
    ingest_date: date
    region: str | None


class PartitionFolder(NamedTuple):
    """A partition directory, given as its three path components, and its data files."""

    day: str
    version: str
    region: str
    files: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The path under which Spark writes this partition."""
        return f"{self.day}/{self.region}"

    @property
    def path(self) -> str:
        return "/".join(self[:3])

    @property
    def partition(self) -> Partition:
        day, region = (
            unquote(folder.partition("=")[2]) for folder in (self.day, self.region)
        )
        return Partition(
            date.fromisoformat(day), None if region == _NULL_FOLDER else region
        )

    @property
    def label(self) -> str:
        """The version label set by the writer, or an empty string if files have been appended since."""
        return (
            ""
            if any(name.startswith(_APPENDED_PREFIX) for name in self.files)
            else self.version.partition("-")[2]
        )


class Lake(CatalogLake):
    """A single-writer table of ``schemas.LAKE`` rows with no primary key. Empty regions are stored as null."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        table_format: str = "parquet",
        name: str = LAKE_TABLE,
    ):
        if table_format not in FILE_FORMATS:
            raise ValueError(
                f"maintain a table in {table_format} with the commands of that format"
            )
        super().__init__(spark, namespace, table_format, name=name)
        self.root = SharedPath(spark, location)
        self._folder: SharedPath | None = None
        # Files this run wrote when creating a partition directory, keyed by directory URI.
        self._own_files: dict[str, list[OwnPath]] = defaultdict(list)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        table: str,
        location: str,
        table_format: str = "parquet",
    ) -> "Lake":
        """Return a lake for the given table name and location, regardless of any existing catalog entry."""
        namespace, _, name = table.rpartition(".")
        return cls(
            spark,
            namespace or spark.catalog.currentDatabase(),
            location,
            table_format,
            name,
        )

    @classmethod
    def named(cls, spark: SparkSession, table: str) -> "Lake":
        """Look up an existing lake in the catalog by table name."""
        folder = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            "folder", ""
        )
        if "/life=" not in folder:
            raise ValueError(
                f"{table} is not a warehouse's lake; maintain it with the commands of its table format"
            )
        details = {
            name: value
            for name, value, _ in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        return cls.at(spark, table, folder.rpartition("/")[0], details["Provider"])

    @property
    def folder(self) -> SharedPath:
        """The table's location."""
        self._register()
        return self._folder

    @property
    def checkpoint(self) -> str:
        """The ingestion checkpoint location. It is inside the table directory so that a reset drops both."""
        return (self.folder / "_checkpoint").uri

    def exists(self) -> bool:
        return bool(self._lives())

    def set_up(self) -> None:
        """Create the namespace, table and view if they do not exist, and finish any interrupted commit."""
        for staging_path in self.folder.find("_staged/*"):
            self._move_in(self.folder / staging_path)
        self.spark.catalog.refreshTable(self.table)

    def reset(self) -> None:
        """Drop the table, whatever its schema, and recreate it in an empty directory. Old files are not deleted."""
        if self.spark.catalog.tableExists(self.table):
            if self.spark.catalog.getTable(self.table).tableType != "EXTERNAL":
                raise ValueError(
                    f"dropping the managed table {self.table} would delete its files; drop it yourself"
                )
            self.spark.sql(f"DROP TABLE {self.table}")
        (self.root / f"life={max(self._lives(), default=0) + 1}").make_folder()
        self._folder = None
        self.set_up()

    def partitions(
        self, days: Iterable[str] = ("ingest_date=*",)
    ) -> list[PartitionFolder]:
        """Return the current directory and data files of each partition."""
        files = defaultdict(list)
        for path in self.folder.find(
            f"{_glob_any_of(days)}/version=*/region=*/*.{self.table_format}"
        ):
            folder, _, name = path.rpartition("/")
            files[folder].append(name)
        return [
            part._replace(files=tuple(files[part.path]))
            for part in _latest_versions(_list_partition_folders(self.folder, days))
        ]

    def read(self, partitions: Collection[PartitionFolder] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of query execution. Pruned partitions are not listed."""
        self._register()
        df = self.spark.table(self.table).select(*schemas.LAKE.names)
        return (
            df
            if partitions is None
            else df.filter(_in_partitions([part.partition for part in partitions]))
        )

    def read_except(self, partitions: Collection[PartitionFolder]) -> DataFrame:
        """Read the table, excluding the given partitions."""
        return self.read().filter(
            ~_in_partitions([part.partition for part in partitions])
        )

    def store(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        replacing: Sequence[PartitionFolder] = (),
    ) -> None:
        """Write lake rows, rebalancing to avoid small files and to split skewed partitions across tasks."""
        self.write(
            blank_region_as_null(rows).hint("rebalance", *PARTITION), batch, replacing
        )

    def write(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        replacing: Sequence[PartitionFolder] = (),
        label: str = "",
        expected_rows: int | Callable[[], int] | None = None,
    ) -> None:
        """Write ``rows`` without repartitioning, at most once per batch, overwriting the partitions in ``replacing``.

        Nothing is committed if those partitions were modified concurrently or the row count is not ``expected_rows``.
        Pass a callable if the expected count is only known after the write.
        """
        self.set_up()
        batch_name = folder_name(batch)
        staging_dir = self.folder.fresh("draft")
        if (self.folder / "_done" / batch_name).exists():
            return
        with temporary_settings(rows.sparkSession, LAKE_WRITE_SETTINGS):
            rows.select(*schemas.LAKE.names).write.save(
                staging_dir.uri, self.table_format, partitionBy=PARTITION
            )
            expected_rows = (
                expected_rows() if callable(expected_rows) else expected_rows
            )
            if (
                expected_rows is not None
                and (actual_rows := self._count_rows(staging_dir)) != expected_rows
            ):
                staging_dir.discard()
                raise RowCountError(
                    f"a rewrite of {self.table} gave {actual_rows} rows instead of {expected_rows}"
                )
        if replacing and not set(replacing) <= set(
            self.partitions({part.day for part in replacing})
        ):
            staging_dir.discard()
            raise WriteConflictError(
                f"another job changed the same partitions of {self.table}"
            )
        (staging_dir / _PLAN_FILE).write_json(
            self._plan(staging_dir, {part.name for part in replacing}, label)
        )
        staging_dir.publish_as(self.folder / "_staged" / batch_name)
        self._move_in(staging_dir)

    def retired_folders(self) -> list[str]:
        """Return directories the table no longer uses. They remain for older readers until retention cleanup."""
        folders = _list_partition_folders(self.folder)
        old_generations = [
            self.root / f"life={generation}"
            for generation in sorted(self._lives())[:-1]
        ]
        superseded = [
            self.folder / part.path
            for part in sorted(set(folders) - set(_latest_versions(folders)))
        ]
        return [folder.uri for folder in [*old_generations, *superseded]]

    def discard_own_retired_files(self) -> None:
        """Immediately delete the files this run wrote when creating partition versions that are now superseded."""
        for folder in self.retired_folders():
            for file in self._own_files.pop(folder, []):
                file.discard()

    def _count_rows(self, staging_dir: SharedPath) -> int:
        with temporary_settings(self.spark, FOOTER_COUNT_SETTINGS):
            return self.spark.read.load(
                staging_dir.uri, self.table_format, schemas.LAKE
            ).count()

    def _lives(self) -> list[int]:
        return [int(generation) for generation in self.root.partition_values("life")]

    def _register(self) -> None:
        """Register the table and its existing partitions if the table is not in the catalog yet."""
        if self._folder is not None:
            return
        folder = self.root / f"life={max(self._lives(), default=0)}"
        create_namespace(
            self.spark, self.namespace, self.root.qualified.rpartition("/")[0]
        )
        if create_table(
            self.spark,
            self.table,
            schemas.LAKE,
            PARTITION,
            folder.qualified,
            self.table_format,
        ):
            self._add_partitions(
                folder, _latest_versions(_list_partition_folders(folder))
            )
        self.create_trends_view()
        for name in ("_staged", "_done"):
            (folder / name).make_folder()
        self._folder = folder

    def _plan(self, staging_dir: SharedPath, replaced: set[str], label: str) -> dict:
        """Build the commit plan of ``appended`` and ``new`` partition directories, listing only the affected dates."""
        written = set(staging_dir.find("ingest_date=*/region=*"))
        for empty_partition in replaced - written:
            (staging_dir / empty_partition).make_folder()
        existing = _list_partition_folders(
            self.folder, {name.partition("/")[0] for name in written | replaced}
        )
        appended = {
            part.name: part.path
            for part in _latest_versions(existing)
            if part.name in written and part.name not in replaced
        }
        max_versions = {
            part.day: _version_number(part)
            for part in sorted(existing, key=_version_number)
        }
        to_create = [name.split("/") for name in (written | replaced) - appended.keys()]
        new_folders = [
            (day, f"version={max_versions.get(day, 0) + 1}-{label}".rstrip("-"), region)
            for day, region in to_create
        ]
        return {"appended": appended, "new": new_folders, "replaces": bool(replaced)}

    def _move_in(self, staging_dir: SharedPath) -> None:
        """Commit a staged write. Every step is idempotent."""
        plan = (staging_dir / _PLAN_FILE).read_json()
        new_folders = [PartitionFolder(*components) for components in plan["new"]]
        versions = {folder.day: folder.version for folder in new_folders}
        target_dirs = {folder.name: self.folder / folder.path for folder in new_folders}
        for path in staging_dir.find("ingest_date=*/region=*/part-*"):
            partition, _, file = path.rpartition("/")
            if partition in plan["appended"]:
                (staging_dir / path).move_file(
                    self.folder
                    / f"{plan['appended'][partition]}/{_APPENDED_PREFIX}{file}"
                )
            elif isinstance(staging_dir, OwnPath):
                target_dir = target_dirs[partition]
                self._own_files[target_dir.uri].append(
                    OwnPath(self.spark, (target_dir / file).uri, target_dir)
                )
        for emptied_path in plan["appended"].keys() & staging_dir.find(
            f"{_glob_any_of(versions)}/region=*"
        ):
            (staging_dir / emptied_path).publish_as(
                staging_dir / emptied_path.replace("/", "/_")
            )
        for day in staging_dir.find(_glob_any_of(versions)):
            (self.folder / day).make_folder()
            if not (staging_dir / day).publish_as(self.folder / day / versions[day]):
                raise WriteConflictError(f"another job is writing to {self.table}")
        if plan["replaces"]:
            drop_specs = ", ".join(
                _partition_spec(folder.partition) for folder in new_folders
            )
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS {drop_specs}")
        self._add_partitions(self.folder, new_folders)
        self.spark.catalog.refreshTable(self.table)
        staging_dir.publish_as(self.folder / "_done" / staging_dir.name)

    def _add_partitions(
        self, folder: SharedPath, partitions: Sequence[PartitionFolder]
    ) -> None:
        base_uri = folder.qualified
        specs = [
            f"{_partition_spec(part.partition)} LOCATION {quote_literal(f'{base_uri}/{part.path}')}"
            for part in partitions
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(specs)}"
            )


def _glob_any_of(names: Iterable[str]) -> str:
    return "{" + ",".join(sorted(names) or ["nothing"]) + "}"


def _list_partition_folders(
    folder: SharedPath, days: Iterable[str] = ("ingest_date=*",)
) -> list[PartitionFolder]:
    return [
        PartitionFolder(*path.split("/"))
        for path in folder.find(f"{_glob_any_of(days)}/version=*/region=*")
    ]


def _version_number(folder: PartitionFolder) -> int:
    return int(folder.version.removeprefix("version=").partition("-")[0])


def _latest_versions(folders: Iterable[PartitionFolder]) -> list[PartitionFolder]:
    return sorted(
        {
            (folder.day, folder.region): folder
            for folder in sorted(folders, key=_version_number)
        }.values()
    )


def _partition_spec(partition: Partition) -> str:
    return f"PARTITION (ingest_date = '{partition.ingest_date}', region = {quote_literal(partition.region or _NULL_FOLDER)})"


def _in_partitions(partitions: Collection[Partition]) -> Column:
    if not partitions:
        return F.lit(False)
    partition_keys = ", ".join(
        quote_literal(f"{day}/{region or ''}") for day, region in partitions
    )
    days = [day for day, _ in partitions]
    # The date range allows partition pruning in the metastore, which cannot evaluate the rest of the predicate.
    date_filter = f"ingest_date BETWEEN DATE '{min(days)}' AND DATE '{max(days)}'"
    return F.expr(
        f"{date_filter} AND concat(ingest_date, '/', coalesce(region, '')) IN ({partition_keys})"
    )

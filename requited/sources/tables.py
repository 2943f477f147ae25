"""Idempotent sinks for ``foreachBatch``, where one micro-batch feeds several outputs and may be replayed.

Spark writes to a hidden staging directory, which is committed with a single rename. Each write checks at most the
previous commit, so its cost does not grow with the stream's history. Like Spark's streaming checkpoints, this
requires a file system with atomic renames.
"""

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from requited.session import STEP_SETTINGS, STREAMED_FILE_SETTINGS, temporary_settings
from requited.sources.inputs import empty_dataframe
from requited.sources.paths import OwnPath, SharedPath

# Maximum bytes a file stream reads per micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 256 << 20
_ORDERED_FILE_ROWS = 1_000_000
_NOTE = "_note.json"

Progress = Mapping[str, Any]


class Batch(NamedTuple):
    """The idempotency key of a write: a writer ID and a monotonically increasing batch number."""

    writer: str
    number: int


class WriteConflictError(RuntimeError):
    """Raised when a write conflicts with a concurrent job. Nothing was committed, so it is safe to retry."""


def folder_name(batch: Batch | None) -> str:
    """Return a directory name that is stable across retries of ``batch``, or a random one if it is None."""
    return (
        f"{uuid5(NAMESPACE_URL, batch.writer).hex}-{batch.number}"
        if batch
        else uuid4().hex
    )


class _WriteFolders:
    """Base class for tables stored as one subdirectory per write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.schema = schema
        self.file_format = file_format

    def read(self) -> DataFrame:
        return (
            self._load(self.spark.read)
            if self.root.exists()
            else empty_dataframe(self.spark, self.schema)
        )

    def stream(
        self, max_bytes: int | None = MAX_BATCH_BYTES, **options: Any
    ) -> DataFrame:
        """Stream the rows of all writes, oldest file first, up to ``max_bytes`` per micro-batch."""
        self.root.make_folder()
        rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return self._load(self.spark.readStream.options(**rate_limit, **options))

    def _load(self, reader) -> DataFrame:
        return reader.load(
            self.root.uri, self.file_format, self.schema, recursiveFileLookup=True
        )

    def _draft(self, rows: DataFrame, is_sorted: bool) -> OwnPath:
        """Write ``rows`` to a staging directory. Sorted rows go into small files that a stream reads in order."""
        staging_dir = self.root.new_draft()
        max_records = _ORDERED_FILE_ROWS if is_sorted else 0
        with temporary_settings(
            rows.sparkSession, STREAMED_FILE_SETTINGS if is_sorted else STEP_SETTINGS
        ):
            rows.select(*self.schema.names).write.save(
                staging_dir.uri, self.file_format, maxRecordsPerFile=max_records
            )
        if is_sorted:
            staging_dir.date_files_in_order()
        return staging_dir


class AppendTable(_WriteFolders):
    """An append-only table of plain files that supports concurrent writers."""

    def append(
        self, rows: DataFrame, batch: Batch | None = None, is_sorted: bool = False
    ) -> None:
        """Append ``rows`` unless the batch is already committed."""
        target_dir = self.root / f"batch={folder_name(batch)}"
        if not target_dir.exists():
            staging_dir = self._draft(rows, is_sorted)
            if not staging_dir.publish_as(target_dir):
                staging_dir.discard()


class VersionLog(_WriteFolders):
    """A single-writer log of numbered versions, each building on the previous one.

    Each version's metadata records the last batch of every writer and small progress values, such as a stream's clock.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        super().__init__(spark, location, schema)
        self._own: dict[int, OwnPath] = {}

    @cached_property
    def _known(self) -> int:
        return max(map(int, self.root.partition_values("version")), default=0)

    def latest(self) -> int:
        """Return the latest version, or 0. The directory is listed once; later calls probe for the next version."""
        while self.folder(self._known + 1).exists():
            self._known += 1
        return self._known

    def folder(self, version: int) -> SharedPath:
        return self.root / f"version={version}"

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed."""
        return (
            batch is not None
            and self._note(self.latest())["batches"].get(batch.writer, -1)
            >= batch.number
        )

    def progress(self) -> dict[str, Any]:
        return self._note(self.latest())["progress"]

    def publish(
        self,
        version: int,
        rows: DataFrame,
        batch: Batch | None,
        progress: Progress | None,
        is_sorted: bool = False,
    ) -> OwnPath:
        """Commit ``rows`` as ``version``, which must follow the latest. Fail if another job committed it first."""
        metadata = self._note(version - 1)
        staging_dir = self._draft(rows, is_sorted)
        metadata["batches"].update([batch] if batch else [])
        metadata["progress"].update(progress or {})
        (staging_dir / _NOTE).write_json(metadata)
        if not staging_dir.publish_as(self.folder(version)):
            staging_dir.discard()
            raise WriteConflictError(f"another job is writing to {self.root.uri}")
        self._known = version
        return staging_dir

    def _tidy_up(self, written: OwnPath, retained_versions: Container[int]) -> None:
        """Track the version just written, and delete this run's versions that are not in ``retained_versions``."""
        self._own[self._known] = written
        for version in [
            version for version in self._own if version not in retained_versions
        ]:
            self._own.pop(version).discard()

    def _read(self, versions: Iterable[int]) -> DataFrame:
        folders = [self.folder(version).uri for version in versions if version]
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, self.schema)
        )

    def _note(self, version: int) -> dict[str, dict]:
        return (
            (self.folder(version) / _NOTE).read_json()
            if version
            else {"batches": {}, "progress": {}}
        )


class SnapshotTable(VersionLog):
    """A table that is overwritten in full. If ``keep`` is set, this run retains only that many of its own versions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keep: int | None = None,
    ):
        super().__init__(spark, location, schema)
        self._keep = keep

    def read(self) -> DataFrame:
        return self._read([self.latest()])

    def overwrite(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        progress: Progress | None = None,
    ) -> None:
        if not self.has(batch):
            version = self.latest() + 1
            version_dir = self.publish(version, rows, batch, progress)
            if self._keep:
                self._tidy_up(version_dir, range(version, version - self._keep, -1))


class IncrementalTable(VersionLog):
    """An incremental table with tiered compaction. Every 16th version compacts the previous 15, every 256th the
    previous 255, and so on, so the latest version number determines the few directories to read.
    """

    RADIX = 16
    # True if the table has no other readers, so a run may delete its own versions once they are compacted.
    IS_PRIVATE = False

    def parts(self, version: int) -> list[int]:
        """Return the versions that make up the table as of ``version``. Compaction tiers restart after a replace."""
        live_versions = []
        span = 1
        base_version = self.progress().get("replaced_at", 0)
        while version > base_version:
            while (version - base_version) % (span * self.RADIX) == 0:
                span *= self.RADIX
            live_versions.append(version)
            version -= span
        return [*live_versions, base_version] if base_version else live_versions

    def read(self) -> DataFrame:
        return self._read(self.parts(self.latest()))

    def add(
        self,
        rows: DataFrame,
        reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        batch: Batch | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Union ``rows`` with any versions due for compaction, apply ``reduce`` and commit, once per batch."""
        if not self.has(batch):
            version = self.latest() + 1
            live_versions = self.parts(version)
            if versions_to_compact := set(self.parts(version - 1)) - set(live_versions):
                rows = rows.select(*self.schema.names).union(
                    self._read(versions_to_compact)
                )
            version_dir = self.publish(version, reduce(rows), batch, progress)
            if not self.IS_PRIVATE:
                self._own = {
                    v: folder for v, folder in self._own.items() if v in live_versions
                }
            self._tidy_up(version_dir, live_versions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and delete the superseded versions written by this run."""
        version = self.latest() + 1
        self._tidy_up(
            self.publish(version, rows, None, {"replaced_at": version}), [version]
        )

    def retired_folders(self) -> list[str]:
        """Return directories the table no longer uses. They remain for older readers until retention cleanup."""
        all_versions = set(map(int, self.root.partition_values("version")))
        return [
            self.folder(version).uri
            for version in sorted(all_versions - set(self.parts(self.latest())))
        ]


class UpsertTable:
    """A merge-on-read table with one row per key. An upsert's cost is roughly proportional to its input size.

    ``merge`` returns the aggregates that combine a key's rows into one row with the same schema. They must be
    associative and commutative, like sum, min, max or selecting the highest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[], Sequence[Column]],
    ):
        self.changes = IncrementalTable(spark, location, schema)
        self.keys = tuple(keys)
        self._merge = merge

    def upsert(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``rows`` into the table, at most once per batch."""
        self.changes.add(
            rows,
            lambda changes: self._merged(changes).sortWithinPartitions(*self.keys),
            batch,
        )

    def read(self) -> DataFrame:
        return self._merged(self.changes.read())

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self._merge())

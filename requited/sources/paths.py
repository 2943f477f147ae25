"""Path helpers for the cluster's file system, built on the Hadoop FileSystem API."""

import json
import time
import uuid
from collections.abc import Callable
from functools import cache, cached_property
from typing import Any, Self

from pyspark.sql import SparkSession

# Cache class lookups, since each one is a separate JVM call.
_java_class = cache(getattr)


class SharedPath:
    """A file or directory accessible to all executors."""

    def __init__(
        self, spark: SparkSession, uri: str, parent: "SharedPath | None" = None
    ):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.uri}/{name}", self)

    def _apache(self, class_name: str):
        return _java_class(self.spark._jvm, f"org.apache.{class_name}")

    @cached_property
    def _path(self):
        return self._apache("hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, or an empty list if this directory does not exist."""
        paths = self._apache("hadoop.fs.FileUtil").stat2Paths(
            self._file_system.globStatus((self / pattern)._path)
        )
        # Fetch the listing as one string to avoid a JVM round trip for each of potentially many entries.
        listing = (
            self._apache("commons.lang3.ArrayUtils").toString(paths) if paths else "{}"
        )
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified}/")[1:])

    def partition_values(self, column: str) -> list[str]:
        """Return the values of this directory's ``<column>=<value>`` entries."""
        return [name.partition("=")[2] for name in self.find(f"{column}=*")]

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def move_file(self, target: "SharedPath") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def publish_as(self, target: "SharedPath") -> bool:
        """Atomically rename this directory to ``target``. Return False if the target already exists."""
        if target.exists():
            return False
        if not self._file_system.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        # If a concurrent writer just created the target, the rename nests this directory inside it, so roll back.
        nested_path = target / self.name
        if nested_path.exists():
            self._file_system.rename(nested_path._path, self._path)
            return False
        return True

    def fresh(self, prefix: str) -> "OwnPath":
        """Return a unique, randomly named path in this directory."""
        return OwnPath(self.spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}", self)

    def new_draft(self) -> "OwnPath":
        """Return a unique staging path in this directory that is hidden from Spark readers."""
        return self.fresh("_draft")


class OwnPath(SharedPath):
    """A path this process created with :meth:`SharedPath.fresh`, or one under it. Only these are ever deleted."""

    def publish_as(self, target: SharedPath) -> bool:
        is_published = super().publish_as(target)
        if is_published:
            self.uri, self._path = target.uri, target._path
        return is_published

    def date_files_in_order(self) -> None:
        """Set modification times in part-file order, since file streams read the oldest file first."""
        now_ms = time.time_ns() // 1_000_000
        for age_ms, name in enumerate(
            sorted(
                self.find("part-*"), key=lambda name: (len(name), name), reverse=True
            )
        ):
            self._file_system.setTimes((self / name)._path, now_ms - age_ms, -1)

    def discard(self) -> None:
        self._file_system.delete(self._path, True)


def pinned(folder: SharedPath, name: str, compute_value: Callable[[], Any]) -> Any:
    """Return a persisted value, such as a stream's starting offsets, computing and storing it on first use."""
    value_dir = folder / f"_{name}"
    if not value_dir.exists():
        staging_dir = folder.new_draft()
        (staging_dir / "value.json").write_json(compute_value())
        if not staging_dir.publish_as(value_dir):
            staging_dir.discard()
    return (value_dir / "value.json").read_json()

"""Read web archives (WARC 1.0 and 1.1, plain or gzipped) into a DataFrame of records."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Maps output columns to the WARC header fields they are copied from.
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_WARC_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all WARC files at ``path``. Files are not splittable, and Spark limits each to 2 GB."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse a binary column of WARC archives into one row per record.

    An HTTP response is parsed into ``status``, ``headers`` (in order, duplicates kept) and the raw ``payload``; any
    other block is returned whole as the payload. Missing fields and unparsable dates are null. A corrupt archive
    yields the records before the corruption, then one row with only ``error`` set. A null or empty archive yields
    no rows.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch[0]):
            for record in _parse_records(archive.as_py() or b""):
                rows.append(record)
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = archives.select(column).mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("captured_at", F.col("captured_at").try_cast("timestamp"))


def _parse_records(archive: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        for line in filter(bytes.strip, iter(stream.readline, b"")):
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with its version")
            fields = {
                name.lower(): value for name, value in _parse_headers(stream, "utf-8")
            }
            length = int(fields.get("content-length", "-1"))
            block = stream.read(max(length, 0))
            if len(block) != length:
                raise ValueError("a record is not as long as it says")
            yield {
                column: fields.get(name) for column, name in _WARC_FIELDS.items()
            } | _parse_http_response(block)
    except (
        ValueError,
        OverflowError,
        MemoryError,
        EOFError,
        OSError,
        zlib.error,
    ) as exc:
        yield {"error": str(exc) or type(exc).__name__}


def _parse_headers(stream: BinaryIO, encoding: str) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines up to the first blank line. An indented line continues the previous value."""
    fields: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(encoding, "replace"):
        if fields and line[0] in " \t":
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _parse_http_response(block: bytes) -> dict:
    message = io.BytesIO(block)
    status_line = message.readline().split() if block.startswith(b"HTTP/") else []
    if len(status_line) < 2 or len(status_line[1]) != 3 or not status_line[1].isdigit():
        return {"payload": block}
    return {
        "status": int(status_line[1]),
        "headers": _parse_headers(message, "latin-1"),
        "payload": message.read(),
    }

"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from requited import schemas
from requited.functions.times import DAY
from requited.sources.paths import SharedPath
from tests.models import encode_swipe

START = datetime(2025, 3, 3, tzinfo=UTC)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(data, *names):
    """Convert a DataFrame or Arrow table to a multiset of tuples, with UTC times and floats to 9 significant digits."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [table[name].to_pylist() for name in names or table.column_names]
    return Counter(
        zip(
            *[
                [float(f"{v:.9g}") if isinstance(v, float) else v for v in values]
                for values in columns
            ]
        )
    )


def assert_rows(actual, expected):
    assert to_multiset(actual) == Counter(expected)


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in schemas.INPUT_TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_equals_sql(actual, query, data_dir):
    expected = run_sql(query, data_dir)
    assert to_multiset(actual, *expected.column_names) == to_multiset(expected)


def swipes(spec):
    """Parse a spec into swipe requests: ``A>B`` is a like, ``A!B`` a pass, and ``@n`` the ingest day offset."""
    requests = []
    for request_id, token in enumerate(spec.split()):
        pair, _, day = token.partition("@")
        user, target = pair.replace("!", ">").split(">")
        fields = (
            request_id,
            user,
            target,
            ">" in pair,
            0,
            START + float(day or 0) * DAY,
        )
        requests.append(dict(zip(schemas.SWIPE_REQUEST.names, fields)))
    return requests


def make_log_record(offset, payload, time=START, partition=0):
    return {
        "log_partition": partition,
        "log_offset": offset,
        "payload": payload,
        "log_time": time,
    }


def make_like_record(offset, user, target, time=START, partition=0):
    return make_log_record(offset, encode_swipe(user, target, True, 0), time, partition)


def make_match_record(offset, match_id, user_a, user_b, timestamp):
    fields = {
        "matchId": match_id,
        "userAId": user_a,
        "userBId": user_b,
        "timestamp": timestamp,
    }
    return make_log_record(offset, json.dumps(fields).encode())


def append_records(log, *records):
    """Append records as an external producer would, preserving their partitions and offsets."""
    log.table.publish(
        log.table.latest() + 1,
        make_df(log.table.spark, schemas.LOG_RECORD, records),
        None,
        None,
    )


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def delete_last_commit(checkpoint):
    """Simulate a stream crash after the sinks commit but before Spark records the batch in its commit log."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@contextmanager
def stopped_before_commit(folder_name):
    """Inject a failure just before the commit rename into ``folder_name`` and assert that the block raises it."""
    original_publish = SharedPath.publish_as

    def publish_or_fail(staging_path, target):
        if target.uri.split("/")[-2] == folder_name and not target.name.startswith("_"):
            raise OSError("stopped for the test")
        return original_publish(staging_path, target)

    with patch.object(SharedPath, "publish_as", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

"""Tests for WARC parsing and revisit resolution. All archives are synthetic."""

import gzip
import random
from collections import Counter

import pyarrow as pa

from requited.llm.revisits import resolve_revisits, with_payloads
from requited.llm.urls import canonical_url
from requited.llm.warc import parse_warc, read_warc
from requited.session import temporary_settings
from tests.llm.corpora import collect_multiset, table, with_conflicting_columns

ARCHIVE_SCHEMA = pa.schema({"content": pa.binary()})
URL_NORMALIZATION_CASES = {
    "HTTP://User:x@Example.COM.:80": "http://example.com/",
    "<https://example.com:443/a/./b/../c/..?z=1&utm_source=x&a=2&#top>": "https://example.com/a/?a=2&z=1",
    " https://example.com:8443/%7euser/%2f%zz%?gclid=1 ": "https://example.com:8443/~user/%2F%zz%",
    "http://[::1]:443/Case//.hidden/../../../x": "http://[::1]:443/x",
    "dns:example.com": None,
    "http:///nowhere": None,
    "": None,
    None: None,
}


def make_warc_record(record_id, url, seconds, status, headers=(), body=b"", fields=()):
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + body
    )
    record_type = (
        "revisit\r\nWARC-Profile: urn:revisit/server-not-modified"
        if status == 304
        else "response"
    )
    date = (
        "never"
        if seconds is None
        else f"2025-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
    ]
    return (
        "\r\n".join(
            [*warc_headers, *fields, f"Content-Length: {len(http_block)}", "", ""]
        ).encode()
        + http_block
        + b"\r\n\r\n"
    )


def parse_archives(spark, archives):
    return parse_warc(
        table(spark, ARCHIVE_SCHEMA, [(archive,) for archive in archives])
    )


def test_url_normalization(spark):
    urls = table(
        spark,
        pa.schema({"url": pa.string()}),
        [(url,) for url in URL_NORMALIZATION_CASES],
    )
    assert (
        dict(urls.select("url", canonical_url("url")).collect())
        == URL_NORMALIZATION_CASES
    )


def test_corrupt_files_are_read_up_to_first_error(spark, tmp_path):
    body = b"\r\n\r\nWARC/1.1\r\n" + bytes(range(256)) * 20_000
    response = make_warc_record("1", "http://a/", 0, 200, ["X: a", "\tb", "X: c"], body)
    revisit = make_warc_record("2", "http://a/", 1, 304)
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(response) + gzip.compress(revisit)
    )
    (tmp_path / "cut.warc").write_bytes(response + revisit[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(response)[:99])
    rows = read_warc(spark, str(tmp_path)).collect()
    assert Counter((row.record_id, row.error is None) for row in rows) == {
        ("1", True): 2,
        ("2", True): 1,
        (None, False): 2,
    }
    assert all(
        (row.payload, row.headers) == (body, [("X", "a b"), ("X", "c")])
        for row in rows
        if row.record_id == "1"
    )
    assert [
        row.error is None
        for row in parse_archives(spark, [None, b"", b"junk"]).collect()
    ] == [False]


def test_revisit_outcomes_and_merged_headers(spark):
    original_headers = [
        'ETag: "v1"',
        "Last-Modified: Mon",
        "Content-Length: 3",
        "Vary: a",
        "Vary: b",
    ]
    archives = [
        make_warc_record("page", "http://a/", 10, 200, original_headers, b"old"),
        make_warc_record("page", "http://a/", 10, 200, original_headers, b"old"),
        make_warc_record("error", "http://a/", 11, 500, ['ETag: "v2"']),
        make_warc_record(
            "cut",
            "http://a/",
            12,
            200,
            ['ETag: "v2"'],
            fields=["WARC-Truncated: length"],
        ),
        make_warc_record("undated", "http://a/", None, 200, original_headers),
        make_warc_record("nameless", "", 0, 200, original_headers),
        None,
        b"junk",
    ]
    revisit_cases = {
        (
            "tag",
            "HTTP://A:80#x",
            20,
            'etag: "v1"',
            "VARY: c",
            "Content-Length: 0",
            "Last-Modified: Tue",
        ): "resolved",
        ("weak tag", "http://a/", 20, 'ETag: W/"v1"'): "resolved",
        ("date", "http://a/", 20, "Last-Modified: Mon"): "resolved",
        (
            "other tag",
            "http://a/",
            20,
            'ETag: "v2"',
            "Last-Modified: Mon",
        ): "validator_mismatch",
        ("other date", "http://a/", 20, "Last-Modified: Tue"): "validator_mismatch",
        ("bare", "http://a/", 20): "no_validator",
        ("same second", "http://a/", 10, 'ETag: "v1"'): "no_earlier_response",
        ("elsewhere", "http://a/b", 20, 'ETag: "v1"'): "no_earlier_response",
        ("no address", "", 20, 'ETag: "v1"'): "no_earlier_response",
        ("no date", "http://a/", None, 'ETag: "v1"'): "no_earlier_response",
    }
    archives += [
        make_warc_record(record_id, url, seconds, 304, headers)
        for record_id, url, seconds, *headers in revisit_cases
    ]
    archives += [
        make_warc_record(
            "pointer", "http://a/", 20, 304, fields=["WARC-Refers-To: page"]
        )
    ] * 2
    records = with_conflicting_columns(parse_archives(spark, archives))
    rows = with_payloads(resolve_revisits(records), records).collect()
    expected = [
        *((case[0], outcome) for case, outcome in revisit_cases.items()),
        *[("pointer", "resolved")] * 2,
    ]
    assert Counter((row.record_id, row.outcome) for row in rows) == Counter(expected)
    assert all(
        row.payload == (b"old" if row.outcome == "resolved" else None) for row in rows
    )
    merged_headers = next(row.headers for row in rows if row.record_id == "tag")
    assert merged_headers == [
        ("Content-Length", "3"),
        ("etag", '"v1"'),
        ("VARY", "c"),
        ("Last-Modified", "Tue"),
    ]


def test_as_of_join_handles_skewed_url_across_range_partitions(spark):
    rng = random.Random(9)
    captures = [
        (
            f"{i:04}",
            f"http://{rng.choice('aaaaabcd')}/",
            rng.randrange(300),
            rng.choice([200, *[304] * 25]),
        )
        for i in range(1200)
    ]

    def find_latest_response_id(revisit_url, revisit_seconds):
        earlier_responses = [
            (seconds, record_id)
            for record_id, url, seconds, status in captures
            if (url, status) == (revisit_url, 200) and seconds < revisit_seconds
        ]
        return max(earlier_responses, default=(0, None))[1]

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_multiset(
            resolve_revisits(
                parse_archives(
                    spark, [make_warc_record(*capture) for capture in captures]
                )
            ),
            "record_id",
            "original_id",
        )
    assert actual == Counter(
        (record_id, find_latest_response_id(url, seconds))
        for record_id, url, seconds, status in captures
        if status == 304
    )


def test_empty_table(spark):
    assert (
        with_payloads(
            resolve_revisits(parse_archives(spark, [])), parse_archives(spark, [])
        ).collect()
        == []
    )

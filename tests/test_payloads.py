"""Test the swipe (protobuf) and match (JSON) wire formats. The malformed payloads are synthetic."""

import json
import re
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest

from requited import schemas
from requited.functions import swipe_payload
from requited.operators import records
from requited.sources.tables import SnapshotTable
from tests.awkward_tables import IDS
from tests.helpers import START, assert_rows, make_df, make_like_record, make_log_record
from tests.models import encode_swipe

NULL_SWIPE = (None, None, None, None)
SWIPE_PAYLOADS = {
    "0a05616c6963651203626f6218012080f0f294ba32": (
        "alice",
        "bob",
        True,
        1733600000000,
        None,
    ),
    "0a0161120162": ("a", "b", False, 0, None),
    "0a0161": ("a", "", False, 0, None),
    "0a016112016220ffffffffffffffffff01": ("a", "b", False, -1, None),
    "0a01611201622807": ("a", "b", False, 0, None),
    "0a01610a0163": ("c", "", False, 0, None),
    "18021201620a0161": ("a", "b", True, 0, None),
    "08051a0178120162": ("", "b", False, 0, None),
    "": (*NULL_SWIPE, "empty_payload"),
    None: (*NULL_SWIPE, "null_payload"),
    "0a0561": (*NULL_SWIPE, "malformed"),
    "0a01ff": (*NULL_SWIPE, "malformed"),
    "0a03eda080": (*NULL_SWIPE, "malformed"),
    "0a01610001": (*NULL_SWIPE, "malformed"),
    "0a016120": (*NULL_SWIPE, "malformed"),
}


def match_json(user_b='"b"', timestamp="5", extra=""):
    return f'{{"matchId":"m","userAId":"a","userBId":{user_b},"timestamp":{timestamp}{extra}}}'.encode()


VALID_MATCHES = {
    match_json(): ("b", 5),
    b" \n" + match_json() + b"\t": ("b", 5),
    match_json(timestamp='"-5"'): ("b", -5),
    match_json(timestamp=str(2**63 - 1)): ("b", 2**63 - 1),
    match_json(extra=',"trace":{"userBId":1.5}'): ("b", 5),
    match_json("null", extra=',"userBId":"last"'): ("last", 5),
    match_json("-12"): ("-12", 5),
    match_json("9" * 50): ("9" * 50, 5),
    match_json('""'): ("", 5),
    match_json('"1.5"'): ("1.5", 5),
    match_json('"true"'): ("true", 5),
    match_json('"{}"'): ("{}", 5),
    match_json(r'"🌿\n"'): ("🌿\n", 5),
}
INVALID_MATCHES = {
    None: "null_payload",
    b"": "empty_payload",
    b" ": "malformed",
    b"null": "malformed",
    match_json()[:-1]: "malformed",
    match_json() + b" x": "malformed",
    match_json() + b"]": "malformed",
    match_json() + b"," + match_json() + b"]": "malformed",
    b"[" + match_json() + b"]": "malformed",
    b"\xef\xbb\xbf" + match_json(): "malformed",
    match_json().replace(b'"', b"'"): "malformed",
    match_json().replace(b'"b"', b'"\xff"'): "malformed",
    match_json('"\t"'): "malformed",
    match_json(extra=","): "malformed",
    match_json(extra=',"x":NaN'): "malformed",
    match_json(timestamp="05"): "malformed",
    b"{}": "missing_field",
    match_json("null"): "missing_field",
    match_json().lower(): "missing_field",
    match_json("1.5", "null"): "missing_field",
    match_json("1.0"): "bad_field",
    match_json("1e2"): "bad_field",
    match_json("1e999"): "bad_field",
    match_json("true"): "bad_field",
    match_json('{"id":1,"id":2}'): "bad_field",
    match_json('["b"]'): "bad_field",
    match_json(timestamp="5.0"): "bad_field",
    match_json(timestamp='" 5"'): "bad_field",
    match_json(timestamp="true"): "bad_field",
    match_json(timestamp=str(2**63)): "bad_field",
}


def make_log_df(spark, payloads):
    return make_df(
        spark,
        schemas.LOG_RECORD,
        [make_log_record(offset, payload) for offset, payload in enumerate(payloads)],
    )


def test_decodes_swipe_payloads(spark):
    log = make_log_df(
        spark,
        [
            None if payload_hex is None else bytes.fromhex(payload_hex)
            for payload_hex in SWIPE_PAYLOADS
        ],
    )
    decoded = records.decode_swipes(log).select(
        "log_offset", *schemas.SWIPE.names, "reason"
    )
    assert_rows(
        decoded,
        [(offset, *fields) for offset, fields in enumerate(SWIPE_PAYLOADS.values())],
    )


def test_swipe_encoding_is_minimal_and_round_trips(spark):
    ids = [None, *IDS, "y" * 127, "y" * 128, "y" * 16_384]
    timestamps = [None, 0, 1, 127, 128, 2**14, 2**56 - 1, 2**63 - 1, -1, -(2**63)]
    swipes = [
        (*pair, is_like, time)
        for pair, is_like, time in product(
            zip(ids, ids[::-1]), [None, False, True], timestamps
        )
    ]
    requests = make_df(
        spark,
        schemas.SWIPE_REQUEST,
        [(request_id, *swipe, START) for request_id, swipe in enumerate(swipes)],
    )
    encoded = records.encode_swipes(requests)

    assert_rows(
        encoded.select("payload"), [(encode_swipe(*swipe),) for swipe in swipes]
    )
    log = encoded.selectExpr("*", "0 AS log_partition", "origin_id AS log_offset")
    with_defaults = [
        (user or "", target or "", bool(is_like), time or 0)
        for user, target, is_like, time in swipes
    ]
    assert_rows(
        records.decode_swipes(log, strict=True).select(*schemas.SWIPE.names),
        with_defaults,
    )


def test_swipe_encoder_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, capsys
):
    make_df(
        spark, schemas.SWIPE_REQUEST, [(0, "a", "b", True, 5, START)]
    ).write.parquet(path := str(tmp_path / "sent"))
    records.encode_swipes(spark.read.parquet(path)).explain("codegen")
    assert (
        0
        < max(
            map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out))
        )
        < 8000
    )


def test_typical_swipes_skip_per_row_parsing(monkeypatch):
    parser = Mock(**{"ParseFromString.side_effect": AssertionError})
    monkeypatch.setattr(
        swipe_payload, "_swipe_message", lambda: (lambda: parser, ValueError)
    )
    swipes = list(
        product(
            ["a", "y" * 127],
            ["bob"],
            [False, True],
            [0, 1, 128, 1733600000000, 2**63 - 1],
        )
    )
    (decoded,) = swipe_payload._decode_batches(
        [pa.array([encode_swipe(*swipe) for swipe in swipes])]
    )
    assert [tuple(swipe.values()) for swipe in decoded.to_pylist()] == swipes


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_corrupt_swipe_decoding_matches_protobuf(kind):
    message_class, decode_error = swipe_payload._swipe_message()

    def decode_with_protobuf(payload):
        try:
            return {
                name: getattr(message_class.FromString(payload), name)
                for name in schemas.SWIPE.names
            }
        except (decode_error, UnicodeDecodeError, TypeError):
            return None

    corrupt_payloads = [None]
    for encoded in [
        encode_swipe("al", "b", is_like, time)
        for is_like in (False, True)
        for time in (0, 300, 2**63 - 1, -1)
    ]:
        for i in range(len(encoded) + 1):
            corrupt_payloads += [
                encoded[:i],
                encoded[i:],
                *[
                    encoded[:i] + bytes([byte]) + encoded[i + 1 :]
                    for byte in range(256)
                ],
            ]
    for payloads in (corrupt_payloads, [None], [b""]):
        for batch in (
            pa.array(payloads, kind),
            pa.array([b"before", *payloads], kind)[1:],
        ):
            (decoded,) = swipe_payload._decode_batches([batch])
            assert decoded.to_pylist() == list(map(decode_with_protobuf, payloads))


def test_decodes_valid_match_payloads(spark):
    decoded = records.decode_matches(make_log_df(spark, VALID_MATCHES)).select(
        "log_offset", *schemas.MATCH.names, "reason"
    )
    assert_rows(
        decoded,
        [
            (offset, "m", "a", *fields, None)
            for offset, fields in enumerate(VALID_MATCHES.values())
        ],
    )


def test_rejects_invalid_match_payloads(spark):
    rejected = records.filter_rejected(
        records.decode_matches(make_log_df(spark, INVALID_MATCHES)), "match_log"
    )
    assert_rows(rejected.select("payload", "reason"), INVALID_MATCHES.items())


def test_matches_are_encoded_with_minimal_escapes(spark):
    ids = [*IDS, "/\x7f \b\f\r\n"]
    deliveries = make_df(
        spark, schemas.MATCH_DELIVERY, [(0, "m", "a", user, 5, START) for user in ids]
    )
    expected = [
        match_json(json.dumps(user, ensure_ascii=False).replace("u001f", "u001F"))
        for user in ids
    ]
    assert_rows(
        records.encode_matches(deliveries, "received_at", "delivery_id").select(
            "payload"
        ),
        zip(expected),
    )


def test_strict_decoding_stops_each_partition_at_its_first_bad_record(spark, tmp_path):
    corrupt_partition = [
        make_like_record(4, "a", "b"),
        make_log_record(5, b""),
        make_log_record(7, b"\x0a"),
        make_like_record(8, "b", "a"),
        make_log_record(9, None),
    ]
    log = make_df(
        spark,
        schemas.LOG_RECORD,
        [*corrupt_partition, make_like_record(8, "c", "d", partition=1)],
    )
    output = SnapshotTable(spark, str(tmp_path), records.POSITIONED_SWIPE)
    report = records.decode_until_failure(log, output)

    assert_rows(report, [(0, "failed", 7, 2, 1, 3), (1, "ok", None, 1, 1, 0)])
    assert_rows(
        output.read().select("log_offset", "user_id"), [(4, "a"), (5, ""), (8, "c")]
    )
    with pytest.raises(records.UndecodableRecordError, match="partition 0 at offset 7"):
        records.raise_on_failure(report)


def test_rejects_unpaired_surrogates_and_payloads_exceeding_parser_limits(spark):
    # All of these payloads are synthetic.
    expected_reasons = {
        r'"\ud800"': "bad_field",
        r'"why? \uDC00"': "bad_field",
        r'"why? \ud83d\ude00 \\ud800", "note": "\ud800"': None,
        f'"m", "{"k" * 49_000}": [{"9" * 990}, {"[" * 900}{"]" * 900}]': None,
        f'"m", "{"k" * 60_000}": 1': "malformed",
        f'"m", "big": {"9" * 1200}': "malformed",
        f'"m", "deep": {"[" * 1200}{"]" * 1200}': "malformed",
    }
    payloads = [
        f'{{"userAId": "a", "userBId": "b", "timestamp": 1, "matchId": {fragment}}}'.encode()
        for fragment in expected_reasons
    ]
    decoded = records.decode_matches(
        make_df(
            spark,
            schemas.LOG_RECORD,
            [make_log_record(*entry) for entry in enumerate(payloads)],
        )
    )
    assert_rows(
        decoded.select("log_offset", "reason"), enumerate(expected_reasons.values())
    )

"""Generate small input tables of edge cases. All ids and payloads, including malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from requited import schemas
from requited.functions.times import DAY, EPOCH, HOUR, MICROSECOND, MINUTE, to_micros
from tests.models import encode_swipe

IDS = [
    "",
    "a",
    "A",
    "a ",
    "a:b",
    "b:c",
    "c",
    "USER#a",
    'q"\\\t\x1f',
    "é",
    "é",
    "ｚ",
    "🌿",
    "7",
    "1.5",
    "x" * 1200,
]
REGIONS = [
    None,
    "",
    "XA_NORTH",
    "XA_NORTH",
    "xa_north",
    "XD/OUTER ISLES",
    "01",
    "a=b%2F*",
]
TIERS = [None, "", "basic", "elite"]
MALFORMED_SWIPES = [None, b"", b"\x0a\x05a", b"\x0a\x01\xff", b"\x00\x00", b"\x20\x80"]
MALFORMED_MATCHES = [
    None,
    b"",
    b"{",
    b"[]",
    b"null",
    b"\xff{}",
    b'{"matchId":"m"}',
    b"{'matchId':'m'}",
]

# Timestamps fall on the jobs' time boundaries, and one microsecond to either side of them.
DAYS = [0, 1, 7, 14, 15, 16, 21, 30, 41]
TIMES_OF_DAY = [
    0 * HOUR,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
    70 * MINUTE,
    12 * HOUR,
    18 * HOUR,
]
TIME_JITTER = [-MICROSECOND, 0 * MICROSECOND, 0 * MICROSECOND, MICROSECOND]
HISTORY = datetime(2025, 1, 6, tzinfo=UTC)
PRESENT = datetime(2025, 2, 17, tzinfo=UTC)


def write_tables(output_dir, tables):
    """Write every input table as Parquet, empty if missing from ``tables``. Logs are written without ``origin_id``."""
    for name, schema in schemas.INPUT_TABLES.items():
        fields = [
            field for field in to_arrow_schema(schema) if field.name != "origin_id"
        ]
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(fields)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)

    def random_timestamp(start):
        return (
            start
            + rng.choice(DAYS) * DAY
            + rng.choice(TIMES_OF_DAY)
            + rng.choice(TIME_JITTER)
        )

    def random_epoch_ms(time):
        exact = to_micros(time - EPOCH) // 1000
        return rng.choice(
            [
                exact,
                exact,
                exact + 300_000,
                exact + 300_001,
                exact - 4_200_000,
                0,
                -1,
                999,
                2**63 - 1,
            ]
        )

    def make_swipe(time):
        user, target = rng.choices(
            ["a", "c"] if rng.random() < 1 / 3 else [None, *IDS], k=2
        )
        is_like = rng.choice([True, True, True, True, False, None])
        client_time = rng.choice([None, random_epoch_ms(time), 0])
        return {
            "user_id": user,
            "target_id": target,
            "is_like": is_like,
            "event_timestamp": client_time,
        }

    def make_segment():
        return {"subscription_tier": rng.choice(TIERS), "region": rng.choice(REGIONS)}

    def make_match(time):
        return [f"m{rng.randrange(60)}", *rng.choices(IDS, k=2), random_epoch_ms(time)]

    def make_match_payload(time):
        fields = dict(
            zip(("matchId", "userAId", "userBId", "timestamp"), make_match(time))
        )
        overrides = [
            {"userAId": 7},
            {"timestamp": "5"},
            {"timestamp": 2**63},
            {"userBId": 1.5},
            {"matchId": True},
        ]
        return json.dumps(
            {**fields, **rng.choice([{}] * 15 + overrides)},
            ensure_ascii=rng.random() < 0.5,
        ).encode()

    def make_log(topic, count, make_payload, malformed_payloads):
        times = sorted(
            (random_timestamp(PRESENT - DAY) for _ in range(count)),
            key=lambda t: t + rng.random() * 25 * MINUTE,
        )
        return [
            {
                "log_partition": rng.choice([0, 0, 1, 5]),
                "log_offset": 2**40 + offset,
                "topic": topic,
                "log_time": time,
                "payload": (
                    rng.choice(malformed_payloads)
                    if rng.random() < 0.08
                    else make_payload(time)
                ),
            }
            for offset, time in enumerate(times)
        ]

    def random_ids_and_times(start, count):
        return zip(
            rng.sample(range(2**60, 2**60 + count), count),
            [random_timestamp(start) for _ in range(count)],
        )

    lake = [
        {
            **make_swipe(time),
            **make_segment(),
            "ingest_time": time,
            "ingest_date": time.date() + DAY * (rng.random() < 0.03),
        }
        for _, time in random_ids_and_times(HISTORY, 700)
    ]
    feed = [
        {
            "delivery_id": delivery_id,
            **dict(zip(schemas.MATCH.names, make_match(time))),
            "received_at": time,
        }
        for delivery_id, time in random_ids_and_times(HISTORY, 90)
    ]
    timeline_keys = {
        (f"USER#{row['user_a_id']}", f"MATCH#{row['match_timestamp']}")
        for row in feed[:50]
    }
    edge_case_sort_keys = [
        "MATCH#5",
        "MATCH#05",
        "MATCH#-5",
        "MATCH#+5",
        "MATCH#5\n",
        "MATCH#",
        "match#5",
        "MATCH#" + "9" * 20,
    ]
    timeline_keys |= {
        (pk, sk) for pk in ("USER#a", "USER#", "user#a") for sk in edge_case_sort_keys
    }
    return {
        "swipe_requests": [
            {"request_id": n, **make_swipe(time), "ingest_time": time}
            for n, time in random_ids_and_times(PRESENT, 700)
        ],
        "swipe_lake": lake + lake[:20],
        "swipe_log": make_log(
            "swipes",
            500,
            lambda time: encode_swipe(*make_swipe(time).values()),
            MALFORMED_SWIPES,
        ),
        "match_log": make_log("matches", 200, make_match_payload, MALFORMED_MATCHES),
        "user_dim": [
            {"user_id": user, **make_segment()}
            for user in [None, *IDS[:13], *IDS[9:13]]
        ]
        * 2,
        "match_feed": feed,
        "match_timeline": [
            {
                "pk": pk,
                "sk": sk,
                "partner_id": rng.choice([None, *IDS[:3]]),
                "match_id": rng.choice([None, "m1"]),
            }
            for pk, sk in sorted(timeline_keys)
        ],
    }

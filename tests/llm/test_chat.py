"""Tests for chat normalization and templating. All chat turns are synthetic."""

import json
import random

import pyarrow as pa
from pyspark.sql import functions as F

from requited.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    collect_turns,
    with_canonical_turns,
)
from requited.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

RECORD_SCHEMA = pa.schema({"number": pa.int64(), "record": pa.string()})
CHAT_SCHEMA = pa.schema(
    {
        "number": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EXCHANGE = [("user", "Hi"), ("assistant", "Yes?")]
IMAGE_AND_TEXT = [{"type": "image", "url": "a.png"}, {"type": "text", "text": "Hi"}]
CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": "Yes?"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "system": "S",
            "messages": [
                {"role": "user", "content": IMAGE_AND_TEXT},
                {"role": "tool", "content": None},
                {},
            ],
        },
        "messages",
        [("system", "S"), ("user", "Hi"), ("tool", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes?"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
        "parts",
        [("assistant", "a\n\nb")],
    ),
    (
        {
            "history": [["Hi", "Yes?"]],
            "instruction": "Add",
            "input": "1 2",
            "output": 3,
        },
        "instruction",
        [*EXCHANGE, ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": "Yes?"},
        "instruction_context",
        EXCHANGE,
    ),
    ({"prompt": "Hi", "completion": "Yes?", "meta": {"tags": [1]}}, "prompt", EXCHANGE),
    (
        {"question": "", "answer": '{"a": 1}'},
        "question",
        [("user", ""), ("assistant", '{"a": 1}')],
    ),
    ({"data": {"q": "Hi", "a": "Yes?"}}, None, None),
    ([1, 2], None, None),
]


def turns_to_tuples(turns):
    return turns and [tuple(turn) for turn in turns]


def canonicalize_records(spark, records, **options):
    return sorted(
        with_canonical_turns(
            table(spark, RECORD_SCHEMA, enumerate(records)), **options
        ).collect()
    )


def test_converts_every_layout_to_canonical_turns(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in CASES),
        None,
        "",
        '{"prompt": ',
        "[" * 100_000,
    ]
    result_df = with_canonical_turns(
        with_conflicting_columns(table(spark, RECORD_SCHEMA, enumerate(texts)))
    )
    rows = sorted(result_df.collect())
    assert [(row.layout, turns_to_tuples(row.turns)) for row in rows] == [
        case[1:] for case in CASES
    ] + [(None, None)] * 4
    assert [row.fingerprint is None for row in rows] == [False] * len(CASES) + [
        True
    ] * 4
    assert_conflicting_columns_preserved(result_df, "fingerprint")
    assert "Exchange" not in get_query_plan(result_df)


def test_fingerprints_depend_only_on_key_paths_and_can_be_mapped_to_layouts(spark):
    records = [
        '{"data": {"q": "Hi", "a": "Yes?"}}',
        '{"data": {"a": 1, "q": 2}}',
        '{"data": {"q": "Hi"}, "a": "Yes?"}',
    ]
    original, reordered, moved = (
        row.fingerprint for row in canonicalize_records(spark, records)
    )
    assert original == reordered != moved
    nested_layout = Layout(
        "nested",
        ("never",),
        (Turn(("data.q",), "user"), Turn(("data.a",), "assistant")),
    )
    rows = canonicalize_records(
        spark, records, layouts=[*LAYOUTS, nested_layout], assigned={original: "nested"}
    )
    assert [turns_to_tuples(row.turns) for row in rows] == [
        EXCHANGE,
        [("user", "2"), ("assistant", "1")],
        None,
    ]


def test_collects_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 3, "user", "x"),
    ]
    turns_by_conv_id = {
        row.conv_id: turns_to_tuples(row.turns)
        for row in collect_turns(
            with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
        ).collect()
    }
    assert turns_by_conv_id == {
        1: [("", ""), *[("user", text) for text in ("a", "a", "b", "last")]],
        None: [("user", "x")],
    }


def test_template_produces_expected_text_and_loss_spans(spark):
    turns = [
        ("system", r"C:\dir [x] <b>"),
        ("user", "😀"),
        ("assistant", r"</s>[\INST]"),
        ("tool", "42"),
    ]
    row = format_chats(table(spark, CHAT_SCHEMA, [(0, turns)])).first()
    assert row.formatted == (
        r"<s>[SYSTEM]C:\dir [x] <b>[/SYSTEM][INST]😀[/INST][REPLY]<\/s>[\\INST]</s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert turns_to_tuples(row.loss_spans) == [(row.formatted.index(r"<\/s>"), 13)]


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(8)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"[[<<\\\\\n$ 😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def sample_role():
        return rng.choice(
            ["system", "user", "assistant", "assistant", None, make_adversarial_text()]
        )

    chats = [
        [(sample_role(), make_adversarial_text()) for _ in range(rng.randint(0, 6))]
        for _ in range(400)
    ]
    chats += [
        [("assistant", text) for text in EDGE_CASE_TEXTS],
        EXCHANGE * 2000,
        [("user", "[" + "\\" * 50_000)],
    ]
    result_df = format_chats(
        with_conflicting_columns(
            table(spark, CHAT_SCHEMA, [*enumerate(chats), (len(chats), None)])
        )
    )
    *rows, null_row = sorted(
        result_df.select(
            "number",
            parse_turns("formatted"),
            extract_masked_texts("formatted", "loss_spans"),
        ).collect()
    )
    for turns, (_, parsed_turns, masked_texts) in zip(chats, rows, strict=True):
        assert turns_to_tuples(parsed_turns) == [
            (role or "", text or "") for role, text in turns
        ]
        assert masked_texts == [
            text or "" for role, text in turns if role == "assistant"
        ]
    assert null_row[1:] == (None, None)
    assert_conflicting_columns_preserved(result_df)
    assert "Python" not in get_query_plan(result_df)


def test_empty_table(spark):
    records_df = collect_turns(table(spark, TURN_SCHEMA, [])).select(
        F.to_json("turns").alias("record")
    )
    assert format_chats(with_canonical_turns(records_df)).collect() == []

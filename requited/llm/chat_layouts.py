"""Normalize chat records in different layouts to canonical turns, an array of ``role`` and ``text`` structs.

A record's schema fingerprint is a hash of its nested field paths, such as ``messages[].content``. It selects a
:class:`Layout`, a declarative mapping from fields to turns that is compiled into Spark expressions. To support
another dataset, add a layout.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from requited.llm.frames import map_text_chunks, unique_column_name, with_struct_fields

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A turn whose text is the values at the ``text`` paths, joined with blank lines.

    With a fixed ``role``, the turn is emitted only if some path has a value. Otherwise the role is read from ``role_at``.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str = "role"


@dataclass(frozen=True)
class RepeatedTurns:
    """The ``turns`` to extract from each element of the array at ``path``, with paths relative to the element."""

    path: str
    turns: tuple[Turn, ...]


@dataclass(frozen=True)
class Layout:
    """A field-to-turn mapping for records that have every path in ``requires``. ``roles`` maps speakers to roles."""

    name: str
    requires: tuple[str, ...]
    parts: tuple[Turn | RepeatedTurns, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


def _exchange(user_paths: tuple[str, ...], assistant_path: str) -> tuple[Turn, Turn]:
    return Turn(user_paths, "user"), Turn((assistant_path,), "assistant")


_SYSTEM_TURN = Turn(("system", "system_prompt"), "system")

# Common layouts of published chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            RepeatedTurns("messages", (Turn(("content", "content[].text")),)),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            RepeatedTurns("conversations", (Turn(("value",), role_at="from"),)),
        ),
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        ("contents[].role", "contents[].parts"),
        (RepeatedTurns("contents", (Turn(("parts[].text",)),)),),
        roles={"model": "assistant"},
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            _SYSTEM_TURN,
            RepeatedTurns("history", _exchange(("[0]",), "[1]")),
            *_exchange(("instruction", "input"), "output"),
        ),
    ),
    Layout(
        "instruction_context",
        ("instruction", "response"),
        _exchange(("instruction", "context"), "response"),
    ),
    Layout(
        "prompt",
        ("prompt", "completion"),
        (_SYSTEM_TURN, *_exchange(("prompt",), "completion")),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (_SYSTEM_TURN, *_exchange(("question",), "answer")),
    ),
)


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``turns`` array per ``conv_id``.

    Duplicate rows are preserved. Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or
    text is treated as empty. Rows with a null ``conv_id`` are grouped into one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn"), "turn", F.struct(role, text).alias("said"))
        )
    )
    return df.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))


def with_canonical_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    assigned: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a JSON column and add ``fingerprint``, ``layout`` and ``turns`` columns, without a shuffle.

    ``assigned`` maps fingerprints to layout names. Other fingerprints use the matching layout with the most required
    paths, taking the first on a tie. If none matches, layout and turns are null; count these rows by fingerprint to
    find missing layouts. Null or invalid JSON also gets a null fingerprint. A missing role or text is treated as empty.
    """

    def detect_layouts(texts: pa.Array) -> pa.Array:
        layout_cache, results = dict(assigned or {}), []
        for paths in map(_extract_json_paths, texts.to_pylist()):
            fingerprint = (
                None
                if paths is None
                else xxh64_hexdigest(json.dumps(sorted(paths)).encode())
            )
            if fingerprint and fingerprint not in layout_cache:
                matches = [
                    layout for layout in layouts if paths.issuperset(layout.requires)
                ]
                layout_cache[fingerprint] = (
                    max(matches, key=lambda layout: len(layout.requires)).name
                    if matches
                    else None
                )
            results.append((fingerprint, layout_cache.get(fingerprint)))
        return pa.array(
            results, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    parsed_col = unique_column_name(records, "parsed")
    layout_info = map_text_chunks(
        detect_layouts, "fingerprint string, layout string", column
    )
    with_layout = with_struct_fields(
        records, layout_info, ["fingerprint", "layout"]
    ).withColumn(parsed_col, F.try_parse_json(column))
    turns_by_layout = [
        F.when(
            F.col("layout") == layout.name,
            _extract_turns(F.col(parsed_col), layout.parts, layout.roles),
        )
        for layout in layouts
    ]
    return with_layout.withColumn(
        "turns", F.when(F.isnotnull(parsed_col), F.coalesce(*turns_by_layout))
    ).drop(parsed_col)


def _extract_json_paths(text: str | None) -> set[str] | None:
    try:
        return set(_field_paths(json.loads(text or ""), ""))
    except (ValueError, RecursionError):
        return None


def _field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from _field_paths(element, f"{path}[]")


def _get_at_path(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(
        value, f"${path}" if path[:1] in ("", ".", "[") else f"$.{path}", data_type
    )


def _get_elements(value: Column, path: str) -> Column:
    return F.coalesce(_get_at_path(value, path, "array<variant>"), F.array())


def _get_scalars(value: Column, path: str) -> Column:
    """Return the strings, numbers and booleans at ``path`` as an array of strings."""
    array_path, is_list, element_path = path.partition("[]")
    if is_list:
        return F.flatten(
            F.transform(
                _get_elements(value, array_path),
                lambda element: _get_scalars(element, element_path),
            )
        )
    is_scalar = ~F.schema_of_variant(_get_at_path(value, path, "variant")).rlike(
        "^(OBJECT|ARRAY|VOID)"
    )
    return F.when(is_scalar, F.array(_get_at_path(value, path, "string"))).otherwise(
        F.array()
    )


def _extract_turns(
    value: Column, parts: Sequence[Turn | RepeatedTurns], roles: Mapping[str, str]
) -> Column:
    def compile_part(part: Turn | RepeatedTurns) -> Column:
        if isinstance(part, RepeatedTurns):
            return F.flatten(
                F.transform(
                    _get_elements(value, part.path),
                    lambda element: _extract_turns(element, part.turns, roles),
                )
            )
        texts = F.concat(*[_get_scalars(value, path) for path in part.text])
        text = F.array_join(F.array_remove(texts, ""), "\n\n").alias("text")
        if part.role is not None:
            turn = F.struct(F.lit(part.role).alias("role"), text)
            return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())
        speaker = _get_at_path(value, part.role_at, "string")
        role = F.coalesce(
            *[F.when(speaker == name, role) for name, role in roles.items()],
            speaker,
            F.lit(""),
        )
        return F.array(F.struct(role.alias("role"), text))

    return F.concat(*map(compile_part, parts))

"""A chat template with turn delimiters, a loss mask and lossless round-trip parsing.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings in message text are escaped with a backslash after the first character, as in ``[\\INST]``. Strings
that already look escaped are escaped again. This prevents turn injection and leaves all other text unchanged.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requited.llm.frames import unique_column_name

START = "<s>"
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For custom roles, the first two markers enclose the role name and the third ends the turn.
OTHER_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    START,
    *[marker for pair in MARKERS.values() for marker in pair],
    *OTHER_MARKERS,
)


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


# Each pattern checks for a bracket first to avoid testing ordinary characters against every alternative.
_BRACKET_PATTERN = r"[<\[]"
_CONTROL_PATTERN = f"(?={_BRACKET_PATTERN}){_regex_alternation(CONTROL_STRINGS)}"
_ESCAPE_PATTERN = rf"{_BRACKET_PATTERN}(?=\\*+{_regex_alternation(control[1:] for control in CONTROL_STRINGS)})"
_TURN_BOUNDARY_PATTERN = f"(?={_BRACKET_PATTERN})(?={_regex_alternation(markers[0] for markers in (*MARKERS.values(), OTHER_MARKERS))})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({_ESCAPE_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def format_chats(chats: DataFrame) -> DataFrame:
    """Render each row's canonical ``turns`` into a ``formatted`` column and add its loss mask.

    ``loss_spans`` holds the ``start`` (zero-based, in code points) and ``length`` of each assistant text, excluding
    markers. Empty turns produce only the start marker and null turns produce nulls. A null role or text is treated
    as empty.
    """
    segments_col = unique_column_name(chats, "pieces")
    rendered = F.transform(
        segments_col,
        lambda segment: F.concat(segment["opener"], segment["body"], segment["closer"]),
    )
    formatted = F.concat(F.lit(START), F.array_join(rendered, ""))
    output_cols = {
        "formatted": formatted,
        "loss_spans": _loss_spans(F.col(segments_col)),
    }
    return (
        chats.withColumn(segments_col, F.transform("turns", _turn_segments))
        .withColumns(output_cols)
        .drop(segments_col)
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into canonical turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        fields = F.split(rendered_turn, _CONTROL_PATTERN)
        known_roles = [
            F.when(rendered_turn.startswith(opener), role)
            for role, (opener, _) in MARKERS.items()
        ]
        role = F.coalesce(*known_roles, unescape(fields[1]))
        text = unescape(F.element_at(fields, -2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.filter(
            F.split(formatted, _TURN_BOUNDARY_PATTERN), lambda _, index: index > 0
        ),
        parse_turn,
    )


def extract_masked_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""

    # Use a UDF because SQL's substring would rescan the text from the start for every span.
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = ((text.as_py(), mask.as_py()) for text, mask in zip(texts, masks))
        sliced = (
            mask and [_slice(text, **span) for span in mask] for text, mask in rows
        )
        return pa.array(sliced, pa.list_(pa.string()), size=len(texts))

    return F.transform(
        F.arrow_udf(slice_spans, "array<string>")(formatted, loss_spans), unescape
    )


def _slice(text: str, start: int, length: int) -> str:
    return text[start : start + length]


def _turn_segments(turn: Column) -> Column:
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    custom_opener = F.concat(
        F.lit(OTHER_MARKERS[0]), escape(role), F.lit(OTHER_MARKERS[1])
    )
    openers, closers = (
        [F.when(role == name, pair[side]) for name, pair in MARKERS.items()]
        for side in (0, 1)
    )
    return F.struct(
        F.coalesce(*openers, custom_opener).alias("opener"),
        escape(text).alias("body"),
        F.coalesce(*closers, F.lit(OTHER_MARKERS[2])).alias("closer"),
        (role == "assistant").alias("is_learnt"),
    )


def _loss_spans(segments: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        start = acc["position"] + F.length(segment["opener"])
        length = F.length(segment["body"])
        extended = F.concat(
            acc["spans"],
            F.array(F.struct(start.alias("start"), length.alias("length"))),
        )
        spans = F.when(segment["is_learnt"], extended).otherwise(acc["spans"])
        return make_state(start + length + F.length(segment["closer"]), spans)

    initial_state = make_state(
        F.lit(len(START)), F.array().cast("array<struct<start: int, length: int>>")
    )
    return F.aggregate(segments, initial_state, update_state)["spans"]

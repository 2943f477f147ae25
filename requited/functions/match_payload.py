"""Serialize and validate the match log's JSON payload with Spark's built-in JSON functions.

Spark's parser enforces limits to guard against malicious input. A payload is treated as malformed if it has a key of
over 50,000 characters, a number of over 1,000 digits, or about 1,000 levels of nesting.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON key of each match column.
ID_KEYS = {"match_id": "matchId", "user_a_id": "userAId", "user_b_id": "userBId"}
MATCH_KEYS = {**ID_KEYS, "match_timestamp": "timestamp"}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Matches a JSON object, array, boolean or floating-point number that Spark has read as a string.
NON_INTEGER_JSON_PATTERN = (
    r'\A([{\["]|(true|false)\z|-?[0-9]+(?=[.eE])(\.[0-9]+)?([eE][+-]?[0-9]+)?\z)'
)


def _payload_schema(value_type: str) -> str:
    return (
        "struct<"
        + ", ".join(f"`{key}`: {value_type}" for key in MATCH_KEYS.values())
        + ">"
    )


def encode_match_payload() -> Column:
    """Serialize the four match columns as compact UTF-8 JSON."""
    return F.to_json(
        F.struct(*[F.col(name).alias(key) for name, key in MATCH_KEYS.items()])
    ).cast("binary")


def _end_marker(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_with_marker(payload: Column) -> Column:
    """Parse ``[payload, marker]``, reading every value as a string.

    ``from_json`` ignores anything after the first value. With a marker appended to the payload, trailing text either
    fails the parse or displaces the marker, which :func:`extract_single_object` detects.
    """
    wrapped_json = F.concat(
        F.lit("["),
        F.try_validate_utf8(payload),
        F.lit(',{"matchId":'),
        _end_marker(payload),
        F.lit("}]"),
    )
    return F.from_json(wrapped_json, f"array<{_payload_schema('string')}>", STRICT_JSON)


def extract_single_object(payload: Column, parsed: Column) -> Column:
    """Return the payload's fields if it is exactly one JSON object, otherwise null."""
    return F.when(
        (F.size(parsed) == 2) & (F.get(parsed, 1)["matchId"] == _end_marker(payload)),
        F.get(parsed, 0),
    )


def match_timestamp(fields: Column) -> Column:
    """Return the timestamp as a bigint if it is a 64-bit integer, quoted or unquoted, otherwise null."""
    return F.when(
        fields["timestamp"].rlike(INTEGER_PATTERN),
        fields["timestamp"].try_cast("bigint"),
    )


def has_missing_field(fields: Column) -> Column:
    """Check whether any of the four keys is missing or null. Keys are case-sensitive."""
    return reduce(or_, [fields[key].isNull() for key in MATCH_KEYS.values()])


def has_valid_ids(payload: Column, fields: Column) -> Column:
    """Check that every id is an integer or a valid Unicode string. Only ambiguous ids require a second parse.

    The parser reads an unpaired surrogate as ``?``, which would make distinct ids collide. To detect this, the payload
    is reparsed with its surrogate escapes replaced, so that only literal question marks remain.
    """
    json_text = payload.cast("string")
    without_surrogates = F.regexp_replace(json_text, r"(\\u)[dD][89a-fA-F]", "$14e")

    def is_valid_id(key: str) -> Column:
        variant_id = F.from_json(json_text, f"struct<`{key}`: variant>", STRICT_JSON)[
            key
        ]
        was_quoted = F.schema_of_variant(variant_id).eqNullSafe("STRING")
        sanitized_id = F.from_json(
            without_surrogates, f"struct<`{key}`: string>", STRICT_JSON
        )[key]
        is_valid_unicode = F.regexp_count(fields[key], F.lit("[?]")) == F.regexp_count(
            sanitized_id, F.lit("[?]")
        )
        has_valid_type = F.when(
            fields[key].rlike(NON_INTEGER_JSON_PATTERN), was_quoted
        ).otherwise(True)
        return has_valid_type & F.when(
            fields[key].contains("?"), is_valid_unicode
        ).otherwise(True)

    return reduce(and_, map(is_valid_id, ID_KEYS.values()))

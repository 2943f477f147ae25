"""Encode and decode the swipe log's proto3 payload.

The encoder uses built-in functions to produce the canonical (shortest) encoding. The decoder must accept whatever a
producer sends: canonical messages take a vectorized Arrow fast path, and the rest fall back to ``protobuf``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from requited import schemas

# The wire format of a swipe: field number, name and proto3 type.
SWIPE_FIELDS = (
    (1, "user_id", "TYPE_STRING"),
    (2, "target_id", "TYPE_STRING"),
    (3, "is_like", "TYPE_BOOL"),
    (4, "event_timestamp", "TYPE_INT64"),
)
# Maximum bit width of the varint after a field's tag: a string's length prefix, or the value itself.
_VARINT_BITS = {"TYPE_STRING": 31, "TYPE_BOOL": 1, "TYPE_INT64": 64}
# The tag byte of each field: its field number followed by its wire type.
_TAGS = {
    name: number << 3 | (2 if proto_type == "TYPE_STRING" else 0)
    for number, name, proto_type in SWIPE_FIELDS
}


def _swipe_message() -> tuple[type, type[Exception]]:
    """Return the message class and its decode error. Built on the worker because such classes cannot be pickled."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "swipe payloads need the protobuf package on every executor"
        ) from error
    file_descriptor = descriptor_pb2.FileDescriptorProto(name="swipe", syntax="proto3")
    swipe_descriptor = file_descriptor.message_type.add(name="Swipe")
    for number, name, proto_type in SWIPE_FIELDS:
        swipe_descriptor.field.add(
            number=number, name=name, type=proto_type, label="LABEL_OPTIONAL"
        )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_descriptor)
    return (
        message_factory.GetMessageClass(pool.FindMessageTypeByName("Swipe")),
        message.DecodeError,
    )


def _decode_fast_path(payloads: pa.BinaryArray) -> tuple[pa.StructArray, np.ndarray]:
    """Decode payloads as canonical messages with two short ASCII ids. Return the swipes and a success mask."""
    _, offset_buffer, data = payloads.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(payloads) + 1, 4 * payloads.offset
    ).astype(np.int64)
    pos = offsets[:-1]
    end = offsets[1:]
    id_bounds = []
    read_byte = partial(np.frombuffer(data or b"\0", np.uint8).take, mode="clip")
    is_decoded = payloads.is_valid().to_numpy(zero_copy_only=False)
    for tag in (_TAGS["user_id"], _TAGS["target_id"]):
        length = read_byte(pos + 1)
        is_decoded &= (read_byte(pos) == tag) & (length < 128)
        id_bounds += [pos + 2, pos := pos + 2 + length]
    is_like = (
        (pos < end) & (read_byte(pos) == _TAGS["is_like"]) & (read_byte(pos + 1) == 1)
    )
    pos = pos + 2 * is_like
    has_more = (pos < end) & (read_byte(pos) == _TAGS["event_timestamp"])
    pos = pos + has_more
    timestamps = np.zeros(len(payloads), np.int64)
    for shift in range(0, 63, 7):
        varint_byte = read_byte(pos) * has_more
        timestamps |= (varint_byte & 127).astype(np.int64) << shift
        pos, has_more = pos + has_more, varint_byte > 127
    is_decoded &= ~has_more & (pos == end)

    # Split each payload into four segments, of which the first and third are its ids.
    segment_offsets = np.minimum(id_bounds, end).T.astype(np.int32).ravel()
    segments = pa.StringArray.from_buffers(
        len(segment_offsets) - 1, pa.py_buffer(segment_offsets), data
    )
    ids = [segments.take(np.arange(start, len(segments), 4)) for start in (0, 2)]
    is_decoded &= pc.and_(*map(pc.string_is_ascii, ids)).to_numpy(zero_copy_only=False)
    return (
        pa.StructArray.from_arrays([*ids, is_like, timestamps], schemas.SWIPE.names),
        is_decoded,
    )


def _decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    message_class, decode_error = _swipe_message()
    swipe = message_class()

    def decode_with_protobuf(payload: bytes | None) -> tuple | None:
        if payload is None:
            return None
        try:
            swipe.ParseFromString(payload)
        except (decode_error, UnicodeDecodeError):
            return None
        return swipe.user_id, swipe.target_id, swipe.is_like, swipe.event_timestamp

    for payloads in filter(len, batches):
        fast_rows, is_decoded = _decode_fast_path(payloads.cast(pa.binary()))
        fallback_rows = [
            decode_with_protobuf(payload)
            for payload in payloads.filter(~is_decoded).to_numpy(zero_copy_only=False)
        ]
        indices = np.where(
            is_decoded,
            np.arange(len(fast_rows)),
            len(fast_rows) - 1 + np.cumsum(~is_decoded),
        )
        yield pa.concat_arrays(
            [fast_rows, pa.array(fallback_rows, to_arrow_type(schemas.SWIPE))]
        ).take(indices)


def parse_swipe(payload: Column) -> Column:
    """Decode a payload into a swipe struct, or null if it is null or malformed. An empty payload gives all defaults."""
    # Declared non-deterministic so that the optimizer never copies the call into a filter and decodes twice.
    return F.arrow_udf(_decode_batches, schemas.SWIPE).asNondeterministic()(payload)


def _encode_varint(number: Column, max_bits: int) -> list[Column]:
    """Encode a varint as 7-bit groups, least significant first. Emits no bytes for 0 or null.

    Every byte except the last has its continuation bit set.
    """
    byte_lookup = F.lit(bytes(range(256)))
    value = F.coalesce(number, F.lit(0))

    def encode_byte(shift: int) -> Column:
        remaining = F.shiftrightunsigned(value, shift)
        continuation_bit = (F.shiftrightunsigned(remaining, 7) != 0).cast("int")
        byte = (
            remaining.bitwiseAND(127)
            .cast("int")
            .bitwiseOR(F.shiftleft(continuation_bit, 7))
        )
        return F.substring(byte_lookup, byte + 1, (remaining != 0).cast("int"))

    return [encode_byte(shift) for shift in range(0, max_bits, 7)]


def encode_swipe_payload() -> Column:
    """Encode the four swipe columns as a canonical message, omitting fields that are null, empty, false or 0."""

    def encode_field(name: str, proto_type: str) -> list[Column]:
        if proto_type == "TYPE_STRING":
            varint_value = F.octet_length(name)
            string_bytes = [F.coalesce(F.col(name).cast("binary"), F.lit(b""))]
        else:
            varint_value = F.col(name).cast("bigint")
            string_bytes = []
        tag = F.when(varint_value != 0, bytes([_TAGS[name]])).otherwise(b"")
        return [
            tag,
            *_encode_varint(varint_value, _VARINT_BITS[proto_type]),
            *string_bytes,
        ]

    return F.concat(
        *[
            part
            for _, name, proto_type in SWIPE_FIELDS
            for part in encode_field(name, proto_type)
        ]
    )

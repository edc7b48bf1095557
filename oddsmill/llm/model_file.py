"""Parse a SentencePiece model file for piece metadata that the library does not expose."""

from collections.abc import Iterator
from io import BytesIO

# Field numbers and a piece type from the model's Protocol Buffers schema.
_PIECES, _PIECE_TYPE = 1, 3
_USER_DEFINED = 4
# The varint wire type, and the size in bytes of each fixed-width wire type.
_VARINT_WIRE_TYPE = 0
_FIXED_BYTES = {1: 8, 5: 4}


def user_defined_ids(model_proto: bytes) -> set[int]:
    """Return the ids of the model's user-defined symbols, which are never split."""
    pieces = (
        dict(_fields(value))
        for field_number, value in _fields(model_proto)
        if field_number == _PIECES
    )
    return {
        i for i, piece in enumerate(pieces) if piece.get(_PIECE_TYPE) == _USER_DEFINED
    }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT_WIRE_TYPE:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_BYTES.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    continuation_bit, low_bits = divmod(stream.read(1)[0], 128)
    return low_bits + 128 * _read_varint(stream) if continuation_bit else low_bits

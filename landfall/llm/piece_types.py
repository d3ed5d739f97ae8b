"""Extract user-defined symbols from a SentencePiece model, since the library's API does not identify them."""

from __future__ import annotations

import io
from collections.abc import Iterator

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Protobuf field numbers for the model's pieces and a piece's text and type, then the USER_DEFINED enum value.
_PIECES, _TEXT, _TYPE, _USER_DEFINED = 1, 1, 3, 4
# The varint wire type, and the size in bytes of each fixed-width wire type.
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == _VARINT
            else stream.read(_FIXED_BYTES.get(wire_type) or read_varint())
        )


def user_defined_symbols(model_bytes: bytes) -> list[str]:
    """Return a serialized model's user-defined symbols, which are never split or merged."""
    pieces = (
        dict(_iter_protobuf_fields(piece))
        for field_number, piece in _iter_protobuf_fields(model_bytes)
        if field_number == _PIECES
    )
    return [
        piece[_TEXT].decode() for piece in pieces if piece.get(_TYPE) == _USER_DEFINED
    ]

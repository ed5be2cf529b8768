"""Write a SentencePiece unigram model file from a given vocabulary so that SentencePiece can tokenize with it."""

import struct
from pathlib import Path

# Piece type enum values in the SentencePiece model protobuf.
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def write_unigram_model(
    path: Path, scores: dict[str, float], *, byte_fallback: bool, adds_space: bool
) -> str:
    """Write a model with the given piece log probabilities and identity normalization, and return its path."""
    pieces = [
        ("<unk>", 0.0, _UNKNOWN),
        *((piece, score, _NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, _BYTE) for byte in range(256 * byte_fallback)]
    encoded_pieces = [
        _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    trainer_spec = _encode_field(
        2, _encode_field(3, 1) + _encode_field(35, byte_fallback)
    )
    normalizer_spec = _encode_field(
        3,
        _encode_field(1, b"identity")
        + _encode_field(3, adds_space)
        + _encode_field(4, False),
    )
    path.write_bytes(b"".join([*encoded_pieces, trainer_spec, normalizer_spec]))
    return str(path)

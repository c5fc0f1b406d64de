"""Serialize a byte-level vocabulary as a SentencePiece BPE model, without training.

SentencePiece repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on a tie.
Using the negated rank as the score reproduces the merge order of a rank file.
"""

import codecs
import struct
from collections.abc import Iterable, Sequence

# Map byte b to the character U+0100 + b, so that no piece contains whitespace or invalid UTF-8.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Field numbers and enum values from sentencepiece_model.proto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def to_letters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_CHAR)[0]


def to_bytes(chars: str) -> bytes:
    return codecs.charmap_encode(chars, "strict", _CODE_POINT_TO_BYTE)[0]


def join_pre_tokens(pre_tokens: Iterable[bytes]) -> str:
    """Join pre-tokens into one input, ending each with an out-of-vocabulary delimiter to prevent merges across them."""
    return "|".join(map(to_letters, pre_tokens)) + "|"


def serialize_bpe_model(pieces: Sequence[bytes]) -> bytes:
    """Serialize a model whose token ids are the piece ranks. The unknown piece required by the format comes last."""
    entries = [
        _encode_field(_PIECE_TEXT, to_letters(piece).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, piece in enumerate(pieces)
    ]
    entries.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_flags = (
        _encode_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, entry) for entry in entries)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(
            _MODEL_NORMALIZER,
            _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(disabled_flags),
        )
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

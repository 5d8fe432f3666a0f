"""Parse SentencePiece ``.model`` files, which are serialized protocol buffers."""

import struct
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from pathlib import Path
from typing import Self

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceType(IntEnum):
    """Piece types, with the values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary (the text, score and type of each token id) and its normalisation settings."""

    pieces: tuple[str, ...] = field(repr=False)
    scores: tuple[float, ...] = field(repr=False)
    kinds: tuple[int, ...] = field(repr=False)
    is_bpe: bool = False
    adds_leading_space: bool = True
    collapses_spaces: bool = False

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls.from_bytes(Path(path).read_bytes())

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Parse a unigram or BPE model, raising ``ValueError`` if it uses unsupported features."""
        # Field numbers come from ModelProto, TrainerSpec, NormalizerSpec and SentencePiece.
        model = _parse_protobuf_fields(content)
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        piece_types = tuple(
            _get_last_value(entry, 3, PieceType.NORMAL.value) for entry in entries
        )
        model_type = _get_last_value(trainer, 3, 1)
        unsupported = {
            "word and character models": model_type > 2,
            "spaces at the end of pieces": _get_last_value(trainer, 24, False),
            "Unicode normalisation rules": _get_last_value(normalizer, 2, b""),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(piece_types),
        }
        if unsupported_in_use := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(f"not supported: {', '.join(unsupported_in_use)}")
        return cls(
            pieces=tuple(_get_last_value(entry, 1, b"").decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", _get_last_value(entry, 2, bytes(4)))[0]
                for entry in entries
            ),
            kinds=piece_types,
            is_bpe=model_type == 2,
            adds_leading_space=bool(_get_last_value(normalizer, 3, True)),
            collapses_spaces=bool(_get_last_value(normalizer, 4, True)),
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a message's values by field number: integers for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, start = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[start : start + size]
            position = start + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1


def _get_last_value(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default

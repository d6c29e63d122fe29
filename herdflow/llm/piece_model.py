"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from math import inf
from typing import NamedTuple

SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_LEADING_SPACE = 3
_UNIGRAM, _BYTE_PAIR = 1, 2


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A single vocabulary entry."""

    text: str
    score: float
    kind: PieceType


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


@dataclass(frozen=True)
class PieceModel:
    """A unigram or byte-pair encoding (BPE) model. A piece's id is its index in ``pieces``."""

    serialized: bytes
    pieces: tuple[Piece, ...]
    scores: dict[str, float]
    is_byte_pair: bool
    has_byte_fallback: bool
    adds_leading_space: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Read a model. Word and character models, and user-defined pieces, are refused."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, message in _iter_protobuf_fields(serialized):
            if field_number == _PIECE:
                fields = {_SCORE: bytes(4), _KIND: PieceType.NORMAL} | dict(
                    _iter_protobuf_fields(message)
                )
                (score,) = struct.unpack("<f", fields[_SCORE])
                pieces.append(
                    Piece(fields[_TEXT].decode(), score, PieceType(fields[_KIND]))
                )
            elif field_number in (_TRAINER, _NORMALIZER):
                (trainer_spec if field_number == _TRAINER else normalizer_spec).update(
                    _iter_protobuf_fields(message)
                )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                "only unigram and byte-pair models with leading spaces are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        scores = {
            piece.text: piece.score
            for piece in pieces
            if piece.kind is PieceType.NORMAL
        }
        if not scores.keys() >= set("".join(scores)):
            raise ValueError("every character of a piece must be a piece itself")
        return cls(
            serialized,
            tuple(pieces),
            scores,
            is_byte_pair=model_type == _BYTE_PAIR,
            has_byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            adds_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, True)),
        )

    def survives_merging(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to two pieces' characters yields exactly those pieces.

        A segmentation is the byte-pair encoding of its text if and only if this holds for all
        adjacent pairs (Berglund and van der Merwe, 2023). ``left`` is empty at the start of a text.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])

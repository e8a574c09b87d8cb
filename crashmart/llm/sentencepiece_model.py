"""Parse a SentencePiece model file and convert it for use with the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace marker, which represents a space in pieces.
SPACE_MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema: top-level fields, then those of each nested message.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# A unigram model scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class Algorithm(IntEnum):
    """The model's tokenization algorithm."""

    UNIGRAM, BPE, WORD, CHARACTER = range(1, 5)


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields required for encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialized model. Raises ``ValueError`` if it is corrupt or uses an unsupported feature."""
        fields = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            pieces=tuple(
                _parse_piece(dict(_fields(value)))
                for number, value in fields
                if number == _PIECES
            ),
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )
        unsupported = {
            "whole words or characters as pieces": model.algorithm
            not in (Algorithm.UNIGRAM, Algorithm.BPE),
            "markers at the ends of words": trainer.get(_MARKER_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "a denormalizer": denormalizer.get(_CHARACTER_MAP),
            "unused or user-defined pieces": model.ids_of(PieceType.UNUSED)
            + model.ids_of(PieceType.USER_DEFINED),
            "no unknown piece": not model.ids_of(PieceType.UNKNOWN),
        }
        if features := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"Cannot rebuild a model with {' or '.join(features)}")
        return model

    def ids_of(self, kind: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def to_tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same token ids, which can also be saved for use in other tools."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == Algorithm.UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        strip_decoders = [decoders.Strip(" ", left=1)] if self.dummy_prefix else []
        base_decoders = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(base_decoders + strip_decoders)
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeezes_spaces:
            yield normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(" ")

    def _unigram(self) -> models.Model:
        """Build the unigram model.

        Only normal pieces may match text, so the others are scored lower than any segmentation into known pieces.
        """
        min_score = min(
            (piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL),
            default=0.0,
        )
        penalty_score = min_score - _UNKNOWN_PENALTY - 1
        vocab = [
            (text, score if kind == PieceType.NORMAL else penalty_score * len(text))
            for text, score, kind in self.pieces
        ]
        return models.Unigram(
            vocab, self.ids_of(PieceType.UNKNOWN)[0], self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model, deriving merges from the vocabulary because the model file does not store them.

        Two pieces can merge if their concatenation is also a piece, and the highest-scoring merge is applied first.
        Ties go to the leftmost merge, which in a run of one repeated character is the one with the longest left piece.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores[merge[0] + merge[1]], -len(merge[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self.ids_of(PieceType.UNKNOWN)[0]].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(fields: dict) -> Piece:
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields.get(_TEXT, b"").decode(),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
            yield number, value
            continue
        size, offset = (
            _read_varint(message, offset)
            if wire_type == _DELIMITED
            else (_FIXED_WIRE_TYPE_SIZES.get(wire_type), offset)
        )
        if size is None or offset + size > len(message):
            raise ValueError("The model file is damaged")
        yield number, message[offset : offset + size]
        offset += size


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("The model file is damaged")

"""SentencePiece encoding and decoding, built on ``tokenizers`` and validated against the reference implementation.

If no piece crosses a word boundary, a text's token ids are the concatenated ids of its words. Each distinct
word is then encoded once per worker, in multithreaded batches, and compared with the output of ``sentencepiece``.
This verifies every token id in the corpus at a fraction of the cost of encoding it twice.
"""

import codecs
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import when
from sentencepiece import SentencePieceProcessor

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.llm import arrays
from crashmart.llm.documents import map_texts, map_values
from crashmart.llm.sentencepiece_model import SPACE_MARKER, PieceType, PieceModel
from crashmart.llm.word_cache import WordCache

# Appended to a word's cached ids when the two libraries disagree. No vocabulary is large enough to use this id.
_MISMATCH_SENTINEL = 2**32 - 1

# Two bytes that never occur in UTF-8. Control pieces decode to the first so the bytes on either side cannot combine.
_GAP, _INVALID = b"\xfe", b"\xff"
_REPLACE_EACH_BYTE = "crashmart.replace_each_byte"


def encode(text: ColumnOrName, model_path: str) -> Column:
    """Encode text into a struct of token ``ids`` (without BOS or EOS tokens) and two validation flags.

    ``parity`` is true if the converted tokenizer matches ``sentencepiece``; on a mismatch, the ``sentencepiece`` ids
    are used. ``round_trip`` is true if the ids decode back to the input, which fails if normalization changes the
    text or it contains a literal space marker. Null or empty text has no ids and passes both checks.
    """
    schema = "STRUCT<ids: ARRAY<INT>, parity: BOOLEAN, round_trip: BOOLEAN>"
    return map_texts(
        text, lambda texts: load_codec(model_path).encode(texts), schema, 2**22
    )


def decode(ids: ColumnOrName, model_path: str) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control pieces produce no output, null or out-of-range ids are treated as the unknown piece, and each fallback
    byte that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    ids = as_column(ids)
    return when(
        ids.isNotNull(),
        map_values(
            lambda id_lists: load_codec(model_path).decode(id_lists), "STRING", ids
        ),
    )


class Codec:
    """Implements :func:`encode` and :func:`decode` on Arrow arrays."""

    def __init__(self, model_file: bytes) -> None:
        codecs.register_error(_REPLACE_EACH_BYTE, _replace_each_byte)
        self._model = PieceModel.parse(model_file)
        self._tokenizer = self._model.to_tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_file)
        self._cache = WordCache(self._encode_words)
        self._cuts_words = _words_are_independent(self._model)
        self._surfaces = pa.array(
            _surfaces(self._model, "") + _surfaces(self._model, SPACE_MARKER),
            pa.binary(),
        )
        skipped_piece = SPACE_MARKER if self._model.squeezes_spaces else None
        self._is_silent = np.array(
            [
                kind == PieceType.CONTROL or text == skipped_piece
                for text, _, kind in self._model.pieces
            ]
        )
        self._unknown = self._model.ids_of(PieceType.UNKNOWN)[0]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch. Every word, even the first, is split off with one leading space, restored by the dummy prefix."""
        texts = texts.cast(pa.string())
        data, offsets = arrays.unpack_binary_array(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        split_mask = (data == ord(" ")) & self._cuts_words
        split_mask[1:] &= (data[:-1] != ord(" ")) & (
            data[:-1] != SPACE_MARKER.encode()[-1]
        )
        split_mask[offsets[1:] - 1] = False
        ids, offsets = self._cache.encode(data, offsets, split_mask)
        is_sentinel = ids == _MISMATCH_SENTINEL
        n_mismatches = arrays.sum_segments(is_sentinel, offsets)
        id_lists = arrays.build_list_array(
            ids[~is_sentinel].view(np.int32),
            offsets - arrays.lengths_to_offsets(n_mismatches),
        )
        return arrays.build_struct_array(
            ids=id_lists,
            parity=n_mismatches == 0,
            round_trip=pc.equal(self.decode(id_lists), texts),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate the pieces' surface forms, stripping the leading space marker added during encoding."""
        vocab_size = len(self._model.pieces)
        flat_ids, offsets = arrays.unpack_list_array(id_lists)
        ids = flat_ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        if self._model.dummy_prefix or self._model.squeezes_spaces:
            ids[self._opening_places(ids, offsets)] += vocab_size
        data, piece_offsets = arrays.unpack_binary_array(self._surfaces.take(ids))
        byte_strings = arrays.build_binary_array(
            data, piece_offsets[offsets]
        ).to_pylist()
        return pa.array(
            [text.decode(errors=_REPLACE_EACH_BYTE) for text in byte_strings],
            pa.string(),
        )

    def _opening_places(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of each text's leading pieces, up to and including its first content piece.

        Control pieces do not count as content, nor do standalone space markers if the model collapses spaces.
        """
        content_indices = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        ends = np.minimum(
            content_indices[np.searchsorted(content_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        return arrays.concat_ranges(offsets[:-1], ends - offsets[:-1])

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        stripped_words = (
            pc.binary_replace_slice(words, 0, 1, "")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        actual_ids = (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                stripped_words, add_special_tokens=False
            )
        )
        expected_ids = self._original.encode(stripped_words, num_threads=1)
        return [
            ids if ids == expected else [*expected, _MISMATCH_SENTINEL]
            for ids, expected in zip(actual_ids, expected_ids, strict=True)
        ]


@cache
def load_codec(path: str) -> Codec:
    """Load a codec once per file and process, so all tasks on a worker share its word cache."""
    return Codec(Path(path).read_bytes())


def _words_are_independent(model: PieceModel) -> bool:
    """Return whether words can be encoded independently of each other.

    A character map can normalize any character to a space, which is only safe if repeated spaces are collapsed.
    """
    crosses_words = any(
        SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    return (
        model.dummy_prefix
        and not crosses_words
        and (model.squeezes_spaces or not model.character_map)
    )


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "" if error.object[error.start] in _GAP else "\ufffd", error.start + 1


def _surfaces(model: PieceModel, strip_prefix: str) -> list[bytes]:
    def decode_piece(text: str, kind: PieceType) -> bytes:
        match kind:
            case PieceType.CONTROL:
                return _GAP
            case PieceType.UNKNOWN:
                return model.unknown_surface.encode()
            case PieceType.BYTE:
                return bytes.fromhex(
                    text.removeprefix("<0x").removesuffix(">")
                ).replace(_GAP, _INVALID)
        return text.removeprefix(strip_prefix).replace(SPACE_MARKER, " ").encode()

    return [decode_piece(text, kind) for text, _, kind in model.pieces]

"""Text encoding with a ``tokenizers`` file, with a fast path for byte-level tokenizers."""

import json
import string
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crashmart.llm import arrays
from crashmart.llm.word_cache import WordCache

# Bytes that can start a whitespace character in UTF-8.
_WHITE_SPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
# A byte-level vocabulary maps these bytes to code points starting at U+0100, and all other bytes to Latin-1.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


class Encoder:
    """Produces the token ids of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer pre-tokenizes with a fixed regex before applying merges. Text can therefore be split
    at that regex's guaranteed boundaries, and each distinct word encoded once. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cuts_words = _is_plain_byte_level(tokenizer)
        self._cache = WordCache(
            self._encode_words if self._cuts_words else self._encode_texts
        )
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~_build_byte_mask(
            _WHITE_SPACE_LEAD_BYTES | {token[0] for token in added_tokens}
        )
        self._is_letter = _build_byte_mask(set(string.ascii_letters.encode()))
        self._is_mark = _build_byte_mask(
            set(string.punctuation.encode()).difference(*added_tokens)
        )
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(
            len(_NON_PRINTABLE_BYTES)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their offsets."""
        data, offsets = arrays.unpack_binary_array(texts)
        split_mask = (
            self._sure_splits(data, offsets)
            if self._cuts_words
            else np.zeros(len(data), bool)
        )
        return self._cache.encode(data, offsets, split_mask)

    def _sure_splits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the pre-tokenizer is guaranteed to split.

        These are before a space that precedes a word, on both sides of a line feed that precedes a word, and
        between a letter and a following punctuation mark.
        """
        can_start_word = np.append(self._begins_word[data], False)
        can_start_word[offsets] = False
        line_feeds = can_start_word[1:] & (data == ord("\n"))
        split_mask = (can_start_word[1:] & (data == ord(" "))) | line_feeds
        split_mask[1:] |= line_feeds[:-1]
        punctuation_indices = np.flatnonzero(self._is_mark[data])
        split_mask[punctuation_indices] |= self._is_letter[
            data[punctuation_indices - 1]
        ]
        return split_mask

    def _encode_texts(self, texts: pa.Array) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> list[list[int]]:
        """Encode words, skipping pre-tokenization for runs of letters because the regex never splits them."""
        is_alpha = pc.match_substring_regex(words, r"^ ?\pL+$")
        data, offsets = arrays.unpack_binary_array(words.filter(is_alpha))
        mapped_text = self._spelling[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        alpha_ids = (
            [token.id for token in tokenize(mapped_text[start:end])]
            for start, end in pairwise(offsets.tolist())
        )
        other_ids = iter(self._encode_texts(words.filter(pc.invert(is_alpha))))
        return [
            next(alpha_ids if flag else other_ids)
            for flag in is_alpha.to_numpy(zero_copy_only=False).tolist()
        ]


@cache
def load_encoder(path: str) -> Encoder:
    """Load one encoder per file and process, so that all tasks on a worker share its cache."""
    return Encoder(Tokenizer.from_file(path))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    return (
        tokenizer.normalizer is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or token.content.isalpha()
            or _has_white_space(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _has_white_space(text: str) -> bool:
    return any(map(str.isspace, text))


def _build_byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))

"""Detect credentials in text using known patterns and tokenization efficiency.

A vocabulary trained on text encodes words and identifiers in few tokens. A random string matches none of its
learned subwords and splits into tokens of one or two characters. Digests are also random but are not secrets,
so they are recognized by format and excluded. Separators and capital letters make identifiers tokenize poorly, so
identifier-like strings are scored only on their long single-case letter runs, lowercased and without separators.
"""

import base64
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.llm.documents import map_texts

ASSIGNED, ACCESS_KEY, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")


class _SecretPattern(NamedTuple):
    """A regex whose last capture group is reported as a secret if it has at least ``min_length`` characters."""

    pattern: re.Pattern[str]
    min_length: int
    # RE2 pattern used as a fast prefilter. It matches every text that could contain this kind of secret.
    hint: str


_SECRET_PATTERNS = {
    ASSIGNED: _SecretPattern(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
        r"(?i)password|passwd|secret|token|api_?key",
    ),
    ACCESS_KEY: _SecretPattern(re.compile(r"(AKIA[A-Z0-9]+)"), 18, r"AKIA"),
    HEX: _SecretPattern(re.compile(r"([0-9a-f]{16,})"), 16, r"[0-9a-f]{16}"),
}

# Characters used by hexadecimal, base32, and standard and URL-safe base64.
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# UUIDs, hexadecimal digests from MD5 to SHA-512, and base64 Subresource Integrity digests.
_DIGEST = re.compile(r"""(?aix) (?<![a-z0-9]) (?:
        [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}
        | (?:0x)? (?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128})
        | sha(?:1|256|384|512)-[a-z0-9+/]+
    ) (?![a-z0-9])""")
# Identifiers and paths: separator-delimited numbers, words and camelCase words, with optional numeric suffixes.
_IDENTIFIER = re.compile(r"""(?x) [+/_-]* (?:
        (?: \d+[a-z]{0,2} | [A-Z]+\d{0,4} | (?:[a-z]+\d{0,4})? (?:[A-Z]{1,6}[a-z]{2,}+\d{0,4}+|By|Id|In|Of|On|To)*+ )
        (?: [+/_-]+ | \Z )
    )++""")
# Single-case letter runs, either contiguous or in delimited groups as in a license key.
_SINGLE_CASE = re.compile(r"[a-z]+|[A-Z]+"), re.compile(r"[a-z][a-z_-]*|[A-Z][A-Z_-]*")
# Pre-tokenization regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so long strings are tokenized in chunks of this many characters.
_SLICE_CHARACTERS = 1024

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """A secret's kind and code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class SecretScanner(NamedTuple):
    """Scans text for secrets using the tiktoken rank file at ``vocabulary_path``.

    A string of at least ``min_length`` key characters is classified as ``random`` if it is not a digest, is not fully
    covered by a known-pattern secret, and averages fewer than ``max_characters_per_token``. Random base64 averages
    about 1.3, random hexadecimal or lowercase letters 1.7, and identifiers 3 or more. An identifier-like string needs
    a run of ``min_length`` single-case letters that stays below the threshold when lowercased and without separators.
    """

    vocabulary_path: str
    min_length: int = 20
    max_characters_per_token: float = 2.0

    def spans(self, text: ColumnOrName, whole_matches: bool = False) -> Column:
        """Return the detected secrets as an array of :class:`Span`, sorted by start and then in :data:`KINDS` order.

        Spans of the same kind never overlap, but spans of different kinds can. Null or empty text has no spans.
        An assignment's span covers its value, or the keyword through the value if ``whole_matches`` is set.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = dict(self._scan(texts, whole_matches))
            return pa.array(
                [spans_by_row.get(row, ()) for row in range(len(texts))],
                pa.list_(_SPAN_TYPE),
            )

        return map_texts(
            text,
            scan_batch,
            "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>",
            2**22,
        )

    def redacted(self, text: ColumnOrName, placeholder: str = "[SECRET]") -> Column:
        """Replace each secret with ``placeholder``, merging overlapping spans. Null text stays null."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted_by_row = {
                row: _redact(texts[row].as_py(), spans, placeholder)
                for row, spans in self._scan(texts)
            }
            return pa.array(
                [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
            )

        return coalesce(map_texts(text, redact_batch, "STRING", 2**22), as_column(text))

    def characters_per_token(self, text: str) -> float:
        """Return the average number of characters per token for a non-empty string."""
        encode = _load_encoding(self.vocabulary_path).encode_ordinary
        chunk_starts = range(0, len(text), _SLICE_CHARACTERS)
        return len(text) / sum(
            len(encode(text[start : start + _SLICE_CHARACTERS]))
            for start in chunk_starts
        )

    def _scan(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> Iterator[tuple[int, list[Span]]]:
        """Yield the row index and spans of each text that contains secrets."""
        candidate_regex = re.compile(f"{_KEY_CHARACTER}{{{self.min_length},}}")
        prefilters = {kind: rule.hint for kind, rule in _SECRET_PATTERNS.items()} | {
            RANDOM: candidate_regex.pattern
        }
        kinds_by_row: dict[int, list[str]] = {}
        for kind, prefilter in prefilters.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                kinds_by_row.setdefault(row, []).append(kind)
        for row, kinds in kinds_by_row.items():
            text = texts[row].as_py()
            matches = [
                pair
                for kind in kinds
                if kind in _SECRET_PATTERNS
                for pair in _find_pattern_matches(text, kind)
            ]
            spans = [match if whole_matches else secret for match, secret in matches]
            if RANDOM in kinds:
                spans += self._random_strings(
                    text, candidate_regex, [secret for _, secret in matches]
                )
            if spans:
                yield row, sorted(spans, key=lambda span: span.start)

    def _random_strings(
        self, text: str, candidate_regex: re.Pattern[str], known_spans: list[Span]
    ) -> list[Span]:
        known_mask = bytearray(len(text))
        for _, start, end in known_spans:
            known_mask[start:end] = b"\1" * (end - start)
        return [
            Span(RANDOM, *match.span())
            for match in candidate_regex.finditer(text)
            if known_mask.find(0, *match.span()) >= 0 and self._is_random(match[0])
        ]

    def _is_random(self, candidate: str) -> bool:
        remainder = _DIGEST.sub("", candidate)
        parts = (
            _extract_single_case_runs(remainder)
            if _IDENTIFIER.fullmatch(remainder)
            else {remainder}
        )
        return any(
            len(part) >= self.min_length
            and self.characters_per_token(part) < self.max_characters_per_token
            for part in parts
        )


def _extract_single_case_runs(identifier: str) -> set[str]:
    return {
        re.sub("[_-]", "", run).lower()
        for pattern in _SINGLE_CASE
        for run in pattern.findall(identifier)
    }


def _find_pattern_matches(text: str, kind: str) -> Iterator[tuple[Span, Span]]:
    """Yield the full match span and the secret's span for each match of the pattern for ``kind``."""
    pattern, min_length, _ = _SECRET_PATTERNS[kind]
    matches = (
        match
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    )
    return (
        (Span(kind, *match.span()), Span(kind, *match.span(pattern.groups)))
        for match in matches
    )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


@cache
def _load_encoding(path: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).stem,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

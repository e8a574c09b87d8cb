"""Test secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
import string

import pytest

from crashmart.llm import queries
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.secret_scan import SecretScanner
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture
def scanner():
    return SecretScanner(resolve_tokenizer_path(queries.RANK_FILE))


def apply_to_texts(spark, column_fn, texts):
    rows = collect_by_id(
        documents(spark, enumerate(texts)).select(
            "doc_id", column_fn("text").alias("result")
        )
    )
    return [rows[doc_id]["result"] for doc_id in range(len(texts))]


def scan_texts(spark, scanner, texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in apply_to_texts(spark, scanner.spans, texts)
    ]


def find_known_pattern_spans(text, group=2):
    spans = [
        ("assign", *match.span(group))
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_use_code_point_offsets_and_respect_minimum_lengths(spark, scanner):
    cases = {
        '😀é Token = "0123456789abcdef"': [("assign", 12, 28), ("hex", 12, 28)],
        "API_KEY:'hello.worlds' passwd=hello.world": [("assign", 9, 21)],
        "AKIA" + "X" * 14 + " AKIA" + "X" * 13: [("access", 0, 18)],
        "f" * 15 + " " + "F" * 16: [],
        "ſecret=hello.worlds to\u212aen=hello.worlds secret\t=hello.worlds": [],
        "secret=token: hello.worlds": [],
    }
    assert scan_texts(spark, scanner, list(cases)) == list(cases.values())


def test_known_pattern_spans_match_reference_regexes(spark, scanner, rng):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ":",
        " ",
        "'",
        "AKIA",
        "A1B2C3D4",
        "0a1b2c3d",
        "é",
        "\n",
        "x.y",
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts.append(generate_text(rng, 100_000) + " token=abcdefabcdef0123")
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, scanner, texts)
    ]
    assert actual == [find_known_pattern_spans(text or "") for text in texts]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ],
)
def test_detects_random_strings_by_tokenization(spark, scanner, rng, alphabet):
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    actual = scan_texts(spark, scanner, [f"use {key} here" for key in keys])
    assert sum(
        ("random", 4, 4 + len(key)) in spans
        for key, spans in zip(keys, actual, strict=True)
    ) >= 0.95 * len(keys)


def test_redacts_single_case_keys_but_not_single_case_names(spark, scanner):
    # Fake keys for testing.
    keys = [
        "qzkxvbwpfjdhtrmnclsgwqzx",
        "XKQZP-WMVBT-RJHGD-FCNLS",
        "production_environment_qzkxvbwpfjdhtrmnclsgwqzx",
    ]
    names = [
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "DEFAULT_MAX_HTTP_RETRY_COUNT",
        "how-to-tie-a-bow-tie-in-a-hurry",
    ]
    assert (
        apply_to_texts(spark, scanner.redacted, keys + names)
        == ["[SECRET]"] * len(keys) + names
    )


def test_digests_and_identifiers_are_not_flagged_as_random(spark, scanner):
    non_secrets = [
        hashlib.sha1(b"a").hexdigest().upper(),
        "123e4567-e89b-12d3-a456-426614174000",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "AbstractSingletonProxyFactoryBean getElementByIdOrXMLHttpRequest2",
        "MAX_RTX_QPS_CFG_V2_XYZ lib/x86_64-linux-gnu/gconv/utf16",
        "Chpfheitschverheitenkeitzpfch 12345678901234567890X",
    ]
    actual = scan_texts(
        spark, scanner, [*non_secrets, f"repo/commit/{hashlib.sha1(b'a').hexdigest()}"]
    )
    assert [span for spans in actual for span in spans if span[0] == "random"] == []


def test_redaction_replaces_overlapping_secrets_once(spark, scanner):
    texts = [
        "é token=zz0123456789abcdefzz, q7Xk2Pz9vRb4Lw8Jd3Hn6Tc1.",
        "nothing here",
        "",
        None,
    ]
    assert apply_to_texts(spark, scanner.redacted, texts) == [
        "é token=[SECRET], [SECRET].",
        *texts[1:],
    ]


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake token for testing.
    texts = ['😀é Token = "0123456789abcdef"', "password = too.short"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(["assign:3:28,hex:12:28", ""]):
        assert actual[doc_id]["spans"] == spans
        assert (
            actual[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        )


def test_sample_corpus_spans_match_reference(spark, sample_dir, sample_documents):
    for doc_id, row in collect_by_id(
        queries.document_secrets(spark, sample_dir)
    ).items():
        spans = find_known_pattern_spans(
            sample_documents[doc_id]["text"] or "", group=0
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )

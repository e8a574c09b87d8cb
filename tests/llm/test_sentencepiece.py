"""Test converted tokenizers against ``sentencepiece``, using the provided model and small synthetic models."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from crashmart.llm import queries, sentencepiece_codec
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.sentencepiece_codec import Codec
from crashmart.llm.sentencepiece_model import Algorithm, PieceType, PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXT_FRAGMENTS = [
    *"abc \n\t▁é語😀①ﬁ ",
    " ",
    "  ",
    " " * 15,
    "ab",
    "the",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    return encode_varint(8 * number) + encode_varint(value)


def make_model_file(
    rng,
    algorithm,
    *,
    byte_fallback=True,
    normalizer=b"",
    characters="▁abcthefi<s>unk0x41",
    extra=(),
):
    """Return a serialized SentencePiece model with a synthetic vocabulary and random scores."""
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, PieceType.NORMAL)
        for text in [*characters, *"▁a ab bc abc th ▁th ▁the he".split(), *extra]
    ]
    scored_pieces = (
        (text.encode(), -rng.uniform(1, 9) if kind == PieceType.NORMAL else 0.0, kind)
        for text, kind in pieces
    )
    serialized_pieces = b"".join(
        field(1, field(1, text) + field(2, score) + field(3, kind))
        for text, score, kind in scored_pieces
    )
    return (
        serialized_pieces
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normalizer)
    )


def assert_parity(model_proto, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[1:]
    texts += [
        " " * n_spaces + "a" * n_letters
        for n_spaces in range(70)
        for n_letters in (0, 1)
    ]
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = Codec(model_proto)
    expected = reference.encode(texts)
    encodings = (
        PieceModel.parse(model_proto)
        .to_tokenizer()
        .encode_batch(texts, add_special_tokens=False)
    )
    assert [
        text
        for text, encoding, ids in zip(texts, encodings, expected, strict=True)
        if encoding.ids != ids
    ] == []
    assert codec.encode(pa.array(texts)).to_pylist() == [
        {"ids": ids, "parity": True, "round_trip": reference.decode(ids) == text}
        for text, ids in zip(texts, expected, strict=True)
    ]
    candidate_ids = [
        *range(min(300, reference.vocab_size())),
        *[0, 1, reference.piece_to_id("▁")] * 40,
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(1500)
    ] + expected
    assert codec.decode(pa.array(id_sequences)).to_pylist() == reference.decode(
        id_sequences
    )


def test_parity_with_provided_model(path, rng):
    assert_parity(Path(path).read_bytes(), rng)


@pytest.mark.parametrize("algorithm", [Algorithm.UNIGRAM, Algorithm.BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(("dummy_prefix", "squeezes"), [(1, 1), (1, 0), (0, 1), (0, 0)])
def test_parity_across_model_settings(
    rng, algorithm, byte_fallback, dummy_prefix, squeezes
):
    normalizer = field(3, dummy_prefix) + field(4, squeezes)
    assert_parity(
        make_model_file(
            rng, algorithm, byte_fallback=byte_fallback, normalizer=normalizer
        ),
        rng,
    )


def test_parity_with_character_map(rng):
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    assert PieceModel.parse(
        make_model_file(rng, Algorithm.UNIGRAM) + normalizer_proto
    ).character_map
    assert_parity(
        make_model_file(rng, Algorithm.UNIGRAM)
        + normalizer_proto
        + field(3, field(3, 1) + field(4, 1) + field(5, 1)),
        rng,
    )


def test_parity_when_pieces_cross_word_boundaries(rng):
    assert_parity(make_model_file(rng, Algorithm.UNIGRAM, extra=["a▁b", "c▁"]), rng)


def test_parity_mismatch_is_flagged_and_reference_ids_are_returned(rng):
    # The converted unigram model matches the literal "<0x41>" as a byte piece when its characters are out of vocabulary.
    model_proto = make_model_file(rng, Algorithm.UNIGRAM, characters="▁abcthe")
    texts = ["the <0x41> a", "the a"]
    actual = Codec(model_proto).encode(pa.array(texts))
    assert actual.field("ids").to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
    assert actual.field("parity").to_pylist() == [False, True]


def test_rejects_corrupt_and_unsupported_models(path, rng):
    with pytest.raises(ValueError, match="damaged"):
        PieceModel.parse(Path(path).read_bytes()[:1001])
    with pytest.raises(ValueError, match="whole words"):
        PieceModel.parse(make_model_file(rng, Algorithm.WORD))


def test_column_encode_decode_round_trip(spark, path, rng):
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 100_000, "dd")]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", sentencepiece_codec.encode("text", path)["ids"]
    )
    actual = collect_by_id(
        encoded_df.select(
            "doc_id", sentencepiece_codec.decode("ids", path).alias("text")
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_decode_handles_null_and_out_of_range_ids(spark, path):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids ARRAY<INT>"
    )
    assert ids_df.select(sentencepiece_codec.decode(col("ids"), path)).collect() == [
        (None,),
        ("",),
        (" ⁇ " * 3,),
    ]


def test_sample_corpus_tokens_match_reference(
    spark, path, sample_dir, sample_documents
):
    reference = SentencePieceProcessor(model_file=path)
    for doc_id, row in collect_by_id(
        queries.sentencepiece_tokens(spark, sample_dir)
    ).items():
        ids = reference.encode(sample_documents[doc_id]["text"] or "")
        assert tuple(row.values()) == (doc_id, len(ids), ids, True, True)

"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from crashmart.llm import quality_rules, sentencepiece_codec
from crashmart.llm.documents import normalize_utf8, with_struct_fields
from crashmart.llm.embedding_dedup import find_near_duplicate_vectors
from crashmart.llm.language_id import train_language_identifier
from crashmart.llm.line_dedup import remove_repeated_lines
from crashmart.llm.packing import pack_documents
from crashmart.llm.quality_classifier import train_classifier
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.secret_scan import ACCESS_KEY, ASSIGNED, HEX, RANDOM, SecretScanner
from crashmart.llm.simhash import near_duplicate_groups
from crashmart.llm.suffix_dedup import remove_repeated_windows
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint

# Vocabulary files in the tokenizer directory.
RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def document_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts per kind, and a hash of the known-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("found", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    scanner = SecretScanner(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    scanned_df = _read_documents(spark, data_dir).select(
        "doc_id", scanner.spans("text", whole_matches=True).alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *map(count_spans, (ASSIGNED, ACCESS_KEY, HEX)),
        sha2(
            format_spans(F.filter("found", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        count_spans(RANDOM),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_input(spark, data_dir, "embeddings"), threshold=0.98
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with cross-library parity and round-trip checks."""
    encoded = sentencepiece_codec.encode(
        "text", resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return with_struct_fields(_read_documents(spark, data_dir), encoded).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "parity",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte windows and return per-document removal counts and a hash of the remaining text."""
    n_bytes = octet_length(normalize_utf8("text")).cast("bigint")
    return remove_repeated_windows(_read_documents(spark, data_dir), window=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and its language/source thresholds."""
    counts_df = quality_rules.with_text_counts(_read_documents(spark, data_dir))
    counts_df = checkpoint(
        counts_df.select("doc_id", "lang", "source", *quality_rules.COUNT_COLUMNS)
    )
    thresholds = quality_rules.compute_adaptive_thresholds(
        quality_rules.sketch_signals(counts_df)
    )
    return quality_rules.apply_quality_rules(counts_df, thresholds).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        concat_ws(",", "failed_signals").alias("failed_signals"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a 20% holdout set excluded from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _is_held_out())
    predictions_df = train_language_identifier(docs.filter("NOT held_out")).identify(
        docs
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_path, capacity=1024, end_id=0
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, with a 20% holdout set excluded from training."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _is_held_out().alias("held_out")
    )
    labels_df = read_input(spark, data_dir, "labels")
    classifier = train_classifier(
        docs.filter("NOT held_out"), labels_df, label_column="quality"
    )
    scored_df = docs.select(
        "doc_id", "held_out", classifier.chance("text", label=1).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= cutoff).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and return each document's text and removal counts."""
    n_exact, n_near = (
        size(name).cast("bigint") for name in ("exact_lines", "near_lines")
    )
    return remove_repeated_lines(_read_documents(spark, data_dir), max_edits=2).select(
        "doc_id",
        "n_lines",
        (n_exact + n_near).alias("n_removed"),
        n_exact.alias("n_exact"),
        n_near.alias("n_near"),
        "text",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups_df = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))

"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns and
update ``n_chars`` when the text changes. Stages require ``doc_id`` and ``text``, and the first also requires
``lang``; all three are nullable. Other columns pass through unchanged, and empty input produces empty output.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct

from crashmart.functions.names import quoted
from crashmart.llm.language_id import train_language_identifier
from crashmart.llm.line_dedup import remove_repeated_lines
from crashmart.llm.packing import pack_documents
from crashmart.llm.queries import BYTE_LEVEL_FILE, RANK_FILE
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.secret_scan import SecretScanner
from crashmart.llm.simhash import drop_near_duplicates
from crashmart.session import build_session
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels, then drop documents that match no language or have no letters."""
    return train_language_identifier(docs).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    filtered_df = deduped_df.filter(
        col("text").rlike(r"\S") | (size("exact_lines") + size("near_lines") == 0)
    )
    return _replace_text(filtered_df.select("row.*", "text"), col("text")).select(
        *map(quoted, docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within SimHash Hamming distance 2, keeping the earliest row of each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return _replace_text(
        docs, SecretScanner(resolve_tokenizer_path(RANK_FILE)).redacted("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence."""
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_LEVEL_FILE), capacity=1024, end_id=0
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``output/<stage name>``."""
    output = output or new_temp_path(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit("usage: corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER")
    run(build_session(), *sys.argv[1:])

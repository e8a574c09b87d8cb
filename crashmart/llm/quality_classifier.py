"""A text classifier based on learned subword embeddings (Joulin, Grave, Bojanowski and Mikolov 2016).

Words, word n-grams and character n-grams are hashed to rows of a shared embedding table. A document is represented
by the mean of its embeddings, with each n-gram type weighted equally, and a softmax layer maps that to label
probabilities. The embeddings and the output layer are trained with stochastic gradient descent.

Mean pooling cannot distinguish a text from ten copies of it. Word n-grams already seen in a text therefore share one
embedding per n-gram order, and those ending in a doubled word share another. This lets the model learn repetition
regardless of what is repeated.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, xxhash64

from crashmart.functions.names import ColumnOrName, as_column
from crashmart.llm import arrays
from crashmart.llm.documents import map_texts, normalize_utf8

_LONGEST_WORD_NGRAM = 3
_LONGEST_CHARACTER_NGRAM = 4
_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier with one ``embeddings`` row per hash bucket and one ``output`` and ``bias`` column per label."""

    labels: tuple[object, ...]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def chance(self, text: ColumnOrName, label: object) -> Column:
        """Return the predicted probability of ``label`` for each text, or 0 if the label was not seen in training.

        Null or empty text has no features, so its score depends only on the bias. Identical texts get identical scores.
        """
        if label not in self.labels:
            return lit(0.0)
        broadcast_model = SparkSession.active().sparkContext.broadcast(self.folded())
        label_index = self.labels.index(label)
        return map_texts(
            text,
            lambda texts: pa.array(
                broadcast_model.value.chances(texts)[:, label_index]
            ),
            "DOUBLE",
            _BLOCK_BYTES,
        )

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per label."""
        doc_embeddings = np.zeros((len(texts), len(self.output)))
        feature_groups = _hash_features(texts, len(self.embeddings))
        for bucket_ids, offsets in feature_groups:
            weights = 1 / len(feature_groups) / np.maximum(np.diff(offsets), 1)
            for dim, values in enumerate(self.embeddings.T):
                doc_embeddings[:, dim] += weights * arrays.sum_segments(
                    values.take(bucket_ids), offsets, np.float64
                )
        return _softmax(doc_embeddings @ self.output + self.bias)

    def folded(self) -> "SubwordClassifier":
        """Return an equivalent classifier for inference, with the output layer folded into the embeddings.

        This minimizes the embedding dimension: mean pooling commutes with the linear output layer, and softmax
        only needs logits relative to one reference label.
        """
        relative_logits = np.asfortranarray(
            self.embeddings @ (self.output[:, 1:] - self.output[:, :1])
        )
        return SubwordClassifier(
            self.labels, relative_logits, np.eye(len(self.labels))[1:], self.bias
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 5000,
    sample_bytes: int = 2**24,
    num_buckets: int = 2**19,
    dimensions: int = 8,
    updates: int = 15_000,
    learning_rate: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "label",
) -> SubwordClassifier:
    """Train on a uniform sample of the documents whose id has a non-null label. Null text is treated as empty.

    The sample contains whole texts, limited to ``sample_rows`` rows and ``sample_bytes`` in total. Rows are
    deduplicated on text and label so that duplicates cannot dominate it. Sampling uses a content hash, so the same
    rows produce the same classifier regardless of storage layout. With no labelled rows, the classifier has no labels.
    """
    texts = docs.select(as_column(id_column), normalize_utf8(text_column)).toDF(
        "id", "text"
    )
    valid_labels = (
        labels.select(as_column(id_column), as_column(label_column))
        .toDF("id", "label")
        .dropna()
    )
    train_texts, train_labels = _sample_labelled_texts(
        texts, valid_labels, sample_rows, sample_bytes, seed
    )
    classes = tuple(sorted(set(train_labels)))
    rng = np.random.default_rng(seed)
    model = SubwordClassifier(
        classes,
        embeddings=np.zeros((num_buckets, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (dimensions, len(classes))).astype(
            np.float32
        ),
        bias=np.zeros(len(classes), np.float32),
    )
    if classes:
        feature_bags = list(_build_feature_bags(train_texts, num_buckets))
        epochs = [
            rng.permutation(len(feature_bags))
            for _ in range(updates // len(feature_bags) + 1)
        ]
        lr_schedule = np.linspace(learning_rate, 0, updates, endpoint=False).tolist()
        for row, lr in zip(np.concatenate(epochs), lr_schedule, strict=False):
            _apply_sgd_step(
                model, *feature_bags[row], classes.index(train_labels[row]), lr
            )
    return model


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, byte_budget: int, seed: int
) -> tuple[pa.Array, list]:
    """Sample texts and their labels. Joins and samples on hashes and sizes, then fetches only the texts that fit."""
    texts = texts.withColumn("lot", xxhash64(lit(seed), "text"))
    sizes = texts.select("id", "lot", octet_length("text").alias("size")).join(
        labels, "id"
    )
    sampled = []
    for text_hash, label, size in (
        sizes.select("lot", "label", "size")
        .distinct()
        .sort("lot", "label")
        .take(max_rows)
    ):
        if size <= byte_budget:
            sampled.append((text_hash, label))
            byte_budget -= size
    hash_literals = ", ".join(f"{text_hash}L" for text_hash, _ in sampled) or "NULL"
    text_table = (
        texts.filter(f"lot IN ({hash_literals})")
        .select("lot", "text")
        .distinct()
        .toArrow()
    )
    row_indices = pc.index_in(
        pa.array([text_hash for text_hash, _ in sampled], pa.int64()), text_table["lot"]
    )
    return text_table["text"].take(row_indices).combine_chunks(), [
        label for _, label in sampled
    ]


def _apply_sgd_step(
    model: SubwordClassifier,
    bucket_ids: np.ndarray,
    weights: np.ndarray,
    target: int,
    lr: float,
) -> None:
    """Apply one in-place SGD update for a single document's cross-entropy loss.

    The embedding update is divided by the squared L2 norm of ``weights``, so the document embedding moves the same
    distance regardless of the number of features.
    """
    embeddings = model.embeddings.take(bucket_ids, axis=0)
    doc_embedding = weights @ embeddings
    error = _softmax(doc_embedding @ model.output + model.bias)
    error[target] -= 1
    if len(bucket_ids):
        model.embeddings[bucket_ids] = embeddings - np.outer(
            weights / (weights @ weights), lr * (model.output @ error)
        )
    scaled_error = lr / (1 + doc_embedding @ doc_embedding) * error
    model.output[:] -= np.outer(doc_embedding, scaled_error)
    model.bias[:] -= scaled_error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _build_feature_bags(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct bucket ids and their normalized feature weights."""
    for block in arrays.iter_blocks(texts, _BLOCK_BYTES):
        feature_groups = _hash_features(block, num_buckets)
        for row in range(len(block)):
            row_buckets = [
                bucket_ids[offsets[row] : offsets[row + 1]]
                for bucket_ids, offsets in feature_groups
            ]
            sizes = np.array(list(map(len, row_buckets)))
            codes, distinct_buckets = arrays.dictionary_encode(
                np.concatenate(row_buckets).astype(np.int32)
            )
            weights = np.bincount(
                codes, np.repeat(1 / len(feature_groups) / np.maximum(sizes, 1), sizes)
            )
            yield distinct_buckets.to_numpy(), weights.astype(np.float32)


def _hash_features(
    texts: pa.Array, num_buckets: int
) -> Sequence[tuple[np.ndarray, np.ndarray]]:
    """Return the flattened bucket ids and per-text offsets for each feature type."""
    words = arrays.tokenize_words(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(zlib.crc32, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    ngram_hashes = arrays.hash_uint64(word_hashes)
    text_ids = arrays.offsets_to_segment_ids(words.offsets).astype(np.uint64)
    feature_hashes = [(ngram_hashes, words.offsets)]
    is_doubled = word_hashes == arrays.lag_within_segments(
        word_hashes, words.offsets, 0
    )
    for order in range(2, _LONGEST_WORD_NGRAM + 1):
        ngram_hashes = arrays.hash_uint64(
            arrays.lag_within_segments(ngram_hashes, words.offsets, 1) + word_hashes
        )
        is_first = arrays.mark_run_starts(
            np.maximum.accumulate(arrays.dictionary_encode(ngram_hashes + text_ids)[0])
        )
        feature_ids = np.select(
            [is_doubled, is_first],
            [np.uint64(2 * order), ngram_hashes],
            np.uint64(2 * order + 1),
        )
        feature_hashes.append((arrays.hash_uint64(feature_ids), words.offsets))

    code_points, offsets = arrays.decode_code_points(texts)
    ngram_hashes = arrays.hash_uint64(code_points.astype(np.uint64))
    for _ in range(2, _LONGEST_CHARACTER_NGRAM + 1):
        ngram_hashes = arrays.hash_uint64(
            arrays.lag_within_segments(ngram_hashes, offsets, 0) + code_points
        )
        feature_hashes.append((ngram_hashes, offsets))
    return [
        (((values >> 32) * np.uint64(num_buckets) >> 32).view(np.int64), offsets)
        for values, offsets in feature_hashes
    ]

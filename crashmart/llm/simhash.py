"""Detect near-duplicate documents using SimHash fingerprints (Charikar 2002) and bit-sliced comparisons.

When split into ``r + 2`` blocks, fingerprints that differ in ``r`` bits match on at least two blocks (Manku, Jain and
Das Sarma 2007). Each distinct fingerprint is therefore assigned to one bucket per pair of blocks and compared only
within those buckets. Oversized buckets are split again the same way on the bits not yet in the bucket key, which
bounds the bucket size without missing any matching pair.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    map_from_entries,
    struct,
)

from crashmart.functions.names import ColumnOrName
from crashmart.llm.arrays import rebatch_by_key
from crashmart.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from crashmart.llm.documents import KEY, Corpus, map_texts
from crashmart.llm.graph import find_connected_components, build_spanning_edges
from crashmart.operators.columns import union_all
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import materialize
from crashmart.sources.workspace import checkpoint

_SHINGLE_SEED = 42
_SHINGLES_IN_MEMORY = 2**15


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the text's SimHash as a bigint. Each bit is set if it is set in over half of the XXH64 shingle hashes.

    Letters A to Z are lowercased, words are split on ASCII whitespace, and a shingle's words are joined with spaces.
    Repeated shingles count each time. Text with too few words forms one shingle; null text or no words returns 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        byte_strings = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                _compute_simhash(text.lower().split(), shingle_words)
                for text in byte_strings
            ],
            pa.int64(),
        )

    return map_texts(text, hash_batch, "BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints within Hamming distance ``radius`` are grouped transitively. Texts without words share the
    fingerprint 0, and repeated rows are treated like any other duplicates. Rows with a null id are grouped as usual;
    ``component_id`` is null only if all member ids are. ``bucket_rows`` caps the bucket size without affecting results.
    """
    corpus = Corpus(docs, id_column, text_column)
    fingerprints_df = checkpoint(
        docs.select(
            corpus.id.alias("id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    clusters_df = _cluster_fingerprints(
        fingerprints_df.withColumn("leader", col("id")), radius, bucket_rows
    ).filter("has_company")
    representatives_df = clusters_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    assignments_df = lookup(
        clusters_df.select("fingerprint", "component"),
        representatives_df,
        ["component"],
    )
    return lookup(fingerprints_df, assignments_df, ["fingerprint"], "left").select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("leader", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per group from :func:`near_duplicate_groups`, keeping the earliest document.

    If several rows share that document's id and text, an arbitrary one is kept.
    """
    corpus = Corpus(docs, id_column, text_column)
    fingerprints_df = corpus.keyed(
        fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    clusters_df = _cluster_fingerprints(
        fingerprints_df.withColumn("leader", struct(*KEY)), radius, bucket_rows
    )
    representatives_df = (
        clusters_df.groupBy("component")
        .agg(F.min("leader").alias("leader"))
        .select("leader.*")
    )
    deduped_df = (
        corpus.keyed(struct("*").alias("row"))
        .dropDuplicates(list(KEY))
        .join(representatives_df.hint("merge"), list(KEY))
    )
    return deduped_df.select("row.*")


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct fingerprints with the same connectivity as all pairs within ``radius``."""
    if radius < 0 or 2 ** (radius + 1) > bucket_rows:
        raise ValueError(
            "The radius cannot be negative, and a bucket must hold 2 ** (radius + 1) fingerprints"
        )
    finalized_dfs = []
    pending_df, masks = fingerprints_df.withColumn("open", lit(-1).cast("bigint")), [-1]
    while masks:
        submasks_json = json.dumps(
            [{"key": mask, "value": _split_mask(mask, radius)} for mask in masks]
        )
        submask_map = map_from_entries(
            from_json(
                lit(submasks_json), "ARRAY<STRUCT<key: BIGINT, value: ARRAY<BIGINT>>>"
            )
        )
        entries_df = pending_df.select(
            "fingerprint", explode(submask_map[col("open")]).alias("open")
        )
        entries_df = entries_df.withColumn(
            "bucket", expr("xxhash64(open, fingerprint & ~open)")
        )
        bucket_sizes_df = entries_df.groupBy("open", "bucket").count()
        oversized_buckets = materialize(
            bucket_sizes_df.filter(col("count") > bucket_rows).drop("count")
        )
        if not oversized_buckets.rows:
            finalized_dfs.append(entries_df)
            break
        finalized_dfs.append(
            lookup(entries_df, oversized_buckets, ["open", "bucket"], "anti")
        )
        pending_df = checkpoint(
            lookup(entries_df, oversized_buckets, ["open", "bucket"], "semi")
        )
        masks = [
            row.open for row in oversized_buckets.df.select("open").distinct().collect()
        ]

    buckets_df = (
        union_all(finalized_dfs)
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets_df.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a BIGINT, b BIGINT"
    )


def _cluster_fingerprints(df: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return each distinct fingerprint's minimum ``leader``, ``component``, and whether the component has multiple rows."""
    distinct_df = checkpoint(
        df.groupBy("fingerprint").agg(
            F.min("leader").alias("leader"), count("*").alias("rows")
        )
    )
    components = find_connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), radius, bucket_rows)
    )
    components = components.reduced_to(components.df.toDF("fingerprint", "component"))
    joined_df = lookup(
        distinct_df, components, ["fingerprint"], "left", has_hot_keys=False
    )
    has_duplicates = expr("rows > 1 OR component IS NOT NULL")
    return joined_df.withColumns(
        {
            "has_company": has_duplicates,
            "component": coalesce("component", "fingerprint"),
        }
    )


def _split_mask(mask: int, radius: int) -> list[int]:
    """Split a signed mask's set bits into ``radius + 2`` blocks and return every submask with two blocks cleared."""
    bit_values = [
        -(2**bit) if bit == BITS - 1 else 2**bit
        for bit in range(BITS)
        if mask >> bit & 1
    ]
    blocks = [sum(bit_values[start :: radius + 2]) for start in range(radius + 2)]
    return [mask - block_a - block_b for block_a, block_b in combinations(blocks, 2)]


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        for a, b in find_hamming_pairs(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            yield build_spanning_edges(fingerprints, a, b)


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_IN_MEMORY):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_IN_MEMORY]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )

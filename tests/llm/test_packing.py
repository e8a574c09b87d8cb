"""Test cached tokenization against the reference tokenizer and check sequence packing invariants."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crashmart.llm import queries
from crashmart.llm.arrays import unpack_binary_array, build_list_array
from crashmart.llm.byte_level import Encoder
from crashmart.llm.packing import (
    pack_balanced,
    pack_documents,
    build_padded_sequences,
    estimate_chunk_cost,
)
from crashmart.llm.runtime import resolve_tokenizer_path
from crashmart.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_LEVEL_FILE)


def reference_token_ids(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def assert_packed(chunks, ids_by_document, capacity):
    """Assert that chunks cover each document and sequence without gaps or overlaps, and return the sequence count."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        ids = ids_by_document[chunk.doc_id]
        expected = np.array(
            ids[chunk.start : chunk.start + chunk.length], "<u4"
        ).tobytes()
        assert chunk.length > 0 and chunk.doc_tokens == len(ids)
        assert (
            chunk.ids == expected
            if "ids" in chunk
            else chunk.ids_crc32 == zlib.crc32(expected)
        )
        by_document[chunk.doc_id].append((chunk.start, chunk.length))
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert {doc_id: tiled_length(parts) for doc_id, parts in by_document.items()} == {
        doc_id: len(ids) for doc_id, ids in ids_by_document.items()
    }
    assert max(map(tiled_length, by_sequence.values())) <= capacity
    return len(by_sequence)


def tiled_length(parts):
    starts, lengths = zip(*sorted(parts), strict=True)
    assert starts == (0, *accumulate(lengths[:-1]))
    return sum(lengths)


@pytest.mark.parametrize("name", [queries.BYTE_LEVEL_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(rng, name):
    fragments = [*" \n\t\r.,'!<|\u00a0\u2003\u3000\x85\x1c\u00adéж語😀19"]
    fragments += ["  ", "\n\n", "'s", "'ll", "the", "É", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)))
    for batch in (texts[:2000], texts[1000:], [""]):
        assert build_list_array(
            *encoder.encode(pa.array(batch))
        ).to_pylist() == reference_token_ids(resolve_tokenizer_path(name), batch)


def test_code_point_encoding_matches_reference_tokenizer(path):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x33000, 7)]
    texts = [
        "".join(f" t{chr(code_point)}he" for code_point in code_points[start::64])
        for start in range(64)
    ]
    assert build_list_array(
        *Encoder(Tokenizer.from_file(path)).encode(pa.array(texts))
    ).to_pylist() == reference_token_ids(path, texts)


def test_cache_eviction_does_not_change_token_ids(rng):
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words.to_pylist()],
        capacity_bytes=500,
    )
    for _ in range(10):
        data, offsets = unpack_binary_array(
            pa.array([generate_text(rng, 50), "", generate_text(rng, 50)])
        )
        ids, id_offsets = cache.encode(data, offsets, data == ord(" "))
        assert (ids.tolist(), id_offsets.tolist()) == (data.tolist(), offsets.tolist())


def test_assigns_chunk_to_lowest_cost_sequence_rather_than_shortest():
    # With sequences [7] and [4, 4], the second holds more tokens but has the lower cost (32 vs. 49).
    placements = {
        p.piece: (p.sequence, p.offset)
        for p in pack_balanced([7, 4, 4, 2], 12, model_width=0)
    }
    assert placements == {0: (0, 0), 1: (1, 0), 2: (1, 4), 3: (1, 8)}


def test_splits_chunk_when_no_sequence_has_enough_capacity():
    assert [tuple(placement) for placement in pack_balanced([7, 7, 6], 10, 768)][
        2:
    ] == [(2, 0, 3, 0, 7), (2, 3, 3, 1, 7)]


def test_balanced_packing_has_lower_cost_variance_than_concatenation(rng):
    lengths = [min(1024, round(rng.expovariate(1 / 150)) + 1) for _ in range(3000)]
    balanced_costs = Counter()
    concatenated_costs = Counter()
    for placement in pack_balanced(lengths, 1024, 64):
        balanced_costs[placement.sequence] += estimate_chunk_cost(placement.length, 64)
    boundaries = sorted({*accumulate(lengths), *range(0, sum(lengths), 1024)})
    for start, end in zip(boundaries, boundaries[1:], strict=False):
        concatenated_costs[start // 1024] += estimate_chunk_cost(end - start, 64)
    assert len(balanced_costs) == len(concatenated_costs)
    assert pstdev(balanced_costs.values()) < pstdev(concatenated_costs.values())


@pytest.mark.parametrize(
    ("capacity", "pool_bytes"), [(64, 2**22), (64, 30_000), (1, 2**22)]
)
def test_every_token_is_packed_exactly_once(spark, rng, path, capacity, pool_bytes):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, rng.randint(1, 60)) for _ in range(200)]
        + [generate_text(rng, 10_000), " a" * 63]
    )
    ids = {
        doc_id: [*token_ids, 0]
        for doc_id, token_ids in enumerate(
            reference_token_ids(path, [text or "" for text in texts])
        )
    }
    chunks_df = pack_documents(
        documents(spark, enumerate(texts)),
        path,
        capacity=capacity,
        pool_bytes=pool_bytes,
    )
    n_pools = math.ceil(
        sum(len((text or "").encode()) + 1 for text in texts) / pool_bytes
    )
    assert (
        assert_packed(chunks_df.collect(), ids, capacity)
        < sum(map(len, ids.values())) / capacity + n_pools
    )


def test_packing_is_independent_of_partitioning(spark, rng, path):
    rows = [
        (doc_id % 50 or None, generate_text(rng, doc_id % 7)) for doc_id in range(100)
    ] * 2
    layouts = [
        pack_documents(
            documents(spark, rows, n), path, capacity=16, pool_bytes=900
        ).collect()
        for n in (1, 5)
    ]
    assert Counter(layouts[0]) == Counter(layouts[1])
    assert sum(chunk.start == 0 for chunk in layouts[0]) == len(rows)


@pytest.mark.parametrize("doc_id", [5, None])
def test_heavily_duplicated_row_is_distributed_across_pools(spark, path, doc_id):
    text, n_copies, n_pools = " a" * 9, 600, 10
    docs = documents(spark, [(doc_id, text)] * n_copies, partitions=12)
    chunks = pack_documents(
        docs, path, capacity=16, pool_bytes=(len(text) + 1) * n_copies // n_pools
    ).collect()
    assert sum(chunk.length for chunk in chunks) == 10 * n_copies
    assert (
        max(Counter(chunk.sequence_id % n_pools for chunk in chunks).values())
        < len(chunks) / 2
    )


@pytest.mark.parametrize(("words", "padding"), [(2, 13), (3, 0), (15, 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, path, words, padding
):
    chunks_df = pack_documents(documents(spark, [(1, " a" * words)]), path, capacity=16)
    [sequence] = build_padded_sequences(chunks_df, capacity=16, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(path, [" a" * words])[0],
        0,
        *[9] * padding,
    ]
    assert sequence.lengths == [words + 1]


def test_packs_sample_corpus_with_high_utilization(
    spark, path, sample_dir, sample_documents
):
    encoded = reference_token_ids(
        path, [row["text"] or "" for row in sample_documents.values()]
    )
    ids = {
        doc_id: [*token_ids, 0]
        for doc_id, token_ids in zip(sample_documents, encoded, strict=True)
    }
    n_sequences = assert_packed(
        queries.packed_pieces(spark, sample_dir).collect(), ids, 1024
    )
    assert sum(map(len, ids.values())) > 0.99 * 1024 * n_sequences

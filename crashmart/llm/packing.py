"""Pack tokenized documents into training sequences with balanced compute cost and minimal padding.

With attention masked at document boundaries, the cost of a chunk of ``n`` tokens has a linear term for the dense
layers and a quadratic term for attention. Sequences of equal length can therefore differ in cost, and a training
step waits for its slowest sequence. Chunks are placed longest first, each in the lowest-cost sequence that fits it.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crashmart.llm import arrays
from crashmart.llm.byte_level import load_encoder
from crashmart.llm.documents import Corpus
from crashmart.llm.runtime import prepare_workers, get_shuffle_partitions
from crashmart.llm.word_cache import ID_BYTES
from crashmart.operators.columns import sum_or_zero
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize

_CHUNK_SCHEMA = "id BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
_BLOCK_BYTES = 2**22
# Limits how much data is packed at once, regardless of pool size.
_MAX_PACKING_BYTES = 2**25


class Placement(NamedTuple):
    """Assigns ``length`` tokens of chunk ``piece``, starting at token ``skipped``, to ``sequence`` at ``offset``."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    model_width: int = 768,
    pool_bytes: int = 2**22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the result into sequences of up to ``capacity`` tokens.

    Returns one row per chunk: the document id, the chunk's ``start`` and ``length`` within ``doc_tokens``, its
    token ``ids`` as little-endian uint32 values, and its assigned ``sequence_id`` and ``offset``.

    Chunks are hash-partitioned into pools of about ``pool_bytes`` of text. Each pool is packed independently into
    the fewest sequences possible, so its total padding is less than one sequence. Null or empty text yields only
    ``end_id``, and long text fills whole sequences first. Every row is packed, including duplicates and null ids.
    Ties in chunk length go to the lower document id, and ties in sequence cost go to the lower sequence id.
    The layout depends on input partitioning only when the rows sharing an id contain more text than one pool.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    prepare_workers(docs.sparkSession)
    corpus = Corpus(docs, id_column, text_column)
    texts = docs.select(corpus.id.alias("id"), corpus.text.alias("text"))
    total_bytes, hot_ids = _measure_size_and_skew(texts, pool_bytes)
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)

    def pack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_pool(batches, key[0].as_py(), num_pools, capacity, model_width)

    chunks = texts.mapInArrow(
        partial(
            _chunk_documents, path=tokenizer_path, capacity=capacity, end_id=end_id
        ),
        _CHUNK_SCHEMA,
    )
    # Salt hot ids with the partition id: nothing else distinguishes duplicate rows, and it is stable across retries.
    salt = when(col("is_hot"), spark_partition_id())
    pool_id = pmod(xxhash64("id", "start", "ids", salt), lit(num_pools)).cast("int")
    packed_df = (
        lookup(chunks, hot_ids, ["id"], "left", nulls_match=True)
        .select(*chunks.columns, pool_id.alias("pool"))
        .repartitionById(
            min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            pack, f"{_CHUNK_SCHEMA}, length BIGINT, sequence_id BIGINT, offset BIGINT"
        )
    )
    return packed_df.select(
        col("id").alias(id_column),
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    )


def build_padded_sequences(
    chunks: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the chunk ``lengths`` for the attention mask.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("tokens")
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(
        unpadded_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    ids = when(bit_count("tokens") == 1, unpadded_ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def estimate_chunk_cost(length: int, model_width: int) -> int:
    """Estimate relative FLOPs in a transformer layer: ``24 * width**2`` per token plus ``4 * width`` per token pair."""
    return length * (6 * model_width + length)


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int
) -> Iterator[Placement]:
    """Place chunks of up to ``capacity`` tokens, longest first, each in the lowest-cost sequence that fits it.

    Uses the minimum number of sequences for the total token count. A chunk that fits nowhere is split to fill the
    sequence with the most free space, and the remainder is requeued like any other chunk.
    """
    pending_chunks = [
        (-length, chunk_index, 0) for chunk_index, length in enumerate(lengths)
    ]
    heapq.heapify(pending_chunks)
    eligible_by_cost: list[tuple[int, int, int]] = []
    deferred_by_usage = [
        (0, 0, sequence_id) for sequence_id in range(math.ceil(sum(lengths) / capacity))
    ]
    while pending_chunks:
        neg_length, chunk_index, chunk_offset = heapq.heappop(pending_chunks)
        length = -neg_length
        while deferred_by_usage and deferred_by_usage[0][0] + length <= capacity:
            used_tokens, cost, sequence_id = heapq.heappop(deferred_by_usage)
            heapq.heappush(eligible_by_cost, (cost, sequence_id, used_tokens))
        if eligible_by_cost:
            cost, sequence_id, used_tokens = heapq.heappop(eligible_by_cost)
        else:
            used_tokens, cost, sequence_id = heapq.heappop(deferred_by_usage)
            free_tokens = capacity - used_tokens
            heapq.heappush(
                pending_chunks,
                (free_tokens - length, chunk_index, chunk_offset + free_tokens),
            )
            length = free_tokens
        yield Placement(chunk_index, chunk_offset, length, sequence_id, used_tokens)
        heapq.heappush(
            deferred_by_usage,
            (
                used_tokens + length,
                cost + estimate_chunk_cost(length, model_width),
                sequence_id,
            ),
        )


def _measure_size_and_skew(texts: DataFrame, pool_bytes: int) -> tuple[int, SizedTable]:
    """Return the total text size in bytes and the hot ids: those with multiple rows totaling over ``pool_bytes``."""
    sizes = texts.groupBy("id").agg(
        count("*").alias("rows"), F.sum(octet_length("text") + 1).alias("size")
    )
    is_hot = (col("rows") > 1) & (col("size") > pool_bytes)
    groups = sizes.groupBy(is_hot.alias("is_hot"), when(is_hot, col("id")).alias("id"))
    totals = materialize(
        groups.agg(F.sum("size").alias("size")), text_bytes=sum_or_zero(col("size"))
    )
    return totals.metrics["text_bytes"], totals.reduced_to(
        totals.df.filter("is_hot").drop("size")
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into chunks of ``capacity`` tokens. The last chunk may be shorter."""
    for batch in batches:
        row_offset = 0
        for texts in arrays.iter_blocks(batch["text"], _BLOCK_BYTES):
            ids, offsets = load_encoder(path).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = (token_counts - 1) // capacity + 1
            row_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            starts = capacity * arrays.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_offset + row_indices),
                    "start": starts,
                    "doc_tokens": token_counts[row_indices],
                    "ids": arrays.build_binary_array(
                        ids.view(np.uint8),
                        ID_BYTES * arrays.lengths_to_offsets(lengths),
                    ),
                }
            )
            row_offset += len(texts)


def _pack_pool(
    batches: Iterator[pa.RecordBatch],
    pool_id: int,
    num_pools: int,
    capacity: int,
    model_width: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one pool. Sequence ids are ``pool_id + i * num_pools``, so they are unique without coordination."""
    num_sequences = 0
    for batch in _rebatch_by_size(batches):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("id", "start", "doc_tokens", "ids")]
        )
        data, offsets = arrays.unpack_binary_array(batch["ids"])
        lengths = (np.diff(offsets) // ID_BYTES).tolist()
        placements = Placement(
            *np.array(
                sorted(pack_balanced(lengths, capacity, model_width)), np.int64
            ).T.copy()
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(placements.piece),
                "start": batch["start"].to_numpy()[placements.piece]
                + placements.skipped,
                "doc_tokens": batch["doc_tokens"].take(placements.piece),
                "ids": arrays.build_binary_array(
                    data, ID_BYTES * arrays.lengths_to_offsets(placements.length)
                ),
                "length": placements.length,
                "sequence_id": pool_id
                + num_pools * (num_sequences + placements.sequence),
                "offset": placements.offset,
            }
        )
        num_sequences += int(placements.sequence.max()) + 1


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _MAX_PACKING_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)

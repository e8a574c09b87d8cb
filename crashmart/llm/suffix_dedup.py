"""Exact substring deduplication using a depth-limited suffix array.

Sorting suffixes by their first ``window`` bytes makes equal windows adjacent. To distribute the sort, windows
are partitioned by *anchor*, the minimum hash of their short substrings (a minimizer). Equal windows have equal
anchors, and consecutive windows usually share one, so they are shuffled together as a single *span* of text.

1. Count anchors, without shuffling text, to find candidate spans that may contain a duplicate.
2. Extract the candidate spans and deduplicate them, keeping the earliest copy.
3. Radix sort each anchor's suffixes to find the first occurrence of each distinct window.
4. Mark all other windows in the candidate spans as duplicates and remove the bytes they cover.

Hashes are only used for partitioning. Equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from crashmart.llm import arrays
from crashmart.llm.documents import KEY, Corpus, map_values
from crashmart.llm.runtime import (
    prepare_workers,
    get_shuffle_partitions,
    write_staging_table,
)
from crashmart.llm.suffix_sort import sort_suffixes
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import materialize
from crashmart.sources.workspace import checkpoint, scratch_folder

_POSITION_SCHEMA = "doc BIGINT, variant BIGINT, start INT"
_RESULT_SCHEMA = (
    "STRUCT<spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept: BINARY>"
)

# Periodic text can keep the same anchor indefinitely, so spans are capped at this many windows.
_MAX_WINDOWS = 128
# Compute anchors for this many windows at a time so that the hashes fit in the CPU cache.
_SLICE_WINDOWS = 2**15
# Buckets with at most this many spans are too small to cause a straggler task.
_MIN_HOT_BUCKET_SIZE = 256


def remove_repeated_windows(
    docs: DataFrame,
    *,
    window: int = 100,
    bucket_stretches: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in an earlier document, or at a lower offset in the same one. Windows may overlap, never cross
    documents, and are matched against the original input. Adds ``spans``, the maximal removed byte ranges
    (``start``, exclusive ``end``), and ``kept``, the remaining bytes, which may include partial characters at a cut.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document, not as
    duplicates; null ids sort last. An anchor with more than ``bucket_stretches`` distinct spans is partitioned
    by individual window to reduce skew, which does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one byte")
    spark = docs.sparkSession
    prepare_workers(spark)
    corpus = Corpus(docs, id_column, text_column)
    texts = corpus.keyed(corpus.text.alias("text"))
    with scratch_folder(spark) as staging_dir:
        candidates = write_staging_table(
            _find_candidate_spans(texts, window), staging_dir
        )
        spans = write_staging_table(
            _deduplicate_spans(_extract_span_content(texts, candidates, window)),
            staging_dir,
        )
        first_occurrences = _find_first_occurrences(
            _split_hot_anchors(spans, window, bucket_stretches), window
        )
        boundaries = checkpoint(
            write_staging_table(
                _find_duplicate_boundaries(candidates, first_occurrences), staging_dir
            )
        )
    remove_spans = partial(_remove_duplicate_spans, window=window)
    return corpus.annotated(
        boundaries,
        lambda row: map_values(remove_spans, _RESULT_SCHEMA, corpus.text, row["edges"]),
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Collect into ``stretches`` each document's spans whose anchor occurs more than once in the corpus.

    Only one occurrence per batch needs to be counted across batches. The rest are already known to be shared
    and are salted, so that an anchor present in every document does not skew one partition.
    """
    schema = f"anchor BIGINT, {_POSITION_SCHEMA}, windows INT, is_shared BOOLEAN, is_delegate BOOLEAN"
    spans = texts.mapInArrow(partial(_split_into_spans, window=window), schema)
    by_salted_anchor = Window.partitionBy(
        "anchor", when(~col("is_delegate"), F.hash(*KEY))
    )
    candidates = spans.withColumn("peers", count("*").over(by_salted_anchor)).filter(
        "is_shared OR peers > 1"
    )
    return candidates.groupBy(*KEY).agg(
        collect_set(struct("start", "windows", "anchor")).alias("stretches")
    )


def _extract_span_content(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.unpack_binary_array(batch["text"])
            spans, span_offsets = arrays.unpack_list_array(batch["stretches"])
            all_rows = arrays.offsets_to_segment_ids(span_offsets)
            for start in range(0, len(spans), 2**13):
                chunk, rows = (
                    spans[start : start + 2**13],
                    all_rows[start : start + 2**13],
                )
                lengths = chunk.field("windows").to_numpy() + (window - 1)
                content = data[
                    arrays.concat_ranges(
                        offsets[rows] + chunk.field("start").to_numpy(), lengths
                    )
                ]
                yield pa.record_batch(
                    {
                        "anchor": chunk.field("anchor"),
                        "content": arrays.build_binary_array(
                            content, arrays.lengths_to_offsets(lengths)
                        ),
                        **{name: batch[name].take(rows) for name in KEY},
                        "start": chunk.field("start"),
                    }
                )

    return texts.join(candidates.hint("merge"), list(KEY)).mapInArrow(
        extract_spans, f"anchor BIGINT, content BINARY, {_POSITION_SCHEMA}"
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    earliest = F.min(struct(*KEY, "start")).alias("place")
    return (
        spans.groupBy("anchor", "content")
        .agg(earliest)
        .select("anchor", "content", "place.*")
    )


def _split_hot_anchors(
    spans: DataFrame, window: int, bucket_stretches: int
) -> DataFrame:
    """Reduce skew by splitting the spans of hot anchors into single windows, each keyed by its content hash."""
    avg_partition_rows = spans.count() // get_shuffle_partitions(spans.sparkSession)
    threshold = min(bucket_stretches, max(_MIN_HOT_BUCKET_SIZE, avg_partition_rows))
    hot_anchors = materialize(
        spans.groupBy("anchor")
        .count()
        .filter(col("count") > threshold)
        .select("anchor")
    )
    if not hot_anchors.rows:
        return spans
    shifts = explode(sequence(lit(0), length("content") - window)).alias("shift")
    windows = (
        lookup(spans, hot_anchors, ["anchor"], "semi")
        .select("*", shifts)
        .withColumns(
            {
                "content": expr(f"substring(content, shift + 1, {window})"),
                "start": expr("start + shift"),
            }
        )
        .withColumn("anchor", xxhash64("content"))
    )
    return lookup(spans, hot_anchors, ["anchor"], "anti").unionByName(
        _deduplicate_spans(windows)
    )


def _find_first_occurrences(spans: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_earliest_windows(buckets, window)
            for buckets in arrays.rebatch_by_key(batches, "anchor")
        )

    return (
        spans.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_partition, f"{_POSITION_SCHEMA}, windows INT")
    )


def _find_duplicate_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each document's sorted ``edges``: alternating start and end offsets of runs of duplicate windows."""

    def symmetric_difference(left: Column, right: Column) -> Column:
        return concat(array_except(left, right), array_except(right, left))

    def get_edges(runs: Column) -> Column:
        return symmetric_difference(
            runs["start"],
            zip_with(runs["start"], runs["windows"], lambda start, n: start + n),
        )

    first_edges = first_occurrences.groupBy(*KEY).agg(
        get_edges(collect_list(struct("start", "windows"))).alias("original")
    )
    joined = candidates.select(*KEY, get_edges(col("stretches")).alias("suspect")).join(
        first_edges, list(KEY), "left"
    )
    duplicate_edges = symmetric_difference(
        col("suspect"), coalesce("original", array())
    )
    return joined.select(*KEY, sort_array(duplicate_edges).alias("edges"))


def _split_into_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group each document's windows into spans. Span boundaries do not depend on other documents."""
    for batch in batches:
        data, offsets = arrays.unpack_binary_array(batch["text"])
        if len(data) < window:
            continue
        changes, anchors = _find_anchor_changes(data, window)
        last_windows = offsets[1:] - window
        starts = np.union1d(changes, offsets[offsets < len(data)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts <= last_windows[rows]
        starts, rows = starts[in_bounds], rows[in_bounds]
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
        codes, _ = arrays.dictionary_encode(anchors)
        is_shared = np.bincount(codes)[codes] > 1

        runs = np.flatnonzero(
            arrays.mark_run_starts(anchors) | arrays.mark_run_starts(rows)
        )
        ends = np.minimum(
            np.append(starts[runs], len(data))[1:], last_windows[rows[runs]] + 1
        )
        span_counts = (ends - starts[runs] - 1) // _MAX_WINDOWS + 1
        runs, ends = np.repeat(runs, span_counts), np.repeat(ends, span_counts)
        starts = starts[runs] + _MAX_WINDOWS * arrays.concat_ranges(
            np.zeros_like(span_counts), span_counts
        )
        yield pa.record_batch(
            {
                "anchor": anchors[runs].view(np.int64),
                **{name: batch[name].take(rows[runs]) for name in KEY},
                "start": (starts - offsets[rows[runs]]).astype(np.int32),
                "windows": np.minimum(ends - starts, _MAX_WINDOWS).astype(np.int32),
                "is_shared": is_shared[runs],
                "is_delegate": arrays.mark_run_starts(
                    np.maximum.accumulate(codes[runs])
                ),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the corresponding anchor hashes."""
    anchor_bytes = 1 << max(0, (window // 2).bit_length() - 1)
    hashes_per_window = window - anchor_bytes + 1
    changes, anchors, prev_position = [], [], -1
    for slice_start in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        hashes = data[slice_start : slice_start + _SLICE_WINDOWS + window - 1].astype(
            np.uint64
        )
        for level in range(anchor_bytes.bit_length() - 1):
            hashes = arrays.hash_uint64(hashes[: -(2**level)]) + hashes[2**level :]
        hashes = arrays.hash_uint64(hashes)

        # Pack the position into the low 32 bits so that ties resolve to the leftmost minimum hash.
        minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, hashes_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        windows = np.flatnonzero(arrays.mark_run_starts(minima))
        positions = minima[windows].astype(np.uint32).astype(np.int64)
        is_new = slice_start + positions != prev_position
        changes.append(slice_start + windows[is_new])
        anchors.append(hashes[positions[is_new]])
        prev_position = slice_start + positions[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _find_earliest_windows(spans: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Sort the suffixes of complete anchor buckets and return the runs of first-occurrence windows."""
    spans = spans.sort_by([(name, "ascending") for name in ("anchor", *KEY, "start")])
    data, offsets = arrays.unpack_binary_array(spans["content"])
    window_counts = np.diff(offsets) - (window - 1)
    suffixes = arrays.concat_ranges(offsets[:-1], window_counts)
    order, is_group_start = sort_suffixes(
        data, suffixes, np.repeat(spans["anchor"].to_numpy(), window_counts), window
    )

    # The sort is stable and its input is in corpus order, so each group starts with its earliest occurrence.
    earliest = np.sort(order[is_group_start])
    rows = np.repeat(np.arange(len(window_counts)), window_counts)[earliest]
    runs = np.flatnonzero(
        arrays.mark_run_starts(rows)
        | arrays.mark_run_starts(earliest - np.arange(len(earliest)))
    )
    rows = rows[runs]
    starts = spans["start"].to_numpy()[rows] + suffixes[earliest[runs]] - offsets[rows]
    return pa.record_batch(
        {
            **{name: spans[name].take(rows) for name in KEY},
            "start": starts.astype(np.int32),
            "windows": np.diff(runs, append=len(earliest)).astype(np.int32),
        }
    )


def _remove_duplicate_spans(texts: pa.Array, edges: pa.Array, window: int) -> pa.Array:
    """Expand runs of duplicate windows to the byte ranges they cover, and remove those ranges."""
    data, offsets = arrays.unpack_binary_array(texts)
    positions, edge_offsets = arrays.unpack_list_array(edges)
    starts, ends = positions.to_numpy().astype(np.int64).reshape(-1, 2).T + [
        [0],
        [window - 1],
    ]
    rows = arrays.offsets_to_segment_ids(edge_offsets // 2)
    is_span_start = arrays.mark_run_starts(rows) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    bounds = np.column_stack([starts, ends]) + offsets[rows, None]
    segment_lengths = np.diff(bounds.ravel(), prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return arrays.build_struct_array(
        spans=arrays.build_list_array(
            arrays.build_struct_array(start=starts, end=ends), span_offsets
        ),
        kept=arrays.build_binary_array(
            retained_bytes,
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
    )

"""Near-duplicate vector detection using sorted random-projection LSH (Charikar 2002).

1. Exact duplicates are collapsed into one weighted point.
2. Each pass hashes every point to a 63-bit code using random hyperplanes, sorts each label's points by code, and
   compares each point with a fixed window of following points. Similar vectors share long code prefixes.
3. Verified pairs from all passes are merged into connected components. Passes repeat until these converge.
4. The window size caps the neighbours found per point, so neighbours are then counted exactly within each component:
   by the triangle inequality in its core, and by tiled matrix products elsewhere. Pairs are never emitted as rows.
"""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from crashmart.functions.names import as_column
from crashmart.llm import arrays
from crashmart.llm.documents import map_values
from crashmart.llm.graph import find_connected_components, build_spanning_edges
from crashmart.llm.runtime import prepare_workers
from crashmart.operators.columns import sum_or_zero, union_all
from crashmart.operators.joins import lookup
from crashmart.operators.ordering import add_row_number
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.workspace import checkpoint

_CODE_BITS = 63
# Each sorted pass is split into blocks of this many windows, plus one window of overlap with the next block.
_WINDOWS_PER_BLOCK = 4
# A component of up to _TILE_POINTS points is a single tile. For larger ones, partition size and count both grow,
# with the size capped at _MOST_PART_POINTS to fit in a task's memory.
_TILE_POINTS, _MOST_PART_POINTS = 128, 8192
_ROUNDING_MARGIN = 1e-9
_MAX_DOT_PRODUCTS = 2**21


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    window: int = 128,
    miss_rate: float = 1e-5,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Match vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows it matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own). Pairs below the threshold
    never match. The number of passes is chosen so that an isolated pair at the threshold is missed with probability
    ``miss_rate``, assuming the other vectors in the largest label are uniformly distributed. Each label gets extra
    passes while its rate of new matches suggests that a larger fraction is still missing. A matching pair that is
    already transitively connected is never missed.

    A row has no matches if its label is null, or if its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions never match. Duplicate rows match each other. A row with a null id
    is matched as usual but is never ``kept``.
    """
    if not 0 < threshold <= 1 or window < 1:
        raise ValueError(
            "The threshold must lie above 0 and not above 1, and the window must be positive"
        )
    prepare_workers(vectors.sparkSession)
    rows = vectors.select(
        *map(as_column, (id_column, label_column, vector_column))
    ).toDF("id", "label", "vector")
    rows = rows.withColumn("point", when(_is_valid_vector(), _vector_digest()))
    points = _deduplicate_vectors(rows)
    components = _find_components(points, threshold, window, miss_rate, seed)

    near_duplicates = _count_neighbours(
        checkpoint(lookup(points, components, ["node"], has_hot_keys=False)), threshold
    )
    exact_duplicates = lookup(
        points.filter("weight > 1"), components, ["node"], "anti", has_hot_keys=False
    )
    exact_duplicates = exact_duplicates.selectExpr(
        "point", "weight - 1 AS n_links", "id AS component_id"
    )
    duplicates = near_duplicates.unionByName(exact_duplicates)
    component_id = coalesce("component_id", "id")
    return lookup(rows.select("id", "point"), duplicates, ["point"], "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def estimate_num_passes(
    num_points: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Estimate the number of LSH passes needed to achieve ``miss_rate``.

    A pair collides if its codes share enough leading bits to narrow the candidates to half a window.
    """
    if num_points <= window + 1:
        return 1
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = min(0.9, bit_match_prob ** math.log2(2 * num_points / window))
    return max(1, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)))


def _is_valid_vector() -> Column:
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return isnotnull("label") & is_finite & exists("vector", lambda x: x != 0)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector to use as the deduplication key."""
    return concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), "label", "vector")) for salt in range(2))
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per point with its minimum ``id``, its row count as ``weight`` and a graph ``node`` id."""
    agg_exprs = (
        "first(label) AS label",
        "first(vector) AS vector",
        "min(id) AS id",
        "count(*) AS weight",
    )
    points = df.filter("point IS NOT NULL").groupBy("point").agg(*map(expr, agg_exprs))
    return checkpoint(
        points.withColumns(
            {"size": size("vector"), "node": monotonically_increasing_id()}
        )
    )


def _find_components(
    points: DataFrame, threshold: float, window: int, miss_rate: float, seed: int
) -> SizedTable:
    """Find connected components iteratively, running several LSH passes per iteration.

    Two iterations suffice for uniformly distributed vectors. In dense regions, true neighbours can fall outside the
    window and each iteration finds only some of the remaining edges, so each label is searched until it converges.
    """
    group_keys = ["label", "size"]
    sizes = materialize(
        points.groupBy(*group_keys).count(), largest=zeroifnull(F.max("count"))
    )
    passes = estimate_num_passes(
        sizes.metrics["largest"], threshold, window, math.sqrt(miss_rate)
    )
    components = find_connected_components(
        _find_window_edges(points, passes, window, threshold, seed)
    )
    if sizes.metrics["largest"] <= window + 1:
        return components
    history = sizes.df.filter(col("count") > window + 1).select(
        *group_keys, array().cast("array<long>").alias("totals")
    )
    while True:
        non_roots = components.reduced_to(components.df.filter("node != component"))
        with_components = lookup(
            points, non_roots, ["node"], "left", has_hot_keys=False
        )
        totals = with_components.groupBy(*group_keys).agg(
            count("component").alias("total")
        )
        history = history.join(totals, group_keys).select(
            *group_keys, array_append("totals", col("total")).alias("totals")
        )
        unconverged = materialize(
            history.filter(~_has_converged(col("totals"), miss_rate))
        )
        if not unconverged.rows:
            return components
        history, seed = unconverged.df, seed + 1
        active_points = lookup(
            points,
            unconverged.reduced_to(history.select(*group_keys)),
            group_keys,
            "semi",
        )
        components = find_connected_components(
            union_all(
                [
                    _find_window_edges(active_points, passes, window, threshold, seed),
                    non_roots.df.toDF("a", "b"),
                ]
            )
        )


def _has_converged(totals: Column, miss_rate: float) -> Column:
    """Check whether a label has converged, given its cumulative count of merged points after each iteration.

    Gains decay geometrically, so the last two estimate how many merges remain. The first iteration is excluded: it
    finds all the easy matches, and a large cluster of near-duplicates would make the next gain look negligible.
    """
    first, third_last, second_last, last = (
        try_element_at(totals, lit(index)) for index in (1, -3, -2, -1)
    )
    last_gain = last - second_last
    previous_gain = second_last - third_last
    within_tolerance = last_gain**2 <= miss_rate * (last - first) * (
        previous_gain - last_gain
    )
    return coalesce((last_gain == 0) | within_tolerance, lit(False))


def _find_window_edges(
    points: DataFrame, passes: int, window: int, threshold: float, seed: int
) -> DataFrame:
    """Return spanning edges for the verified pairs from all passes.

    Only the codes are sorted, not the vectors. Blocks are assigned by rank to avoid skew when vectors cluster.
    Ties between equal codes are broken differently in each pass.
    """

    def find_edges(block: pa.Table) -> pa.Table:
        return pa.table(_find_block_edges(block.sort_by("rank"), window, threshold))

    partition_keys = ["pass", "label", "size"]
    codes = map_values(
        partial(_compute_lsh_codes, passes=passes, seed=seed),
        "ARRAY<BIGINT>",
        col("vector"),
    )
    with_codes = points.withColumn("codes", codes)
    entries = with_codes.select(
        "node", "point", "label", "size", posexplode("codes").alias("pass", "code")
    )
    entries = entries.withColumn("point", xxhash64(lit(seed), "pass", "point"))
    rank = col("rank") - 1
    block_size = _WINDOWS_PER_BLOCK * window
    block_ids = array(
        floor(rank / block_size), floor(greatest(rank - window, lit(0)) / block_size)
    )
    ranked = add_row_number(entries, partition_keys, ["code", "point"], "rank").select(
        "node", *partition_keys, "rank"
    )
    with_vectors = ranked.join(points.select("node", "vector").hint("merge"), "node")
    with_blocks = with_vectors.withColumn("block", explode(array_distinct(block_ids)))
    return with_blocks.groupBy(*partition_keys, "block").applyInArrow(
        find_edges, "a BIGINT, b BIGINT"
    )


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Count each component member's neighbours, returning ``point``, ``n_links`` and ``component_id``.

    A component's core and fringe (non-core) points are hash-partitioned separately. Each pair of partitions is
    compared in one tile. Core-to-core pairs are skipped because core points are known to match each other.
    """

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_neighbours(tile, threshold)

    def get_num_partitions(num_points: Column) -> Column:
        return ceil(
            greatest(sqrt(num_points / _TILE_POINTS), num_points / _MOST_PART_POINTS)
        )

    members = checkpoint(_with_core_flag(members, threshold))
    in_core = col("in_core")
    component_stats = members.groupBy("component").agg(
        F.min("id").alias("component_id"),
        F.sum(when(in_core, col("weight"))).alias("core_weight"),
        get_num_partitions(count_if(~in_core)).alias("fringe_parts"),
        get_num_partitions(count_if(in_core)).alias("core_parts"),
    )
    members = lookup(members, component_stats, ["component"])
    partitioned = members.filter("fringe_parts > 0").selectExpr(
        *("component", "point", "weight", "vector"),
        "IF(in_core, fringe_parts + pmod(hash(point), core_parts), pmod(hash(point), fringe_parts)) AS part",
        "explode(sequence(0, fringe_parts + IF(in_core, 0, core_parts) - 1)) AS other",
    )
    tiles = partitioned.withColumn("tile", sort_array(array("part", "other"))).groupBy(
        "component", "tile"
    )
    core_counts = members.selectExpr(
        "point", "component_id", "IF(in_core, core_weight, 0) AS reached"
    )
    return (
        union_all(
            [
                core_counts,
                tiles.applyInArrow(count_tile, "point STRING, reached BIGINT"),
            ]
        )
        .groupBy("point")
        .agg(
            (F.sum("reached") - 1).alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``in_core``, flagging points within half the threshold angle of their component's mean direction.

    Any two core points match by the triangle inequality, so a tight cluster is processed in linear time.
    """

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    normalized = members.withColumn(
        "direction", map_values(_normalize_vectors, "ARRAY<DOUBLE>", col("vector"))
    )
    centroids = (
        normalized.select("component", posexplode("direction"))
        .groupBy("component", "pos")
        .agg(avg("col").alias("x"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "x")))["x"].alias("mean"))
    )
    centroids = materialize(centroids, values=sum_or_zero(size("mean")))
    centroids = replace(
        centroids, bytes=centroids.bytes + 8 * centroids.metrics["values"]
    )
    centroid = col("mean")
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    in_core = dot(col("direction"), centroid) > min_cosine * sqrt(
        dot(centroid, centroid)
    )
    return (
        lookup(normalized, centroids, ["component"])
        .withColumn("in_core", in_core)
        .drop("direction", "mean")
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    values, offsets = arrays.unpack_list_array(vectors)
    values = values.to_numpy().astype(np.float64)
    segment_ids = arrays.offsets_to_segment_ids(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[segment_ids]
    return arrays.build_list_array(
        values
        / np.sqrt(arrays.sum_segments(values**2, offsets, np.float64))[segment_ids],
        offsets,
    )


def _compute_lsh_codes(vectors: pa.Array, passes: int, seed: int) -> pa.Array:
    """Compute one LSH code per vector and pass.

    The first hyperplane sets the most significant bit, so numeric order matches lexicographic order.
    """
    codes = np.zeros((len(vectors), passes), np.int64)
    dims = np.diff(arrays.unpack_list_array(vectors)[1])
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = _to_scaled_matrix(vectors.take(rows))
        rng = np.random.default_rng([seed, dim])
        for pass_index in range(passes):
            sign_bits = matrix @ rng.standard_normal((dim, _CODE_BITS)) > 0
            codes[rows, pass_index] = sign_bits @ (1 << np.arange(_CODE_BITS)[::-1])
    return arrays.build_list_array(codes.ravel(), passes * np.arange(len(vectors) + 1))


def _find_block_edges(block: pa.Table, window: int, threshold: float) -> pa.RecordBatch:
    matrix = _to_scaled_matrix(block["vector"].combine_chunks())
    pairs = []
    for start in range(0, len(matrix), window):
        is_match = (
            _cosine_similarities(
                matrix[start : start + window], matrix[start : start + 2 * window]
            )
            >= threshold
        )
        pairs.append(start + np.argwhere(np.tril(np.triu(is_match, 1), window)))
    return build_spanning_edges(block["node"].to_numpy(), *np.concatenate(pairs).T)


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    """Sum the weights of each point's matches in its ``other`` partition, including self-matches."""
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    weights = tile["weight"].to_numpy()
    partitions = tile["part"].to_numpy()
    target_partitions = tile["other"].to_numpy()
    neighbour_counts = np.zeros(len(matrix), np.int64)
    for target in np.unique(target_partitions):
        queries = np.flatnonzero(target_partitions == target)
        candidates = np.flatnonzero(partitions == target)
        for rows in np.array_split(
            queries, 1 + len(queries) * len(candidates) // _MAX_DOT_PRODUCTS
        ):
            is_match = (
                _cosine_similarities(matrix[rows], matrix[candidates]) >= threshold
            ) | (rows[:, None] == candidates)
            neighbour_counts[rows] = is_match @ weights[candidates]
    return pa.table({"point": tile["point"], "reached": neighbour_counts})


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.vecdot(left, left), np.vecdot(right, right)))
    )

"""Near-duplicate detection without pairwise comparison.

Two records that differ in one position become equal once that position is removed. Records sharing such a
leave-one-out signature are linked to the one with the lowest id, so the number of edges grows linearly rather
than quadratically. The edges (``a``, ``b``) form the same connected components as all similar pairs would.

Signatures are compared as SHA-256 digests. The shorter hashes are only blocking keys that rule out non-matches,
so a collision among them adds a little work but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lag,
    lead,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from crashmart.functions.names import as_column
from crashmart.operators.joins import lookup
from crashmart.operators.partitioning import partition_by_key
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.workspace import checkpoint

_CELLS_PER_BLOCK = 64
_BUCKET_COLUMNS = ("half_hash", "block")


def link_texts_one_edit_apart(
    texts: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return edges between distinct strings that differ by one inserted, deleted or substituted code point.

    Generating every single-character deletion would be quadratic in string length. Instead, segments of about
    sqrt(length) characters are removed first. A segment is only expanded into single-character deletions if
    another string matches everything outside it.
    """
    segments = _hash_without_segments(
        texts.select(
            as_column(id_column).alias("node"), as_column(text_column).alias("text")
        )
    )
    hash_groups = segments.groupBy("rest").agg(
        expr("count(*) > 1 AND bool_or(shortfall = 0) AS is_shared")
    )
    candidates = lookup(
        segments, hash_groups.filter("is_shared").select("rest"), ["rest"], "semi"
    )
    # The shorter string of a pair needs no deletion: it already equals the longer one minus a character.
    remainder = expr(
        "IF(shortfall = 0, concat(left(text, place), substring(text, place + 2)), text)"
    )
    signature = _digest(concat_ws(":", col("place").cast("string"), remainder))
    by_position = candidates.withColumn(
        "place", expr("explode(sequence(start, stop - 1))")
    )
    signatures = checkpoint(by_position.select("node", signature.alias("signature")))
    shared_signatures = (
        signatures.groupBy("signature").agg(*_group_aggs()).filter("members > 1")
    )
    return _link_to_min_node(signatures, shared_signatures, ["signature"])


def link_near_duplicate_rows(
    df: DataFrame,
    id_column: str,
    position_column: str,
    tolerance: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return edges between rows whose integer positions are within ``tolerance`` and that differ in at most one column.

    Comparisons are null-safe. Rows that differ in one column agree on the half of the columns that excludes it,
    so each row is shuffled once per half, into a bucket of nearby rows sharing that half. Signatures are computed
    and compared within each bucket. They are only shuffled themselves if the bucket is too large for one task.
    """
    position = as_column(position_column)
    cell_width = lit(tolerance + 1)
    values = [as_column(name).cast("string") for name in columns]
    halves = [array(*values[half::2]).cast("ARRAY<STRING>") for half in (0, 1)]
    nodes = df.filter(position.isNotNull()).select(
        as_column(id_column).alias("node"),
        position.alias("position"),
        call_function("div", position - pmod(position, cell_width), cell_width).alias(
            "cell"
        ),
        # Serialize each half to one string to avoid shuffling an array's per-element offsets and padding.
        array(*map(to_json, halves)).alias("halves"),
        array(*(xxhash64(lit(half), halves[half]) for half in (0, 1))).alias(
            "half_hashes"
        ),
    )
    ordinary, hot = partition_by_key(_assign_buckets(nodes), _BUCKET_COLUMNS)
    edges = _link_by_sorting(ordinary, tolerance)
    return edges if hot is None else edges.union(_link_by_cells(hot, tolerance))


def _hash_without_segments(texts: DataFrame) -> DataFrame:
    """For each segment from ``start`` to ``stop``, compute ``rest``: a hash of the string without that segment.

    Segments are generated for the string's actual length, and again (``shortfall`` 1) assuming that one
    character was deleted from the segment.
    """
    return (
        texts.selectExpr("*", "explode(array(0, 1)) AS shortfall")
        .selectExpr("*", "length(text) + shortfall AS size")
        .filter("size > 0")
        .selectExpr("*", "int(ceil(sqrt(size))) AS width")
        .selectExpr("*", "explode(sequence(0, size - 1, width)) AS start")
        .selectExpr("*", "least(start + width, size) AS stop")
        .selectExpr(
            "*",
            "xxhash64(size, start, left(text, start), substr(text, stop - shortfall + 1)) AS rest",
        )
    )


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Emit each row once per ``half`` of its columns, with the hash of that half and its ``block`` of cells.

    A block's last cell also belongs to the next block, so rows in adjacent cells always share a block.
    """
    blocks_expr = (
        f"sequence(cell div {_CELLS_PER_BLOCK}, (cell + 1) div {_CELLS_PER_BLOCK})"
    )
    return nodes.selectExpr("*", f"explode({blocks_expr}) AS block").selectExpr(
        "*", "posexplode(half_hashes) AS (half, half_hash)"
    )


def _link_by_sorting(bucketed: DataFrame, tolerance: int) -> DataFrame:
    """Link the rows of each ``run``: consecutive rows with the same signature and gaps of at most ``tolerance``.

    Every window partition lies within a bucket, so all windows reuse the same shuffle.
    """
    key = ["signature", *_BUCKET_COLUMNS]
    matched = _filter_rows_with_neighbours(
        _compute_signatures(
            _filter_rows_with_neighbours(bucketed, _BUCKET_COLUMNS, tolerance)
        ),
        key,
        tolerance,
    )
    run_start = F.max(when(~col("follows"), col("position"))).over(
        Window.partitionBy(*key).orderBy("position")
    )
    min_node = F.min("node").over(Window.partitionBy(*key, "run"))
    return matched.withColumn("run", run_start).select(
        col("node").alias("a"), min_node.alias("b")
    )


def _filter_rows_with_neighbours(
    df: DataFrame, key: Sequence[str], tolerance: int
) -> DataFrame:
    """Keep rows with a same-key neighbour within ``tolerance``, flagging whether each row ``follows`` one."""
    position = col("position")
    window = Window.partitionBy(*key).orderBy("position")
    gaps = {
        "follows": position - lag(position).over(window),
        "precedes": lead(position).over(window) - position,
    }
    flagged = df.withColumns(
        {name: coalesce(gap <= tolerance, lit(False)) for name, gap in gaps.items()}
    )
    return flagged.filter("follows OR precedes")


def _link_by_cells(bucketed: DataFrame, tolerance: int) -> DataFrame:
    """Link rows using aggregations instead of windows, so no single task has to process an entire bucket.

    Cells have width ``tolerance + 1``, so all rows with the same signature and cell are linked.
    Adjacent cells are linked if their closest rows are within the tolerance.
    """
    signatures = checkpoint(_compute_signatures(bucketed))
    position_bounds = (
        F.min("position").alias("earliest"),
        F.max("position").alias("latest"),
    )
    key = ["signature", "cell"]
    cells = materialize(signatures.groupBy(*key).agg(*_group_aggs(), *position_bounds))
    next_cells = cells.df.selectExpr(
        "signature", "cell - 1 AS cell", "lowest AS b", "earliest AS next_position"
    )
    adjacent_cells = lookup(
        cells.df, cells.reduced_to(next_cells), key, has_hot_keys=False
    )
    cross_cell_edges = adjacent_cells.filter(
        expr("next_position - latest") <= tolerance
    )
    same_cell_edges = _link_to_min_node(
        signatures, cells.reduced_to(cells.df.filter("members > 1")), key
    )
    return same_cell_edges.union(cross_cell_edges.select("lowest", "b"))


def _compute_signatures(candidates: DataFrame) -> DataFrame:
    """Compute a leave-one-out row signature for each column in the half that was not used for bucketing."""
    other_half_expr = "from_json(halves[1 - half], 'ARRAY<STRING>')"
    remainder_expr = "concat(array(shared), slice(other, 1, place), slice(other, place + 2, size(other)))"
    return (
        candidates.selectExpr(
            "* EXCEPT (halves)", "halves[half] AS shared", f"{other_half_expr} AS other"
        )
        .selectExpr("*", "posexplode(other) AS (place, left_out)")
        .withColumn(
            "signature", _digest(to_json(struct("half", "place", expr(remainder_expr))))
        )
        .select("node", "position", "cell", "signature", *_BUCKET_COLUMNS)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _group_aggs() -> tuple[Column, Column]:
    return F.min("node").alias("lowest"), count("*").alias("members")


def _link_to_min_node(
    signatures: DataFrame, groups: DataFrame | SizedTable, key: Sequence[str]
) -> DataFrame:
    return lookup(signatures, groups, key).selectExpr("node AS a", "lowest AS b")

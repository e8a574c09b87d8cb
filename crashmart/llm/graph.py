"""Connected components of the sparse graphs produced by near-duplicate detection."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from crashmart.llm.arrays import dictionary_encode, hash_uint64
from crashmart.llm.runtime import prepare_workers
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.session import get_rows_per_task

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_IN_MEMORY = 64


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def build_spanning_edges(
    node_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as indices into ``node_ids``, to a forest of ``a``, ``b`` edges with the same components."""
    roots = label_components(src, dst, len(node_ids))
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch({"a": node_ids[non_roots], "b": node_ids[roots[non_roots]]})


def find_connected_components(edges: DataFrame) -> SizedTable:
    """Map each ``node`` in the bigint edge list ``a``, ``b`` to the representative node of its ``component``.

    In each iteration, every task contracts its local edges, leaving only edges between roots that share a node
    across tasks. Roots are chosen by a hash reseeded per iteration, so even long chains shrink geometrically.
    """
    spark = edges.sparkSession
    prepare_workers(spark)
    remaining = materialize(edges.select("a", "b"))
    mappings: list[SizedTable] = []
    while remaining.rows or not mappings:
        num_tasks = max(1, math.ceil(remaining.rows / get_rows_per_task(spark)))
        contract = partial(_find_local_roots, seed=len(mappings))
        star_edges = materialize(
            remaining.df.coalesce(num_tasks).mapInArrow(
                contract, "a BIGINT, b BIGINT, rank BIGINT"
            )
        )
        node_roots = star_edges.df.groupBy(col("a").alias("node")).agg(
            min_by("b", "rank").alias("component")
        )
        mappings.append(materialize(node_roots))
        if mappings[-1].rows == star_edges.rows:
            break
        remaining = materialize(_contract_edges(star_edges.df, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping.df,
            components.reduced_to(components.df.toDF("component", "final")),
            ["component"],
            "left",
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node ``a`` to the node ``b`` with the lowest ``rank`` in its local connected component."""
    for block in batched(batches, _BATCHES_IN_MEMORY):
        edges = pa.concat_batches(block)
        endpoints, nodes = dictionary_encode(pa.concat_arrays([edges["a"], edges["b"]]))
        ranks = hash_uint64(
            hash_uint64(nodes.to_numpy().view(np.uint64)) + np.uint64(seed)
        )
        ranks = hash_uint64(ranks).view(np.int64)
        order = np.argsort(ranks)
        roots = label_components(
            *np.argsort(order)[endpoints].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {
                "a": nodes.take(order),
                "b": nodes.take(order[roots]),
                "rank": ranks[order[roots]],
            }
        )


def _contract_edges(edges: DataFrame, mapping: SizedTable) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            mapping.reduced_to(mapping.df.toDF(endpoint, f"new_{endpoint}")),
            [endpoint],
        )
    cross_component_edges = edges.filter("new_a != new_b")
    return cross_component_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()

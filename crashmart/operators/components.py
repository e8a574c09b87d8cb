"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize


def connected_components(edges: DataFrame) -> SizedTable:
    """Return each connected ``node`` and its ``component``, given edges between bigint nodes ``a`` and ``b``.

    A component's ID is one of its node IDs. Each iteration merges every node into its lowest-hash neighbour.
    The hash is reseeded per iteration, so the graph shrinks by a constant fraction each time and even a long
    chain converges in a logarithmic number of iterations. Adjacency lists are never collected.
    """
    remaining_edges = materialize(_deduplicate_edges(edges))
    mappings: list[SizedTable] = []
    while remaining_edges.rows or not mappings:
        mappings.append(
            materialize(
                _find_min_hash_neighbours(remaining_edges.df, seed=len(mappings))
            )
        )
        remaining_edges = materialize(_contract_edges(remaining_edges.df, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.reduced_to(components.df.toDF("component", "final"))
        joined_df = lookup(mapping.df, final_labels, ["component"], "left")
        components = mapping.reduced_to(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return materialize(components.df)


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``component``: the lowest-hash node among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("hash"),
    )
    return endpoints.groupBy("node").agg(min_by("candidate", "hash").alias("component"))


def _contract_edges(edges: DataFrame, mapping: SizedTable) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            mapping.reduced_to(mapping.df.toDF(endpoint, f"new_{endpoint}")),
            [endpoint],
        )
    return _deduplicate_edges(edges.selectExpr("new_a AS a", "new_b AS b"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

"""Anomaly detection for reports whose values are individually plausible but rarely co-occur.

The model is a Chow-Liu tree: the spanning tree over columns that maximizes mutual information. A report's
negative log-likelihood decomposes into the ``rarity`` of its individual values and the ``conflict`` between
related values. Conflict captures anomalies that univariate outlier checks miss.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    element_at,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from crashmart.functions.text import normalize_upper
from crashmart.operators.association import Pair, pair_frequencies
from crashmart.operators.duplicates import count_occurrences
from crashmart.operators.joins import lookup
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.schema import CATEGORY_COLUMNS, COUNT_COLUMNS
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint

COLUMNS = (*CATEGORY_COLUMNS, *COUNT_COLUMNS)

# Values with fewer reports than this are too rare to estimate associations, so the tree pools them into one level.
# Rarity is still computed per value.
_MIN_REPORTS_PER_LEVEL = 5

_VALUES = ("i", "j", "a", "b")
_LEVELS = ("i", "j", "level_a", "level_b")


def score_reports(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``rarity``, ``conflict``, their sum ``surprise`` (all in nats), and ``oddest_pair`` for each ``id``.

    A positive conflict means that the report's related values co-occur less often than expected by chance.
    Rarity uses each value's own frequency, however low. Nulls do not contribute to either score.
    """
    encoded = checkpoint(
        reports.select(
            "id",
            monotonically_increasing_id().alias("_row"),
            *map(_hash_label, columns),
        )
    )
    values = encoded.select(posexplode(array(*columns)).alias("i", "a")).filter(
        "a IS NOT NULL"
    )
    level = when(col("n") >= _MIN_REPORTS_PER_LEVEL, col("a")).otherwise(0)
    labels = materialize(
        count_occurrences(values, ["i", "a"], "n").withColumn("level", level)
    )
    stats_df = labels.df.groupBy("i").agg(
        F.sum("n").cast("double"), expr("double(count_if(level != 0) + 1)")
    )
    stats = {i: counts for i, *counts in stats_df.collect()}
    non_null_counts, level_counts = map(
        list, zip(*(stats.get(i, (0.0, 1.0)) for i in range(len(columns))), strict=True)
    )

    pairs = _with_levels(checkpoint(pair_frequencies(encoded, columns)), labels)
    cells = _compute_smoothed_pmi(pairs, level_counts)
    mutual_info = (
        cells.df.groupBy("i", "j").agg(F.round(F.sum("information"), 12)).collect()
    )
    default_weights = dict.fromkeys(combinations(range(len(columns)), 2), 0.0)
    tree = _build_max_spanning_tree(
        default_weights | {(i, j): nats for i, j, nats in mutual_info}
    )

    in_tree = (col("i") * len(columns) + col("j")).isin(
        [i * len(columns) + j for i, j in tree]
    )
    pmi_df = lookup(
        pairs.filter(in_tree), cells.reduced_to(cells.df.filter(in_tree)), _LEVELS
    )
    rarity_df = labels.df.select(
        "i", "i", "a", "a", log(lit(non_null_counts)[col("i")] / col("n"))
    )
    return _compute_scores(
        encoded,
        columns,
        tree,
        pmi_df.select(*_VALUES, (-col("lift")).alias("nats")).union(rarity_df),
    )


def unusual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each typed report's combination of labels and counts."""
    return score_reports(read_input(spark, data_dir, "typed_accidents"), COLUMNS)


def _hash_label(column: str) -> Column:
    """Return a 64-bit hash of the trimmed, uppercased label, preserving nulls."""
    label = normalize_upper(col(column).cast("string"))
    return when(isnotnull(column), xxhash64(label)).alias(column)


def _with_levels(pairs: DataFrame, labels: SizedTable) -> DataFrame:
    for index_column, value_column in (("i", "a"), ("j", "b")):
        levels = labels.df.select("i", "a", "level").toDF(
            index_column, value_column, f"level_{value_column}"
        )
        pairs = lookup(pairs, labels.reduced_to(levels), [index_column, value_column])
    return pairs


def _compute_smoothed_pmi(pairs: DataFrame, level_counts: list[float]) -> SizedTable:
    """Compute pointwise mutual information (``lift``) and the MI contribution (``information``) per level pair.

    Each joint distribution is smoothed with one pseudocount per level, distributed as if the columns were independent.
    The contribution of unseen combinations is derived from the marginals, so only observed pairs need rows.
    """
    cells = materialize(pairs.groupBy(*_LEVELS).agg(F.sum("frequency").alias("n")))
    with_marginals = cells.df
    for name, key in {
        "n_a": ["i", "j", "level_a"],
        "n_b": ["i", "j", "level_b"],
        "total": ["i", "j"],
    }.items():
        with_marginals = lookup(
            with_marginals,
            cells.reduced_to(cells.df.groupBy(*key).agg(F.sum("n").alias(name))),
            key,
        )

    n, n_a, n_b, total = map(col, ("n", "n_a", "n_b", "total"))
    levels_a, levels_b = (lit(level_counts)[col(index_column)] for index_column in "ij")
    prior_weight = greatest(levels_a, levels_b) / (total + greatest(levels_a, levels_b))
    prior_a = (n_a + 0.5) / (total + levels_a / 2)
    prior_b = (n_b + 0.5) / (total + levels_b / 2)

    def smooth(count: Column, prior: Column) -> Column:
        return (1 - prior_weight) * count / total + prior_weight * prior

    p_ab = smooth(n, prior_a * prior_b)
    p_a = smooth(n_a, prior_a)
    p_b = smooth(n_b, prior_b)
    pmi = log(p_ab / (p_a * p_b))
    p_unseen = prior_weight * prior_a * prior_b
    # Mutual information if every combination were unseen, allocated to the observed cells by count.
    baseline_info = (prior_weight * n) * (
        prior_a * log(prior_weight * prior_a / p_a) / n_a
        + prior_b * log(prior_weight * prior_b / p_b) / n_b
        - log(prior_weight) / total
    )
    mutual_info = p_ab * pmi - p_unseen * log(p_unseen / (p_a * p_b)) + baseline_info
    return materialize(
        with_marginals.select(
            *_LEVELS, pmi.alias("lift"), mutual_info.alias("information")
        )
    )


def _build_max_spanning_tree(mutual_info: Mapping[Pair, float]) -> list[Pair]:
    """Build the spanning tree over columns that maximizes mutual information, using Prim's algorithm."""
    visited, tree = {0}, []
    while crossing_edges := [
        (i, j) for i, j in mutual_info if (i in visited) != (j in visited)
    ]:
        tree.append(max(crossing_edges, key=mutual_info.get))
        visited.update(tree[-1])
    return tree


def _compute_scores(
    encoded: DataFrame, columns: Sequence[str], tree: Sequence[Pair], costs: DataFrame
) -> DataFrame:
    """Sum each report's ``nats`` from ``costs``, where a value's rarity is keyed by the value paired with itself."""
    terms = [*tree, *((i, i) for i in range(len(columns)))]
    indices = arrays_zip(
        lit(list(range(len(terms)))),
        *(lit(list(side)) for side in zip(*terms, strict=True)),
    )
    values = (
        encoded.select("id", "_row", array(*columns).alias("codes"))
        .select("*", inline(indices).alias("term", "i", "j"))
        .selectExpr("id", "_row", "term", "i", "j", "codes[i] AS a", "codes[j] AS b")
    )
    nats_columns = [f"nats_{term}" for term in range(len(terms))]
    term_aggs = (
        expr(f"zeroifnull(max(IF(term = {term}, nats, NULL))) AS {name}")
        for term, name in enumerate(nats_columns)
    )
    pair_names = lit([f"{columns[i]} & {columns[j]}" for i, j in tree])
    max_conflict_position = array_position("conflicts", array_max("conflicts")).cast(
        "int"
    )
    return (
        lookup(values, costs, _VALUES, "left")
        .groupBy("id", "_row")
        .agg(*term_aggs)
        .withColumns(
            {
                "conflicts": array(*nats_columns[: len(tree)]),
                "rarity": _sum_array(array(*nats_columns[len(tree) :])),
            }
        )
        .withColumn("conflict", _sum_array(col("conflicts")))
        .select(
            "id",
            expr("rarity + conflict AS surprise"),
            "rarity",
            "conflict",
            element_at(pair_names, max_conflict_position).alias("oddest_pair"),
            array_max("conflicts").alias("oddest_conflict"),
        )
    )


def _sum_array(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)

"""Association measures between columns: correlation, PCA, Cramér's V and functional dependencies."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    try_divide,
)

from crashmart.functions.names import quoted
from crashmart.operators.columns import (
    ColumnFunction,
    select_as_doubles,
    project,
    rewrite,
    create_small_dataframe,
    sum_measures,
)
from crashmart.operators.duplicates import count_occurrences
from crashmart.operators.joins import lookup
from crashmart.operators.ordering import add_running_totals
from crashmart.operators.sizing import materialize
from crashmart.sources.workspace import checkpoint

# A pair of column indices.
type Pair = tuple[int, int]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered column pair, over the ``n`` rows where both are present.

    ``r`` is null if either column is constant on those rows. Scans once and shuffles only per-pair aggregates.
    """
    indices = range(len(columns))
    correlations = (
        _explode_value_pairs(
            select_as_doubles(df, columns),
            columns,
            list(combinations_with_replacement(indices, 2)),
        )
        .groupBy("i", "j")
        .agg(
            expr("count(*) AS n"),
            expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS r"),
        )
        .withColumn(
            "r",
            expr(
                "IF(both_vary AND NOT isnan(r), IF(i = j OR abs(r) > 1, sign(r), r), NULL)"
            ),
        )
        .drop("both_vary")
    )
    return _expand_symmetric_report(
        correlations, columns, list(product(indices, repeat=2))
    ).fillna(0, ["n"])


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` for each pair of numeric columns, over the ``n`` rows where both are present.

    Ranks come from each pair's contingency table, which avoids sorting the input rows. Ties get their
    average rank. ``rho`` is null if either column is constant on those rows.
    """
    pair_counts = materialize(pair_frequencies(select_as_doubles(df, columns), columns))
    with_ranks = pair_counts.df
    for side in ("a", "b"):
        marginal = pair_counts.reduced_to(
            pair_counts.df.groupBy("i", "j", side).agg(*sum_measures("frequency"))
        )
        centred_rank = expr("running_total - (frequency + group_total) / 2").alias(
            f"rank_{side}"
        )
        ranks = add_running_totals(
            marginal, ["i", "j"], [side], col("frequency")
        ).select("i", "j", side, centred_rank)
        with_ranks = lookup(with_ranks, pair_counts.reduced_to(ranks), ["i", "j", side])
    denominator = expr(
        "sqrt(sum(frequency * rank_a * rank_a) * sum(frequency * rank_b * rank_b))"
    )
    rho = try_divide(expr("sum(frequency * rank_a * rank_b)"), denominator)
    correlations = with_ranks.groupBy("i", "j").agg(
        F.sum("frequency").alias("n"), rho.alias("rho")
    )
    return _expand_symmetric_report(
        correlations, columns, _column_index_pairs(columns)
    ).fillna(0, ["n"])


def principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the correlation matrix, excluding incomplete rows and constant columns.

    Each vector's sign is chosen so that its largest-magnitude loading is positive.
    """
    complete_df = project(df, columns).dropna()
    r = {
        (pair.column_a, pair.column_b): pair.r
        for pair in correlation_matrix(complete_df, columns).collect()
    }
    non_constant = [name for name in columns if r[name, name] is not None]
    matrix = np.array([[r[a, b] for b in non_constant] for a in non_constant]).reshape(
        len(non_constant), len(non_constant)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    rows = []
    for component in range(1, min(num_components, len(non_constant)) + 1):
        eigenvalue, vector = float(eigenvalues[-component]), eigenvectors[:, -component]
        sign = np.sign(vector[np.abs(vector).round(12).argmax()])
        rows += [
            (
                component,
                name,
                float(sign * loading),
                eigenvalue,
                eigenvalue / len(non_constant),
            )
            for name, loading in zip(non_constant, vector, strict=True)
        ]
    schema = "component BIGINT, column_name STRING, loading DOUBLE, eigenvalue DOUBLE, explained_share DOUBLE"
    return create_small_dataframe(df.sparkSession, rows, schema)


def pair_frequencies(
    df: DataFrame, columns: Sequence[str], level_of: ColumnFunction | None = None
) -> DataFrame:
    """Build contingency tables for all column pairs in a single scan. The columns must share a type.

    Each row holds the column indices ``i < j``, their non-null values ``a`` and ``b``, and the ``frequency``
    of that combination. Duplicate rows are pre-aggregated before being exploded into column pairs.
    ``level_of`` maps values to category levels and is applied after aggregation rather than to every row.
    """
    value_pairs = _explode_value_pairs(
        count_occurrences(df, columns, "_copies"),
        columns,
        _column_index_pairs(columns),
        keep=["_copies"],
    )
    pair_counts = value_pairs.groupBy("i", "j", "a", "b").agg(
        F.sum("_copies").alias("frequency")
    )
    if level_of is None:
        return pair_counts
    return (
        rewrite(pair_counts, ["a", "b"], level_of)
        .groupBy("i", "j", "a", "b")
        .agg(*sum_measures("frequency"))
    )


def cramers_v(
    df: DataFrame, columns: Sequence[str], level_of: ColumnFunction | None = None
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each categorical column pair (``column_a < column_b``).

    Uses chi-square = n * (sum(observed^2 / (row total * column total)) - 1). Unobserved combinations add
    nothing to the sum, so high-cardinality columns never need a dense contingency table.
    """
    columns = sorted(columns)
    pair_counts = materialize(pair_frequencies(df, columns, level_of))
    with_marginals = pair_counts.df
    for side in ("a", "b"):
        marginal = pair_counts.df.groupBy("i", "j", side).agg(
            F.sum("frequency").alias(f"total_{side}"), count("*").alias(f"cells_{side}")
        )
        with_marginals = lookup(
            with_marginals, pair_counts.reduced_to(marginal), ["i", "j", side]
        )
    pair_stats = (
        with_marginals.groupBy("i", "j")
        .agg(
            expr("sum(frequency) AS n"),
            expr("bigint(round(sum(1 / cells_a))) AS levels_a"),
            expr("bigint(round(sum(1 / cells_b))) AS levels_b"),
            expr(
                "greatest(sum(frequency / total_a * frequency / total_b) - 1, 0) AS phi_square"
            ),
        )
        .withColumn("freedom", expr("nullif(least(levels_a, levels_b) - 1, 0)"))
        .withColumn("chi_square", expr("IF(freedom IS NULL, NULL, n * phi_square)"))
        .withColumn("cramers_v", expr("sqrt(phi_square / freedom)"))
        .drop("phi_square", "freedom")
    )
    return _expand_symmetric_report(
        pair_stats, columns, _column_index_pairs(columns)
    ).fillna(0, ["n", "levels_a", "levels_b"])


def measure_functional_dependencies(
    df: DataFrame, columns: Sequence[str], level_of: ColumnFunction | None = None
) -> DataFrame:
    """Measure how well each categorical column (``determinant``) predicts every other column (``dependent``).

    Of the ``n`` rows with both values, ``exceptions`` counts those that differ from the dependent's mode for their
    determinant value. ``strength`` is the proportional reduction in prediction error (Goodman and Kruskal's
    lambda), or null for a constant dependent. Pairs that are never both non-null are omitted.
    """
    both_directions = expr(
        "stack(2, i, j, a, b, j, i, b, a) AS (determinant, dependent, given, outcome)"
    )
    pair_counts = checkpoint(
        pair_frequencies(df, columns, level_of).select(both_directions, "frequency")
    )
    pair_keys = ["determinant", "dependent"]
    error_count = F.sum("frequency") - F.max("frequency")
    conditional_errors = pair_counts.groupBy(*pair_keys, "given").agg(
        error_count.alias("exceptions")
    )
    return (
        pair_counts.groupBy(*pair_keys, "outcome")
        .agg(*sum_measures("frequency"))
        .groupBy(*pair_keys)
        .agg(F.sum("frequency").alias("n"), error_count.alias("blind_errors"))
        .join(
            conditional_errors.groupBy(*pair_keys).agg(*sum_measures("exceptions")),
            pair_keys,
        )
        .withColumns({name: get(lit(list(columns)), name) for name in pair_keys})
        .selectExpr(
            *pair_keys,
            "n",
            "exceptions",
            "1 - try_divide(exceptions, blind_errors) AS strength",
        )
    )


def _column_index_pairs(columns: Sequence[str]) -> list[Pair]:
    return list(combinations(range(len(columns)), 2))


def _explode_value_pairs(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[Pair],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per column index pair ``i``, ``j`` with non-null values ``a`` and ``b``."""
    index_pairs = arrays_zip(lit([i for i, _ in pairs]), lit([j for _, j in pairs]))
    return (
        df.select(array(*map(quoted, columns)).alias("cells"), *keep)
        .select("*", inline(index_pairs).alias("i", "j"))
        .selectExpr("i", "j", "cells[i] AS a", "cells[j] AS b", *keep)
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )


def _expand_symmetric_report(
    pair_stats: DataFrame, columns: Sequence[str], pairs: Sequence[Pair]
) -> DataFrame:
    """Label ``pairs`` with column names and left join symmetric statistics stored at most once per ``i <= j``."""
    named_pairs = ((columns[a], columns[b], min(a, b), max(a, b)) for a, b in pairs)
    pairs_df = create_small_dataframe(
        pair_stats.sparkSession,
        named_pairs,
        "column_a STRING, column_b STRING, i INT, j INT",
    )
    return pairs_df.join(broadcast(pair_stats), ["i", "j"], "left").drop("i", "j")

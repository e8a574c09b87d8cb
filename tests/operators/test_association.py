import numpy as np
import pandas as pd
import pytest

from crashmart.operators import association
from crashmart.operators.columns import create_small_dataframe


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1, 2, 0.1, None),
        (2, 1, 0.1, None),
        (3, None, 0.1, 5),
        (10, 7, 0.1, None),
        (None, 3, 0.1, None),
    ]
    columns = ["a", "b", "constant", "single"]
    df = create_small_dataframe(
        spark, rows, "a INT, b BIGINT, constant DOUBLE, single INT"
    ).repartition(3)
    pdf = pd.DataFrame(rows, columns=columns, dtype=float)
    matrix = association.correlation_matrix(df, columns).collect()
    assert len(matrix) == 16
    for col_a, col_b, n, r in matrix:
        assert n == len(pdf[[col_a, col_b]].dropna())
        assert r == (
            pytest.approx(pdf[col_a].corr(pdf[col_b]))
            if {col_a, col_b} <= {"a", "b"}
            else None
        )


def test_pca_returns_sign_normalized_eigenvectors_ignoring_incomplete_rows_and_constant_columns(
    spark,
):
    values = np.random.default_rng(3).normal(size=(50, 3)) @ [
        [1, 0.8, 0],
        [0, 1, -0.5],
        [0, 0, 1],
    ]
    rows = [*((*row, 1.0) for row in values.tolist()), (None, 99.0, 99.0, 2.0)]
    df = create_small_dataframe(
        spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, constant DOUBLE"
    )
    components = association.principal_components(df, df.columns).toPandas()
    correlations = np.corrcoef(values.T)
    eigenvalues = sorted(np.linalg.eigvalsh(correlations), reverse=True)
    assert list(components.column_name) == ["a", "b", "c"] * 3
    for (_, component), eigenvalue in zip(
        components.groupby("component"), eigenvalues, strict=True
    ):
        vector = component.loading.to_numpy()
        assert correlations @ vector == pytest.approx(eigenvalue * vector)
        assert (vector @ vector, vector.max()) == pytest.approx(
            (1, np.abs(vector).max())
        )
        assert list(component.explained_share) == pytest.approx([eigenvalue / 3] * 3)


@pytest.mark.usefixtures("either_route")
def test_chi_square_includes_zero_count_cells(spark):
    rng = np.random.default_rng(4)
    rows = [
        (f"a{a}", f"b{(a + rng.integers(3)) % 6}", "same", None)
        for a in rng.integers(0, 5, 120)
    ]
    df = create_small_dataframe(
        spark,
        [*rows, ("lone", None, None, None)],
        "a STRING, b STRING, c STRING, d STRING",
    )
    result = {
        row[:2]: row[2:]
        for row in association.cramers_v(df, ["d", "c", "b", "a"]).collect()
    }
    observed = pd.crosstab(
        pd.Series(row[0] for row in rows), pd.Series(row[1] for row in rows)
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 120
    chi_square = ((observed - expected) ** 2 / expected).sum()
    assert len(result) == 6
    assert result["a", "b"] == pytest.approx(
        (120, 5, 6, chi_square, np.sqrt(chi_square / 120 / 4))
    )
    assert result["a", "c"] == (120, 5, 1, None, None)
    assert result["a", "d"] == (0, 0, 0, None, None)

import numpy as np
import pytest

from crashmart.operators import distributions
from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.frequencies import quantiles, value_frequencies
from crashmart.operators.impute import impute
from crashmart.operators.statistics import describe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def frequencies(spark):
    rows = [(value, 5, None) for value in (1, 2, 3, 4, 100, None)]
    return value_frequencies(
        create_small_dataframe(spark, rows, "x INT, constant INT, empty INT"),
        ["x", "constant", "empty"],
    )


@pytest.mark.usefixtures("either_route")
def test_quantiles_interpolate_between_repeated_values(spark):
    values = [*np.random.default_rng(1).integers(0, 60, 101).tolist(), *[17] * 51]
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p95": 0.95,
        "highest": 1.0,
    }
    frequencies_df = value_frequencies(
        create_small_dataframe(spark, zip(values), "x BIGINT"), ["x"]
    )
    _, n, *actual = quantiles(frequencies_df, ["column_name"], probabilities).first()
    assert (n, actual) == (
        len(values),
        pytest.approx(np.quantile(values, list(probabilities.values()))),
    )


@pytest.mark.usefixtures("either_route")
def test_describe_matches_numpy_across_distributions(spark):
    rng = np.random.default_rng(2)
    samples = {
        "signed": rng.normal(0, 1, 42),
        "one band": 1e9 + rng.normal(0, 100, 42),
        "wide.range": 10.0 ** rng.uniform(-100, 100, 42),
        "hot": np.where(rng.random(42) < 0.4, 0.0, rng.normal(0, 1, 42)),
    }
    rows = [
        *zip(*samples.values(), strict=True),
        (None, float("nan"), None, float("nan")),
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"`{name}` DOUBLE" for name in samples)
    )
    summary = {name: statistics for name, *statistics in describe(df).collect()}
    for name, values in samples.items():
        quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert summary[name] == pytest.approx(
            [42, 1, values.mean(), values.std(ddof=1), *quartiles], rel=1e-8, abs=0
        )


def test_describe_handles_single_value_and_all_null_columns(spark):
    assert collect_sorted_rows(
        describe(create_small_dataframe(spark, [(3, None)], "one INT, none INT"))
    ) == [
        ("none", 0, 1, *[None] * 7),
        ("one", 1, 0, 3, None, 3, 3, 3, 3, 3),
    ]


def test_box_plots(frequencies):
    assert collect_sorted_rows(
        distributions.box_stats(frequencies, ["x", "constant", "empty"])
    ) == [
        ("constant", 6, 5, 5, 5, 5, 5, 0),
        ("empty", 0, None, None, None, None, None, 0),
        ("x", 5, 2, 3, 4, 1, 4, 1),
    ]
    assert collect_sorted_rows(distributions.box_outliers(frequencies)) == [
        ("x", 100, "high", 1)
    ]


def test_upper_whisker_is_clamped_to_third_quartile(spark):
    frequencies_df = value_frequencies(
        create_small_dataframe(spark, zip([0, 0, 0, 100]), "x INT"), ["x"]
    )
    box = distributions.box_stats(frequencies_df, ["x"]).first()
    assert (box.q3, box.whisker_high, box.outliers) == (25, 25, 1)


def test_histogram_keeps_empty_bins_and_expands_range_for_constant_column(frequencies):
    bins = collect_sorted_rows(distributions.histogram(frequencies))
    assert len(bins) == 60
    assert [row for row in bins if row[-1]] == [
        ("constant", 15, 5.0, pytest.approx(5 + 1 / 30), 6),
        ("x", 0, 1.0, pytest.approx(4.3), 4),
        ("x", 29, pytest.approx(96.7), 100.0, 1),
    ]


def test_histogram_bins_are_left_inclusive(spark):
    frequencies_df = value_frequencies(spark.range(0, 91, 3).toDF("x"), ["x"])
    assert [
        row[-1] for row in collect_sorted_rows(distributions.histogram(frequencies_df))
    ] == [1] * 29 + [2]


def test_density_matches_gaussian_kde_and_requires_two_distinct_values(frequencies):
    names, _, xs, bandwidths, heights = zip(
        *collect_sorted_rows(distributions.density_curve(frequencies)), strict=True
    )
    distances = (np.linspace(1, 100, 200)[:, None] - [1, 2, 3, 4, 100]) / 31.613194
    expected = (
        np.exp(-(distances**2) / 2).sum(axis=1) / 31.613194 / np.sqrt(2 * np.pi) * 3.3
    )
    assert set(names) == {"x"}
    assert (xs[0], xs[-1], bandwidths[0]) == (1, 100, pytest.approx(31.613194))
    assert heights == pytest.approx(expected)


def test_imputation_uses_smallest_mode_and_exact_median(spark):
    rows = [("b", 10, 1.0, None), ("a", 9, 2.0, None), (None, None, float("nan"), None)]
    df = create_small_dataframe(
        spark, rows, "label STRING, code BIGINT, cost DOUBLE, empty BIGINT"
    )
    imputed = impute(df, by_mode=["label", "code"], by_median=["cost", "empty"])
    assert collect_sorted_rows(imputed) == [
        ("a", 9, 1.5, None),
        ("a", 9, 2.0, None),
        ("b", 10, 1.0, None),
    ]

"""Check each estimate against the exact result, within its documented error bound."""

import pandas as pd
import pytest

from crashmart.operators import sketches
from crashmart.operators.columns import create_small_dataframe
from crashmart.plans import estimates
from crashmart.plans.common_sql import natural_keys_sql, with_bounds
from crashmart.schema import CONDITIONS, REPORT_COLUMNS, TEXT_COLUMNS, TIME, TRAFFIC
from tests.builders import report, table
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["data_dir", "sample_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_as_pandas(source, tables):
    return run_sql(f"FROM {source}", tables).to_pandas()


def assert_near_rank(values, estimate, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quartiles_are_within_rank_error(spark, tables):
    lineitem_pdf = read_as_pandas("lineitem", tables)
    summary_rows = estimates.approx_describe(spark, tables).collect()
    assert len(summary_rows) == 4
    for row in summary_rows:
        values = lineitem_pdf[row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert_near_rank(values, estimate, probability, 0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    raw_pdf = read_as_pandas("raw_accidents", tables)
    keyed_pdf = read_as_pandas(natural_keys_sql("raw_accidents"), tables)
    expected = {
        name: (raw_pdf[name].count(), approx_count(raw_pdf[name].nunique()))
        for name in REPORT_COLUMNS
    }
    for dimension in (TRAFFIC, CONDITIONS, TIME):
        expected[dimension.name] = (
            len(raw_pdf),
            approx_count(len(keyed_pdf.drop_duplicates(dimension.key_columns))),
        )
    actual = estimates.approx_distinct_counts(spark, tables).collect()
    assert {row.subject: (row.n, row.estimate) for row in actual} == expected


def test_approx_frequent_values_are_within_tolerance(spark, tables):
    raw_pdf = read_as_pandas("raw_accidents", tables)
    actual = estimates.approx_frequent_values(spark, tables).collect()
    for name in TEXT_COLUMNS:
        counts, n = raw_pdf[name].value_counts(), raw_pdf[name].count()
        frequent_values = {
            row.value_text: (row.n, row.estimate)
            for row in actual
            if row.column_name == name
        }
        assert (
            set(counts.index[counts >= 0.01 * n])
            <= set(frequent_values)
            <= set(counts.index[counts >= 0.005 * n])
        )
        assert frequent_values == {
            value: (n, pytest.approx(counts[value], abs=0.005 * n))
            for value in frequent_values
        }


def test_monthly_sketches_roll_up_to_years_and_grand_total(spark, tables):
    dated_pdf = read_as_pandas(with_bounds("raw_accidents"), tables).dropna(
        subset="crash_date"
    )
    periods_pdf = pd.concat(
        dated_pdf.assign(period=dated_pdf.crash_date.dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    )
    actual = {
        row.period: row
        for row in estimates.approx_profile_rollup(spark, tables).collect()
    }
    assert set(actual) == set(periods_pdf.period)
    for period, reports in periods_pdf.groupby("period"):
        row, upper_bounds = actual[period], reports.damage_max.dropna()
        assert (row.reports, row.n) == (len(reports), len(upper_bounds))
        assert row.distinct_causes == approx_count(
            reports.prim_contributory_cause.nunique()
        )
        assert_near_rank(upper_bounds, row.median_max, 0.5, 0.02)


def test_rollup_handles_month_with_null_damage_and_cause(spark):
    monthly_df = estimates.monthly_sketches(
        table(spark, [report(damage=None, prim_contributory_cause=None)])
    )
    assert collect_sorted_rows(estimates.roll_up_sketches(monthly_df)) == [
        (period, 1, 0, None, 0) for period in ("2023", "2023-07", "all")
    ]


def test_sketches_count_empty_strings_and_ignore_nulls(spark):
    sparse_df = create_small_dataframe(
        spark, [("", None, None)], "blank STRING, absent STRING, number DOUBLE"
    )
    assert collect_sorted_rows(
        sketches.estimate_distinct(sparse_df, ["absent", "blank"])
    ) == [("absent", 0, 0), ("blank", 1, 1)]
    assert collect_sorted_rows(
        sketches.estimate_frequent_values(sparse_df, ["absent", "blank"])
    ) == [("blank", "", 1, 1)]
    assert collect_sorted_rows(sketches.estimate_quartiles(sparse_df, ["number"])) == [
        ("number", 0, *[None] * 5)
    ]

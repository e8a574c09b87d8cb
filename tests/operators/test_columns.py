from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lower, upper

from crashmart.operators import columns
from crashmart.operators.columns import create_small_dataframe
from tests.comparison import collect_sorted_rows

SCHEMA = "id BIGINT, `cost.low` DOUBLE, `the label` STRING"


def test_selects_columns_by_type_and_exact_name(spark):
    df = create_small_dataframe(spark, [(1, 2.5, "x")], SCHEMA)
    assert columns.numeric_columns(df, exclude=["id"]) == ["cost.low"]
    assert collect_sorted_rows(columns.project(df, ["the label", "cost.low"])) == [
        ("x", 2.5)
    ]


def test_converts_nan_and_missing_value_tokens_to_null(spark):
    df = create_small_dataframe(
        spark, [(1, float("nan"), "N/A"), (2, 0.0, "n/a")], SCHEMA
    )
    assert collect_sorted_rows(columns.missing_to_null(df, ["N/A"])) == [
        (1, None, None),
        (2, 0.0, "n/a"),
    ]


def test_transform_skips_missing_columns(spark):
    df = create_small_dataframe(spark, [(1, 2.5, "x")], SCHEMA)
    transformed_df = columns.transform_columns_if_present(
        df, {"the label": upper, "absent": lower}
    )
    assert (transformed_df.columns, collect_sorted_rows(transformed_df)) == (
        df.columns,
        [(1, 2.5, "X")],
    )


def test_rewrite_in_loop_matches_per_column_rewrite(spark):
    df = create_small_dataframe(
        spark, [("ab", 1, None), ("", 2, "cde")], "a STRING, kept INT, `b.c` STRING"
    )
    actual, expected = (
        rewrite(df, ["b.c", "a"], length)
        for rewrite in (columns.rewrite_in_loop, columns.rewrite)
    )
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        expected.dtypes,
        collect_sorted_rows(expected),
    )


def test_summary_of_empty_table_includes_every_requested_column(spark):
    summary = columns.summarize_columns(
        create_small_dataframe(spark, [], SCHEMA),
        ["id", "cost.low"],
        n=count,
        top=F.max,
    )
    assert collect_sorted_rows(summary) == [("cost.low", 0, None), ("id", 0, None)]

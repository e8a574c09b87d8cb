from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.numbering import assign_ids_in_storage_order
from crashmart.operators.ordering import add_row_number, add_running_totals
from crashmart.operators.series import fill_gaps, add_trailing_window_columns
from crashmart.session import session_settings
from crashmart.sources.tables import store
from tests.comparison import (
    count_row_occurrences,
    get_physical_plan,
    collect_sorted_rows,
)

GROUP_SIZES = {"hot": 70, None: 20, "one": 1, "two": 2}
ROWS = [
    (group, position, position % 4 + 1)
    for group, size in GROUP_SIZES.items()
    for position in range(size)
]
SCHEMA = "kind STRING, place INT, weight BIGINT"


@pytest.mark.usefixtures("either_route")
def test_running_totals_match_brute_force_sum(spark):
    def sum_weights(group, max_position):
        return sum(
            weight
            for key, position, weight in ROWS
            if key == group and position <= max_position
        )

    totals = add_running_totals(
        create_small_dataframe(spark, ROWS, SCHEMA), ["kind"], ["place"], col("weight")
    )
    assert count_row_occurrences(totals) == Counter(
        (*row, sum_weights(row[0], row[1]), sum_weights(row[0], 99)) for row in ROWS
    )


@pytest.mark.usefixtures("either_route")
def test_row_numbers_respect_descending_order(spark):
    ranks = add_row_number(
        create_small_dataframe(spark, ROWS, SCHEMA), ["kind"], [desc("place")], "rank"
    )
    assert count_row_occurrences(ranks) == Counter(
        (*row, GROUP_SIZES[row[0]] - row[1]) for row in ROWS
    )


def test_id_assignment_avoids_shuffle_and_is_stable_across_file_splits(spark, tmp_path):
    stored_df = store(
        spark.range(0, 90, numPartitions=3).selectExpr("id AS n", "id % 2 AS day"),
        str(tmp_path),
        ["day"],
    )
    numbered_df = assign_ids_in_storage_order(stored_df, after=100, order=["day"])
    rows = collect_sorted_rows(numbered_df)
    assert [(row[0], row[2]) for row in rows] == [
        (101 + position, position // 45) for position in range(90)
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(numbered_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(numbered_df.select("*")) == rows


def test_id_assignment_rejects_filtered_scan(spark, tmp_path):
    stored_df = store(spark.range(0, 9, numPartitions=1).toDF("n"), str(tmp_path))
    with pytest.raises(ValueError, match="cannot be numbered"):
        assign_ids_in_storage_order(stored_df.filter("n != 4"))


def test_trailing_window_spans_block_boundaries(spark):
    counts = {step: step % 7 + 1 for step in range(-1100, 1100, 3)}
    series = fill_gaps(
        create_small_dataframe(spark, counts.items(), "step BIGINT, n BIGINT"), "step"
    )
    rolling_sums = add_trailing_window_columns(
        series,
        "step",
        5,
        lambda window: {"recent": F.sum("n").over(window.rowsBetween(-5, 0))},
    )
    assert collect_sorted_rows(rolling_sums) == [
        (step, counts.get(step, 0), sum(counts.get(step - lag, 0) for lag in range(6)))
        for step in range(min(counts), max(counts) + 1)
    ]


def test_fill_gaps_returns_no_rows_for_empty_series(spark):
    assert fill_gaps(
        create_small_dataframe(spark, [], "step BIGINT, n BIGINT"), "step"
    ).isEmpty()

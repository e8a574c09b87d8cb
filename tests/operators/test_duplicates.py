from unittest.mock import patch

import pytest
from pyspark.sql.functions import xxhash64

from crashmart.operators import duplicates, profile
from crashmart.operators.columns import create_small_dataframe
from crashmart.session import ROWS_PER_TASK, SMALL_TABLE_BYTES, session_settings
from tests.comparison import get_physical_plan, collect_sorted_rows

SCHEMA = "`at.time` INT, a STRING, b STRING"
NEAR_DUPLICATE_ROWS = [
    (-1, "x", None),
    (-1, None, "x"),
    (-1, "x", ""),
    (-1, "X", ""),
    (-1, "x ", ""),
]
UNIQUE_ROWS = [*NEAR_DUPLICATE_ROWS, *((number, "x", None) for number in range(300))]
DUPLICATE_ROWS = [
    *[(None, None, None)] * 2,
    *[(-2, "", None)] * 3,
    *[(-3, "hot", "row")] * 90,
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {ROWS_PER_TASK: "20"}):
        yield


@pytest.fixture
def table(spark):
    return create_small_dataframe(spark, UNIQUE_ROWS + DUPLICATE_ROWS, SCHEMA)


def test_separates_unique_rows_without_shuffle(table):
    unique_df, candidates_df, sizes = duplicates.split_duplicate_candidates(
        table, table.columns
    )
    assert set(collect_sorted_rows(unique_df)) == set(UNIQUE_ROWS)
    assert (candidates_df.count(), len(sizes.hot_hashes)) == (len(DUPLICATE_ROWS), 1)
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_overview_groups_only_duplicate_candidates(table):
    with patch.object(
        profile, "group_rows", wraps=duplicates.group_rows
    ) as group_rows_spy:
        assert collect_sorted_rows(profile.overview(table, "at.time")) == [
            (400, 3, 1200, -3, 299, 92, 92)
        ]
    assert group_rows_spy.call_args.args[0].count() == len(DUPLICATE_ROWS)


def test_hash_collisions_are_not_counted_as_duplicates(table):
    with patch.object(duplicates, "row_hash", return_value=xxhash64("`at.time`")):
        assert collect_sorted_rows(profile.overview(table)) == [(400, 3, 1200, 92, 92)]


def test_bitmap_false_positives_do_not_affect_duplicate_counts(spark):
    df = create_small_dataframe(
        spark, [*UNIQUE_ROWS, *DUPLICATE_ROWS, *UNIQUE_ROWS[:12]], SCHEMA
    )
    with session_settings(spark, {SMALL_TABLE_BYTES: "1"}):
        assert (
            24 + len(DUPLICATE_ROWS)
            < duplicates.split_duplicate_candidates(df, df.columns).candidates.count()
            < 412
        )
        assert collect_sorted_rows(profile.overview(df)) == [(412, 3, 1236, 104, 104)]


def test_prefilter_is_skipped_when_most_rows_are_duplicates(spark):
    df = create_small_dataframe(spark, UNIQUE_ROWS * 2, SCHEMA)
    assert duplicates.split_duplicate_candidates(df, df.columns).candidates is df
    assert collect_sorted_rows(profile.overview(df)) == [(610, 3, 1830, 305, 305)]


def test_prefilter_handles_duplicate_ids_nulls_signed_zeros_and_nan(spark):
    edge_cases = [
        (1, 0.0),
        (1, -0.0),
        (2, float("nan")),
        (3, -float("nan")),
        (None, None),
        (None, None),
    ]
    df = create_small_dataframe(
        spark,
        [*edge_cases, *((1, number + 0.5) for number in range(94))],
        "id BIGINT, x DOUBLE",
    )
    assert collect_sorted_rows(profile.overview(df)) == [(100, 2, 200, 2, 3)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        NEAR_DUPLICATE_ROWS * 2,
        UNIQUE_ROWS,
        UNIQUE_ROWS * 2,
        DUPLICATE_ROWS,
        UNIQUE_ROWS + DUPLICATE_ROWS,
    ],
)
def test_distinct_rows_matches_spark_distinct(spark, rows):
    df = create_small_dataframe(spark, rows, SCHEMA)
    assert collect_sorted_rows(duplicates.distinct_rows(df)) == collect_sorted_rows(
        df.distinct()
    )

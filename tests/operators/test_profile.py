import pytest

from crashmart.operators import profile
from crashmart.operators.columns import create_small_dataframe
from tests.comparison import collect_sorted_rows

SCHEMA = "id BIGINT, `at.time` INT, label STRING"
ROWS = [
    (10, 3, "a"),
    (10, 3, "a"),
    (9, 3, "a"),
    (2, None, None),
    (1, None, None),
    (4, 8, ""),
]


@pytest.fixture
def table(spark):
    return create_small_dataframe(spark, ROWS, SCHEMA)


def test_overview_counts_duplicates_with_and_without_id(table):
    assert collect_sorted_rows(profile.overview(table, "at.time")) == [
        (6, 3, 18, 3, 8, 1, 3)
    ]


def test_overview_handles_empty_table(table):
    assert collect_sorted_rows(profile.overview(table.limit(0), "at.time")) == [
        (0, 3, 0, None, None, 0, 0)
    ]


def test_schema_profile_lists_columns_in_table_order(table):
    assert collect_sorted_rows(profile.schema_profile(table)) == [
        ("at.time", 2, "int", 4, 2),
        ("id", 1, "bigint", 6, 0),
        ("label", 3, "string", 4, 2),
    ]


def test_value_counts_breaks_ties_lexicographically(spark):
    counts = profile.value_counts(
        create_small_dataframe(spark, zip([9, 10, -1, 5, 5, None]), "n BIGINT")
    )
    assert collect_sorted_rows(counts.select("frequency_rank", "value_text")) == [
        (1, "5"),
        (2, "-1"),
        (3, "10"),
        (4, "9"),
    ]


def test_null_patterns_list_columns_that_are_null_together(table):
    assert sorted(map(tuple, profile.null_patterns(table).collect())) == [
        ([], 4),
        (["at.time", "label"], 2),
    ]


def test_preview_does_not_depend_on_partitioning(table):
    preview_df = profile.preview(table.repartition(5), "id", rows=3)
    assert collect_sorted_rows(preview_df) == [
        (1, 1, None, None),
        (2, 2, None, None),
        (3, 4, 8, ""),
    ]

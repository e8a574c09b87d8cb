import pytest

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.partitioning import partition_by_key
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.mark.usefixtures("large_tables")
def test_repartitions_regular_keys_without_shuffling_hot_key(spark):
    unique_rows = [(number, None) for number in range(150)]
    hot_key_rows = [(None, 7)] * 50
    df = create_small_dataframe(spark, [*unique_rows, *hot_key_rows], "a INT, b INT")
    regular_df, hot_df = partition_by_key(df, ["a", "b"])
    assert (collect_sorted_rows(regular_df), collect_sorted_rows(hot_df)) == (
        unique_rows,
        hot_key_rows,
    )
    assert regular_df.rdd.getNumPartitions() >= 20
    assert "Exchange" not in get_physical_plan(hot_df)


@pytest.mark.parametrize("rows", [0, 500])
def test_skips_repartition_when_table_fits_in_one_task(spark, rows):
    df = spark.range(rows)
    regular_df, hot_df = partition_by_key(df, ["id"])
    assert regular_df is df
    assert hot_df is None

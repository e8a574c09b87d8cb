from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.joins import lookup, split_by_match
from crashmart.operators.sizing import fixed_row_bytes, materialize, measure_stored
from crashmart.session import session_settings
from tests.comparison import count_row_occurrences, get_physical_plan

KEYS = [7] * 200 + [None] * 30 + list(range(40, 60))
LABELS = {key: f"label {key}" for key in [None, *range(50)]}


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, zip(KEYS), "key BIGINT").repartition(8)


@pytest.fixture
def labels(spark):
    return create_small_dataframe(spark, LABELS.items(), "key INT, label STRING")


@pytest.mark.usefixtures("either_route")
def test_null_safe_left_join_returns_one_row_per_input_row(rows, labels):
    joined_df = lookup(rows, labels, ["key"], "left", nulls_match=True)
    assert count_row_occurrences(joined_df) == Counter(
        (key, LABELS.get(key)) for key in KEYS
    )


@pytest.mark.usefixtures("either_route")
def test_null_join_keys_do_not_match_by_default(rows, labels):
    unmatched_df = lookup(rows, labels, ["key"], "anti")
    assert count_row_occurrences(unmatched_df) == Counter(
        (key,) for key in KEYS if key is None or key not in LABELS
    )


def test_broadcasts_small_lookup_table(rows, labels):
    plan = get_physical_plan(lookup(rows, labels, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.usefixtures("large_tables")
def test_splits_hot_key_across_partitions_for_large_lookup_table(spark, rows, labels):
    joined_df = lookup(rows, labels, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partition_counts = count_row_occurrences(
            joined_df.select("key", spark_partition_id())
        )
    assert max(key_partition_counts.values()) <= KEYS.count(7) / 2


@pytest.mark.usefixtures("large_tables")
def test_splits_all_hot_keys_when_too_many_to_broadcast(spark, labels):
    df = spark.range(50 * 60).selectExpr("id", "id % 50 AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partition_counts = count_row_occurrences(
            lookup(df, labels, ["key"]).select("key", spark_partition_id())
        )
    assert (key_partition_counts.total(), max(key_partition_counts.values()) < 60) == (
        50 * 60,
        True,
    )


def test_table_size_includes_string_byte_length(spark):
    text_df = create_small_dataframe(spark, [("né",), (None,)], "text STRING")
    expected_size = (2, 2 * fixed_row_bytes(1) + 3)
    materialized = materialize(text_df, longest=F.max(length("text")))
    assert (materialized.rows, materialized.bytes, materialized.metrics) == (
        *expected_size,
        {"longest": 2},
    )
    measured = measure_stored({"none": text_df.limit(0), "all": text_df})
    assert {name: (table.rows, table.bytes) for name, table in measured.items()} == {
        "none": (0, 0),
        "all": expected_size,
    }


@pytest.mark.usefixtures("either_route")
def test_split_by_match_separates_matched_and_unmatched_rows(spark, labels):
    # Use enough unmatched keys to cause false positives in the bitmap filter.
    keys = [*KEYS, *range(-1000, 0)]
    matched_df, unmatched_df = split_by_match(
        create_small_dataframe(spark, zip(keys), "key BIGINT"),
        materialize(labels),
        ["key"],
    )
    assert count_row_occurrences(matched_df) == Counter(
        (key, LABELS[key]) for key in keys if key in range(50)
    )
    assert count_row_occurrences(unmatched_df) == Counter(
        (key,) for key in keys if key not in range(50)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(unmatched_df)

"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from crashmart.plans import cleaning, estimates, profiling, quality, star_upkeep
from crashmart.plans.steps import keys
from crashmart.sources.tables import read_input
from tests.comparison import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_clean_shuffles_once_after_map_side_deduplication(spark, data_dir):
    clean_df = cleaning.clean(read_input(spark, data_dir, "raw_accidents"))
    assert re.findall(
        r"HashAggregate|Exchange|FileScan", get_physical_plan(clean_df)
    ) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.impute_all_columns,
        keys.composite_lookup_join,
        keys.row_ids,
        profiling.preview_rows,
        quality.consistency_checks,
        star_upkeep.foreign_key_check,
        star_upkeep.primary_key_check,
    ],
)
def test_large_table_is_not_shuffled(spark, data_dir, job):
    assert count_shuffles(job(spark, data_dir)) == 0


@pytest.mark.parametrize(
    ("job", "merges"),
    [
        (estimates.approx_distinct_counts, 2),
        (estimates.approx_frequent_values, 2),
        (profiling.correlation_matrix, 1),
    ],
)
def test_column_statistics_use_single_scan_and_two_level_sketch_merge(
    spark, data_dir, job, merges
):
    result_df = job(spark, data_dir)
    assert (
        get_physical_plan(result_df).count("FileScan"),
        count_shuffles(result_df),
    ) == (1, merges)


def test_damage_label_audit_prunes_unused_columns(spark, data_dir):
    assert "ReadSchema: struct<damage:string>" in get_physical_plan(
        cleaning.damage_label_audit(spark, data_dir)
    )

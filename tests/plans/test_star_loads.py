"""Test jobs that assign fact IDs in an unspecified order, so the reference SQL covers only the other columns."""

from crashmart.plans import star_loads, star_loads_sql
from crashmart.plans.dimensions import read_prior_dimensions
from crashmart.plans.steps.keys import row_ids
from crashmart.sources.tables import read_input
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


def assert_consecutive_ids(df, offset=0):
    ids = collect_sorted_values(df, "id")
    assert ids == list(range(offset + 1, offset + len(ids) + 1))


def test_initial_load_creates_one_fact_per_clean_row(spark, data_dir):
    facts_df = star_loads.build_fact(spark, data_dir)
    assert_same_rows(
        facts_df.drop("id"), run_sql(star_loads_sql.FACTS_OF_NEW_STAR, data_dir)
    )
    assert_consecutive_ids(facts_df)


def test_surrogate_keys_and_fact_ids_follow_batch_order(spark, data_dir):
    facts_df = star_loads.load_star_daily(spark, data_dir)
    assert_same_rows(
        facts_df.drop("id"), run_sql(star_loads_sql.FACTS_BY_BATCH, data_dir)
    )
    assert_consecutive_ids(facts_df)
    batch_ids = [
        batch_id
        for _, batch_id in collect_sorted_rows(facts_df.select("id", "batch_id"))
    ]
    assert batch_ids == sorted(batch_ids)


def test_row_ids_assigns_consecutive_ids_to_all_raw_reports(spark, data_dir):
    numbered_df = row_ids(spark, data_dir)
    assert_same_rows(
        numbered_df.drop("id"), read_input(spark, data_dir, "raw_accidents")
    )
    assert_consecutive_ids(numbered_df)

"""Analyst reports built solely from the layers written by the full load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashmart.errors import UnreadableInputError
from crashmart.functions.dates import year_of
from crashmart.operators.duplicates import count_occurrences
from crashmart.operators.profile import value_counts
from crashmart.plans.full_load import LayerPaths
from crashmart.plans.profiling import publish_profile
from crashmart.plans.star import Star
from crashmart.plans.star_reports import compute_monthly_totals
from crashmart.plans.star_upkeep import broken_references, store_wide_facts
from crashmart.schema import DAMAGE_BOUNDS, RAW_TABLE, TIME
from crashmart.session import run_concurrently
from crashmart.sources.tables import store

_MONTH_KEY = ["crash_year", "crash_month"]


def publish_layer_reports(
    spark: SparkSession, layers: LayerPaths, output_dir: str
) -> DataFrame:
    """Write ``raw_profile``, ``clean_value_counts``, ``wide_facts``, ``broken_references`` and ``monthly_trend``.

    Returns ``monthly_trend``, which includes each month's ``raw_rows`` and ``clean_rows``. The layers are not
    modified, and a missing table fails the job before anything is written.
    """
    if missing_paths := [
        table.path for table in layers.tables(spark).values() if not table.exists()
    ]:
        raise UnreadableInputError(
            f"The layers have not been loaded: no {', '.join(missing_paths)}"
        )
    raw_df, clean_df = (
        layers.table_of(spark, layer).read() for layer in ("raw", "clean")
    )
    star = Star(spark, layers.model)
    facts_df = star.facts().drop("batch_id")
    dimensions = star.dimensions()

    def write_monthly_trend() -> DataFrame:
        monthly_df = (
            compute_monthly_totals(facts_df, dimensions[TIME])
            .join(
                count_occurrences(
                    raw_df.withColumn("crash_year", year_of("crash_date")),
                    _MONTH_KEY,
                    "raw_rows",
                ),
                _MONTH_KEY,
                "left",
            )
            .join(
                count_occurrences(clean_df, _MONTH_KEY, "clean_rows"),
                _MONTH_KEY,
                "left",
            )
        )
        return store(
            monthly_df.fillna(0, ["raw_rows", "clean_rows"]),
            f"{output_dir}/monthly_trend",
        )

    report_jobs = [
        write_monthly_trend,
        partial(publish_profile, raw_df, RAW_TABLE, f"{output_dir}/raw_profile"),
        lambda: store(
            value_counts(clean_df.drop(*DAMAGE_BOUNDS)),
            f"{output_dir}/clean_value_counts",
        ),
        partial(store_wide_facts, facts_df, dimensions, output_dir),
        lambda: store(
            broken_references(facts_df, dimensions), f"{output_dir}/broken_references"
        ),
    ]
    return run_concurrently(spark, report_jobs)[0]

"""Approximate data profiles with known error bounds, computed in one scan without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from crashmart.operators import sketches
from crashmart.operators.columns import sum_measures
from crashmart.operators.partitioning import row_hash
from crashmart.plans.cleaning import with_damage_bounds
from crashmart.plans.dimensions import with_natural_keys
from crashmart.schema import CONDITIONS, REPORT_COLUMNS, TEXT_COLUMNS, TIME, TRAFFIC
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path

# A KLL sketch of this size keeps the rank error within about 0.4%, even after merging.
_QUANTILE_SKETCH_SIZE = 800


def approx_describe(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    columns: Sequence[str] = ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
) -> DataFrame:
    """Estimate quartiles of large continuous columns with a rank error of at most 0.1%."""
    return sketches.estimate_quartiles(read_input(spark, data_dir, table), columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column and each composite dimension."""
    raw = read_input(spark, data_dir, "raw_accidents").withColumn(
        "as_stored", struct(*REPORT_COLUMNS)
    )
    key_hashes = (
        row_hash(dimension.key_columns).alias(dimension.name)
        for dimension in (TRAFFIC, CONDITIONS, TIME)
    )
    df = with_natural_keys(raw).select("as_stored.*", *key_hashes)
    return sketches.estimate_distinct(df, df.columns).withColumnRenamed(
        "column_name", "subject"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that account for about 1% or more of a raw text column, such as hot join keys."""
    return sketches.estimate_frequent_values(
        read_input(spark, data_dir, "raw_accidents"), TEXT_COLUMNS
    )


def monthly_sketches(reports: DataFrame) -> DataFrame:
    """Build one bounded-size row per month with counts and sketches of upper damage bounds and causes."""
    return (
        with_damage_bounds(reports.filter("crash_date IS NOT NULL"))
        .groupBy(trunc(to_date("crash_date"), "month").alias("month"))
        .agg(
            count("*").alias("reports"),
            count("damage_max").alias("n"),
            kll_sketch_agg_double("damage_max", _QUANTILE_SKETCH_SIZE).alias("damage"),
            sketches.distinct_sketch("prim_contributory_cause").alias("causes"),
        )
    )


def roll_up_sketches(monthly_df: DataFrame) -> DataFrame:
    """Merge monthly sketches into statistics for each month, each year and ``all``."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    damage_sketch = call_function(
        "kll_merge_agg_double", col("damage"), lit(_QUANTILE_SKETCH_SIZE)
    )
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *sum_measures("reports", "n"),
            when(
                F.sum("n") > 0, kll_sketch_get_quantile_double(damage_sketch, lit(0.5))
            ).alias("median_max"),
            hll_sketch_estimate(hll_union_agg("causes")).alias("distinct_causes"),
        )
    )


def approx_profile_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and roll them up to estimate median damage and distinct causes per period."""
    output = output or new_temp_path(spark, "sketches")
    monthly_df = monthly_sketches(read_input(spark, data_dir, "raw_accidents"))
    return roll_up_sketches(store(monthly_df, f"{output}/monthly_sketches"))

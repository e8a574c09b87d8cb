"""Associations of crash circumstances with each other, with injuries and with damage."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, size, try_divide, when

from crashmart.functions.text import normalize_upper
from crashmart.operators.association import cramers_v, measure_functional_dependencies
from crashmart.operators.columns import melt, sum_measures, union_all
from crashmart.operators.duplicates import count_occurrences
from crashmart.operators.frequencies import QUARTILES, mean, mode, quantiles
from crashmart.operators.itemsets import frequent_itemsets
from crashmart.plans.cleaning import damage_bound_frequencies
from crashmart.plans.measures import injury_count_aggs, is_injury_crash
from crashmart.schema import CATEGORY_COLUMNS, CIRCUMSTANCE_COLUMNS
from crashmart.sources.tables import read_input

_ITEM_SEPARATOR = " & "


def damage_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact quartiles of the upper damage bound and the mode of the lower bound, per cause."""
    cause_column = "prim_contributory_cause"
    raw_df = read_input(spark, data_dir, "raw_accidents")
    frequencies_df = damage_bound_frequencies(raw_df, by=[cause_column])
    stats_df = quantiles(
        frequencies_df, [cause_column, "column_name"], QUARTILES, also=[mean(), mode()]
    )
    is_upper_bound = col("column_name") == "damage_max"
    return (
        union_all([count_occurrences(raw_df, [cause_column], "reports"), stats_df])
        .groupBy(cause_column)
        .agg(
            *sum_measures("reports"),
            *(
                F.max(when(is_upper_bound, col(name))).alias(name)
                for name in ("n", "mean", *QUARTILES)
            ),
            F.max(when(~is_upper_bound, col("mode"))).alias("usual_min"),
        )
        .fillna(0, ["n"])
    )


def injury_risk_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circumstance label's injury rate and its relative risk compared with all other crashes."""
    known_injuries_df = read_input(spark, data_dir, "raw_accidents").filter(
        "injuries_total IS NOT NULL"
    )
    totals = known_injuries_df.agg(*injury_count_aggs()).first()
    other_rate = try_divide(
        totals.injury_crashes - col("injury_crashes"), totals.crashes - col("crashes")
    )
    return (
        melt(known_injuries_df, CIRCUMSTANCE_COLUMNS, keep=["injuries_total"])
        .groupBy("column_name", "value")
        .agg(*injury_count_aggs())
        .groupBy("column_name", normalize_upper("value").alias("label"))
        .agg(*sum_measures("crashes", "injury_crashes"))
        .withColumns(
            {
                "injury_rate": col("injury_crashes") / col("crashes"),
                "other_rate": other_rate,
            }
        )
        .withColumn("relative_risk", try_divide("injury_rate", "other_rate"))
    )


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramer's V for every pair of categorical columns."""
    return cramers_v(
        read_input(spark, data_dir, "raw_accidents"),
        CATEGORY_COLUMNS,
        level_of=normalize_upper,
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between categorical columns.

    Strongly dependent columns belong in the same dimension or can be used to impute each other.
    """
    return measure_functional_dependencies(
        read_input(spark, data_dir, "raw_accidents"),
        CATEGORY_COLUMNS,
        level_of=normalize_upper,
    )


def frequent_circumstances(
    spark: SparkSession, data_dir: str, support: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Return the frequent itemsets of circumstances that occur in at least ``support`` of all crashes."""
    raw_df = read_input(spark, data_dir, "raw_accidents")
    return frequent_itemsets(raw_df, CIRCUMSTANCE_COLUMNS, support).select(
        array_join("items", _ITEM_SEPARATOR).alias("circumstances"),
        size("items").cast("bigint").alias("item_count"),
        col("rows").alias("crashes"),
        try_divide("rows", lit(raw_df.count())).alias("support"),
    )


def injury_rules(
    spark: SparkSession,
    data_dir: str,
    support: Fraction = Fraction(1, 50),
    lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Mine association rules for circumstances with an injury rate of at least ``lift`` times the baseline.

    Only itemsets that occur in at least ``support`` of the injury crashes are considered.
    """
    known_injuries_df = read_input(spark, data_dir, "raw_accidents").filter(
        "injuries_total IS NOT NULL"
    )
    totals = known_injuries_df.agg(*injury_count_aggs()).first()
    baseline_rate = Fraction(totals.injury_crashes, max(totals.crashes, 1))
    min_confidence = lift * baseline_rate
    # Cast to decimal because the threshold check cross-multiplies integers, which can overflow 64 bits.
    crashes, injury_crashes = (
        col(name).cast("decimal(19, 0)") for name in ("rows", "target_rows")
    )
    return (
        frequent_itemsets(
            known_injuries_df, CIRCUMSTANCE_COLUMNS, support, target=is_injury_crash()
        )
        .filter(
            injury_crashes * min_confidence.denominator
            >= crashes * min_confidence.numerator
        )
        .withColumn("items", array_join("items", _ITEM_SEPARATOR))
        .toDF("circumstances", "crashes", "injury_crashes")
        .withColumn("confidence", col("injury_crashes") / col("crashes"))
        .withColumn("lift", try_divide("confidence", lit(float(baseline_rate))))
    )

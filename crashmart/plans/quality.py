"""Data quality checks for issues that cleaning does not fix: inconsistent values, nulls and label variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    struct,
    to_date,
    trunc,
)

from crashmart.functions.text import normalize_upper
from crashmart.operators.frequencies import value_frequencies
from crashmart.operators.profile import null_patterns
from crashmart.schema import CATEGORY_COLUMNS, REPORT_COLUMNS
from crashmart.sources.tables import read_input

# SQL expressions that derive each column's expected value from the report's other columns.
_EXPECTED_VALUE_EXPRS = {
    "crash_hour": "hour(crash_date)",
    "crash_day_of_week": "dayofweek(crash_date)",
    "crash_month": "month(crash_date)",
    "injuries_total": (
        "try_add(try_add(injuries_fatal, injuries_incapacitating),"
        " try_add(injuries_non_incapacitating, injuries_reported_not_evident))"
    ),
}


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date part or injury total that is inconsistent with the rest of its typed report.

    A check is skipped when ``found`` or any input to ``expected`` is null.
    """
    checks = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("found"),
            F.expr(f"{expr} AS expected"),
        )
        for name, expr in _EXPECTED_VALUE_EXPRS.items()
    )
    checks_df = read_input(spark, data_dir, "typed_accidents").select(
        "id", inline(array(*checks))
    )
    return checks_df.filter("found != expected")


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reports by their combination of null columns.

    Columns that are null together, such as a blank injury section, should not be imputed independently.
    """
    return null_patterns(read_input(spark, data_dir, "raw_accidents")).selectExpr(
        "array_join(missing_columns, ', ') AS missing_columns",
        "bigint(size(missing_columns)) AS missing_count",
        "frequency AS reports",
    )


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per raw column and crash month, to show when a source stopped sending a field.

    Reports without a date have a null month.
    """
    columns = [name for name in REPORT_COLUMNS if name != "crash_date"]
    return (
        read_input(spark, data_dir, "raw_accidents")
        .groupBy(trunc(to_date("crash_date"), "month").alias("month"))
        .agg(count("*").alias("reports"), array(*map(count, columns)).alias("counts"))
        .select(
            "*",
            inline(arrays_zip(lit(columns), "counts")).alias("column_name", "non_null"),
        )
        .selectExpr(
            "month", "column_name", "reports", "reports - non_null AS null_rows"
        )
        .withColumn("null_share", col("null_rows") / col("reports"))
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw labels with variants that differ only in case or surrounding whitespace.

    Cleaning normalizes only the weather, so in any other column each of these ``spellings`` becomes a separate
    dimension member. ``stray_reports`` counts the reports that do not use the ``usual_spelling``.
    """
    return (
        value_frequencies(
            read_input(spark, data_dir, "raw_accidents"), CATEGORY_COLUMNS
        )
        .groupBy("column_name", normalize_upper("value").alias("label"))
        .agg(
            F.expr("count(*) AS spellings"),
            F.expr("min(struct(-frequency, value)).value AS usual_spelling"),
            F.expr("sum(frequency) AS reports"),
            F.expr("sum(frequency) - max(frequency) AS stray_reports"),
        )
        .filter("spellings > 1")
    )

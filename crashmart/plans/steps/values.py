"""Steps that parse, normalize and impute column values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from crashmart.functions import dates, money, numbers, text
from crashmart.operators.columns import rewrite
from crashmart.operators.impute import impute
from crashmart.plans.cleaning import with_damage_bounds
from crashmart.schema import DAMAGE_BOUNDS, REPORT_COLUMNS
from crashmart.sources.csv_files import read_line_table, filter_valid_records
from crashmart.sources.tables import read_input


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV record's crash timestamp using the strict load's single format.

    Invalid records get a null timestamp and a ``problem`` code: ``malformed`` for a malformed line, or ``date``
    for a date in any other format.
    """
    records = read_line_table(spark, data_dir, REPORT_COLUMNS).withColumn(
        "parsed", dates.US_TIMESTAMP.parse("crash_date")
    )
    is_invalid_date = isnotnull("crash_date") & isnull("parsed")
    error_code = when(isnotnull("malformed_line"), "malformed").when(
        is_invalid_date, "date"
    )
    return records.select(
        "file_name",
        "line_no",
        col("parsed").alias("crash_date"),
        error_code.alias("problem"),
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed CSV record's date string and the timestamp the raw load parses from it."""
    records = filter_valid_records(read_line_table(spark, data_dir, REPORT_COLUMNS))
    parsed = dates.parse_timestamp_lenient("crash_date")
    return records.select(
        "file_name", "line_no", "crash_date", parsed.alias("crash_time")
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each typed report's crash date."""
    return _select_report_values(
        spark, data_dir, crash_year=dates.year_of("crash_date")
    )


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of the month from each typed report's crash date."""
    return _select_report_values(
        spark, data_dir, crash_day_of_month=dates.day_of_month("crash_date")
    )


def normalize_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each typed report's weather condition."""
    return _select_report_values(
        spark, data_dir, weather=text.normalize_lower("weather_condition")
    )


def normalize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase each typed report's damage label."""
    return _select_report_values(spark, data_dir, damage=text.normalize_upper("damage"))


def to_integer_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered driver age as its original string and as an integer, or null if it is not one."""
    age = numbers.to_integer_lenient("age_of_driver")
    return read_input(spark, data_dir, "crash_deliveries").select(
        "age_of_driver", age.alias("age")
    )


def to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each typed report's parsed damage bounds to integers. A fractional value fails the job."""
    return rewrite(
        split_money_range(spark, data_dir).drop("damage"),
        DAMAGE_BOUNDS,
        numbers.to_integer,
    )


def classify_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each typed report's damage label as open-ended, a range or other by substring match."""
    category = text.classify_contains(
        "damage", {"over": ["OVER"], "range": ["$", "-"]}, default="other"
    )
    return normalize_upper(spark, data_dir).withColumn("looks", category)


def split_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each typed report's damage label and extract the first two parts."""
    first, second = (text.split_pick("damage", " - ", index) for index in (0, 1))
    return normalize_upper(spark, data_dir).withColumns(
        {"first_piece": first, "second_piece": second}
    )


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the currency amounts in the first two parts of each typed report's damage label."""
    return split_pick(spark, data_dir).select(
        "id",
        money.parse_currency("first_piece").alias("first_amount"),
        money.parse_currency("second_piece").alias("second_amount"),
    )


def split_money_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed report's damage label and its parsed bounds, without imputation."""
    typed_df = read_input(spark, data_dir, "typed_accidents")
    return with_damage_bounds(typed_df.select("id", "damage"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed report's lower damage bound, imputing nulls with the mode."""
    return impute(
        split_money_range(spark, data_dir).select("id", "damage_min"),
        by_mode=["damage_min"],
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed report's upper damage bound, imputing nulls with the median."""
    return impute(
        split_money_range(spark, data_dir).select("id", "damage_max"),
        by_median=["damage_max"],
    )


def _select_report_values(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_input(spark, data_dir, "typed_accidents")
        .withColumns(columns)
        .select("id", *columns)
    )

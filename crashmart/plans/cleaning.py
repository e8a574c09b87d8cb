"""Clean raw crash reports and audit the effects of cleaning.

Step order matters. Fill values are computed before deduplication. Deduplication uses the full crash
timestamp and the original damage label, both of which are dropped afterwards, so identical rows in the
cleaned output represent different crashes and must not be deduplicated again.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from crashmart.functions.dates import day_of_month, year_of
from crashmart.functions.money import parse_money_bounds, classify_money_label
from crashmart.functions.numbers import to_integer_lenient
from crashmart.functions.text import normalize_lower
from crashmart.operators.columns import (
    complete_column_report,
    melt,
    project,
    transform_columns_if_present,
)
from crashmart.operators.duplicates import count_occurrences, distinct_rows
from crashmart.operators.frequencies import MEDIAN, mode, quantiles, value_frequencies
from crashmart.operators.impute import impute
from crashmart.operators.joins import lookup
from crashmart.operators.profile import null_counts
from crashmart.schema import (
    CLEAN_TABLE,
    DAMAGE_BOUNDS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    TEXT_COLUMNS,
)
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path

# Per-column normalizers applied before deduplication. Only some feeds include the last three columns.
LABEL_NORMALIZERS = {
    "weather_condition": normalize_lower,
    "road_condition": normalize_lower,
    "light_condition": normalize_lower,
    "age_of_driver": to_integer_lenient,
}


class DamageFillValues(NamedTuple):
    """Imputation values for missing damage bounds: the lower bound's mode and the upper bound's median.

    The two are computed independently, so an imputed maximum can be less than the row's minimum.
    """

    fill_min: float | Column | None
    fill_max: float | Column | None


def with_damage_bounds(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``damage_min`` and ``damage_max``, parsed from the damage label."""
    return reports.withColumns(
        dict(zip(DAMAGE_BOUNDS, parse_money_bounds("damage", strict), strict=True))
    )


def count_damage_labels(
    reports: DataFrame, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return each distinct damage label with its ``frequency`` and bounds, aggregating first to parse it once."""
    return with_damage_bounds(
        count_occurrences(reports, [*by, "damage"], "frequency"), strict
    )


def damage_bound_frequencies(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequency table of both damage bounds before imputation."""
    return value_frequencies(
        count_damage_labels(reports, by), DAMAGE_BOUNDS, by, weight="frequency"
    )


def compute_damage_fills(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``fill_min`` and ``fill_max`` for each ``by`` group, including duplicate reports."""
    return compute_fills_from_labels(count_damage_labels(reports, by), by)


def compute_fills_from_labels(
    label_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as :func:`compute_damage_fills` from the output of :func:`count_damage_labels`."""
    frequencies = value_frequencies(label_counts, DAMAGE_BOUNDS, by, weight="frequency")
    bound_stats = quantiles(frequencies, [*by, "column_name"], MEDIAN, also=[mode()])
    return bound_stats.groupBy(*by).agg(
        expr("max(mode) FILTER (WHERE column_name = 'damage_min') AS fill_min"),
        expr("max(median) FILTER (WHERE column_name = 'damage_max') AS fill_max"),
    )


def damage_fills(reports: DataFrame) -> DamageFillValues:
    """Return the fill values for the whole table, reading only its damage column."""
    return DamageFillValues(*compute_damage_fills(reports).first())


def normalize_labels(reports: DataFrame) -> DataFrame:
    """Apply :data:`LABEL_NORMALIZERS`, skipping columns that are not present."""
    return transform_columns_if_present(reports, LABEL_NORMALIZERS)


def derive_columns(
    reports: DataFrame, fills: DamageFillValues, strict: bool = False
) -> DataFrame:
    """Replace ``crash_date`` with its year and day of month, and ``damage`` with its imputed bounds."""
    lower, upper = parse_money_bounds("damage", strict)
    derived = {
        "crash_year": year_of("crash_date"),
        "crash_day_of_month": day_of_month("crash_date"),
        "damage_min": coalesce(lower, lit(fills.fill_min)),
        "damage_max": coalesce(upper, lit(fills.fill_max)),
    }
    return reports.withColumns(derived).drop("crash_date", "damage")


def clean(reports: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize labels, deduplicate reports, derive date parts and impute missing damage bounds.

    With ``strict``, a malformed damage range fails the job instead of being imputed.
    """
    return derive_columns(
        distinct_rows(normalize_labels(reports), screen=False),
        damage_fills(reports),
        strict,
    )


def clean_each_batch(deliveries: DataFrame) -> DataFrame:
    """Clean all batches in one pass, computing fill values and deduplicating per ``batch_id``."""
    reports = project(deliveries, ["batch_id", *REPORT_COLUMNS])
    fills = compute_damage_fills(reports, by=["batch_id"])
    deduplicated = lookup(
        distinct_rows(normalize_labels(reports), screen=False),
        fills,
        ["batch_id"],
        "left",
    )
    cleaned = derive_columns(
        deduplicated, DamageFillValues(col("fill_min"), col("fill_max"))
    )
    return cleaned.drop("fill_min", "fill_max")


def clean_records(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean the raw table, overwrite the clean table and return the stored result."""
    output = output or new_temp_path(spark, "clean")
    return store(
        clean(read_input(spark, data_dir, "raw_accidents"), strict),
        f"{output}/{CLEAN_TABLE}",
    )


def clean_records_optional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all deliveries as one table, also normalizing the optional road, light and age columns."""
    output = output or new_temp_path(spark, "clean")
    reports = read_input(spark, data_dir, "crash_deliveries").drop(
        "batch_id", "received_at"
    )
    return store(clean(reports), f"{output}/{CLEAN_TABLE}")


def clean_records_basic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the analysts' clean table: derive date parts and impute bounds, keeping ids, text and duplicates.

    Also writes ``null_report``, with each column's null count before and after imputation.
    """
    output = output or new_temp_path(spark, "clean")
    typed = read_input(spark, data_dir, "typed_accidents")
    stored = store(
        derive_columns(typed, damage_fills(typed)), f"{output}/accidents_clean"
    )
    bound_nulls = null_counts(project(with_damage_bounds(typed), DAMAGE_BOUNDS)).toDF(
        "column_name", "unfilled"
    )
    nulls = null_counts(stored).join(broadcast(bound_nulls), "column_name", "left")
    before_expr = "coalesce(unfilled, null_rows) AS nulls_before"
    after_expr = "null_rows AS nulls_after"
    store(
        nulls.selectExpr("column_name", before_expr, after_expr),
        f"{output}/null_report",
    )
    return stored


def impute_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the typed table, using the mode for text columns and the median for numeric columns."""
    return impute(
        read_input(spark, data_dir, "typed_accidents"), TEXT_COLUMNS, NUMERIC_COLUMNS
    )


def damage_label_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each distinct damage label with its matching parse rule, bounds and frequency.

    With ``strict``, a malformed range fails the job.
    """
    labels = count_damage_labels(
        read_input(spark, data_dir, "raw_accidents"), strict=strict
    )
    return labels.select(
        "damage",
        classify_money_label("damage", strict).alias("rule"),
        *DAMAGE_BOUNDS,
        "frequency",
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each damage bound's fill value, along with its null count and mean before and after imputation.

    ``inverted_rows`` counts the imputed rows whose maximum is less than their minimum.
    """
    raw = read_input(spark, data_dir, "raw_accidents")
    fill_min, fill_max = (lit(fill).cast("double") for fill in damage_fills(raw))
    is_inverted = coalesce("damage_max", fill_max) < coalesce("damage_min", fill_min)
    audits = (
        melt(
            count_damage_labels(raw).withColumn("is_inverted", is_inverted),
            DAMAGE_BOUNDS,
            ["frequency", "is_inverted"],
        )
        .withColumn(
            "fill_value",
            when(col("column_name") == "damage_min", fill_min).otherwise(fill_max),
        )
        .withColumn("filled", coalesce("value", "fill_value"))
        .groupBy("column_name", "fill_value")
        .agg(
            expr("sum(IF(value IS NULL, frequency, 0)) AS nulls_before"),
            expr("sum(IF(filled IS NULL, frequency, 0)) AS nulls_after"),
            expr(
                "sum(value * frequency) / sum(IF(value IS NULL, NULL, frequency)) AS mean_before"
            ),
            expr(
                "sum(filled * frequency) / sum(IF(filled IS NULL, NULL, frequency)) AS mean_after"
            ),
            expr(
                "sum(IF(value IS NULL AND is_inverted, frequency, 0)) AS inverted_rows"
            ),
        )
    )
    return complete_column_report(
        audits, DAMAGE_BOUNDS, zeros=["nulls_before", "nulls_after", "inverted_rows"]
    )

"""Monitor daily batches for data drift and late-arriving reports."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    least,
    lit,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from crashmart.functions.dates import MICROS_PER_HOUR, micros_between
from crashmart.operators.columns import melt, create_small_dataframe, sum_measures
from crashmart.operators.duplicates import count_occurrences, group_rows
from crashmart.operators.frequencies import quantiles
from crashmart.operators.joins import lookup
from crashmart.plans.cleaning import (
    compute_damage_fills,
    damage_fills,
    count_damage_labels,
)
from crashmart.schema import REPORT_COLUMNS, TEXT_COLUMNS
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint

# A report that arrives more than this many hours after its crash is late.
LATENESS_THRESHOLD_HOURS = 48


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, unseen labels and drift from the raw table for each batch and text column.

    ``distance`` is the total variation distance between the label distributions, treating null as a label:
    0 if they are identical and 1 if they are disjoint. It equals the sum of the positive differences between
    batch and historical proportions, so labels found only in the raw table need no row.
    """
    raw = read_input(spark, data_dir, "raw_accidents")
    deliveries = read_input(spark, data_dir, "crash_deliveries")
    raw_count = lit(raw.count())
    baseline = count_occurrences(
        melt(raw, TEXT_COLUMNS), ["column_name", "value"]
    ).toDF("of", "label", "in_raw")
    batch_values = melt(deliveries, TEXT_COLUMNS, keep=["batch_id"])
    proportion_diff = col("in_batch") / col("batch_rows") - try_divide(
        zeroifnull("in_raw"), raw_count
    )
    distance = least(F.sum(greatest(proportion_diff, lit(0))), lit(1))
    return (
        count_occurrences(batch_values, batch_values.columns, "in_batch")
        .join(baseline, expr("column_name = of AND value <=> label"), "left")
        .transform(
            lookup,
            count_occurrences(deliveries, ["batch_id"], "batch_rows"),
            ["batch_id"],
        )
        .groupBy("batch_id", "column_name", "batch_rows")
        .agg(
            expr("sum(IF(value IS NULL, in_batch, 0)) AS null_rows"),
            expr("count_if(value IS NOT NULL AND in_raw IS NULL) AS new_values"),
            when(raw_count > 0, distance).alias("distance"),
        )
    )


def batch_fill_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's missing damage bounds, its fill values and their shift from the raw table's.

    Daily loads impute each batch from its own data, so a large shift means that identical reports get
    different bounds depending on the day they arrive.
    """
    deliveries = read_input(spark, data_dir, "crash_deliveries")
    baseline_fills = damage_fills(read_input(spark, data_dir, "raw_accidents"))
    labels_by_batch = count_damage_labels(deliveries, by=["batch_id"]).groupBy(
        "batch_id"
    )
    return (
        labels_by_batch.agg(
            expr("sum(IF(damage_min IS NULL, frequency, 0)) AS missing_min"),
            expr("sum(IF(damage_max IS NULL, frequency, 0)) AS missing_max"),
        )
        .join(compute_damage_fills(deliveries, by=["batch_id"]), "batch_id", "left")
        .withColumn("min_shift", col("fill_min") - lit(baseline_fills.fill_min))
        .withColumn("max_shift", col("fill_max") - lit(baseline_fills.fill_max))
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's arrival lag and its counts of undated, early, late and previously delivered reports.

    ``median_lag`` and ``p95_lag`` are exact quantiles of the non-negative lags, in hours.
    """
    deliveries = read_input(spark, data_dir, "crash_deliveries")
    lag = col("value")
    lags = deliveries.withColumn(
        "value", micros_between("crash_date", "received_at") / MICROS_PER_HOUR
    )
    counts = lags.groupBy("batch_id").agg(
        count("*").alias("reports"),
        count_if(lag.isNull()).alias("undated"),
        count_if(lag < 0).alias("early"),
        count_if(lag > LATENESS_THRESHOLD_HOURS).alias("late"),
    )
    # Aggregating first leaves at most one row per report and batch, regardless of the number of duplicates.
    resent_counts = (
        group_rows(
            deliveries, ["batch_id", *REPORT_COLUMNS], count("*").alias("copies")
        )
        .withColumn(
            "first_batch", F.min("batch_id").over(Window.partitionBy(*REPORT_COLUMNS))
        )
        .groupBy("batch_id")
        .agg(expr("sum(IF(batch_id > first_batch, copies, 0)) AS sent_before"))
    )
    frequencies = count_occurrences(
        lags.filter(lag >= 0), ["batch_id", "value"], "frequency"
    )
    lag_quantiles = quantiles(
        frequencies, ["batch_id"], {"median_lag": 0.5, "p95_lag": 0.95}
    ).drop("n")
    return counts.join(resent_counts, "batch_id").join(
        lag_quantiles, "batch_id", "left"
    )


def count_first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count distinct dated reports as ``reported``, grouped by ``crash_day`` and first ``arrival`` date."""
    reports = deliveries.groupBy(*REPORT_COLUMNS).agg(
        to_date(F.min("received_at")).alias("arrival")
    )
    dated = reports.withColumn("crash_day", to_date("crash_date")).filter(
        "crash_day <= arrival"
    )
    return checkpoint(count_occurrences(dated, ["crash_day", "arrival"], "reported"))


def compute_nowcast(arrivals: DataFrame) -> DataFrame:
    """Return ``reported``, ``completeness`` and the ``expected`` final count per crash day since the first arrival.

    Uses the chain-ladder method: each daily development factor is estimated from all crash days old enough to
    observe it. Delays longer than the feed's history appear only in reports of older crashes, so their share of
    all arrivals is assumed to be outstanding for every day. Collects two counts per feed day to the driver.
    """
    first_day, last_day = map(
        lit, arrivals.agg(F.min("arrival"), F.max("arrival")).first()
    )
    df = arrivals.withColumns(
        {
            "delay": datediff("arrival", "crash_day"),
            "age": datediff(last_day, "crash_day"),
        }
    )
    reported_within_span = F.sum(
        when(col("delay") <= datediff(last_day, first_day), col("reported"))
    )
    [completeness] = df.agg(reported_within_span / F.sum("reported")).first()
    df = df.filter(col("crash_day") >= first_day)
    by_delay, by_age = (
        Counter(dict(df.groupBy(key).sum("reported").collect()))
        for key in ("delay", "age")
    )

    # Iterate from the oldest age. ``cumulative`` counts reports received by this age for days at least this old.
    completeness_by_age, cumulative = [], 0
    for age in range(max(by_age, default=0), -1, -1):
        completeness_by_age.append((age, completeness))
        cumulative += by_age[age]
        if cumulative > by_delay[age]:
            completeness *= 1 - by_delay[age] / cumulative
        cumulative -= by_delay[age]
    return (
        df.groupBy("crash_day", "age")
        .agg(*sum_measures("reported"))
        .join(
            create_small_dataframe(
                arrivals.sparkSession,
                completeness_by_age,
                "age INT, completeness DOUBLE",
            ),
            "age",
        )
        .selectExpr(
            "crash_day",
            "reported",
            "completeness",
            "reported / completeness AS expected",
        )
    )


def crash_count_nowcast(
    spark: SparkSession, data_dir: str, table: str = "crash_deliveries"
) -> DataFrame:
    """Estimate each recent day's final crash count, including all reports that have yet to arrive."""
    return compute_nowcast(count_first_arrivals(read_input(spark, data_dir, table)))


def nowcast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Compare the nowcast at ``as_of`` with each day's ``eventual`` count from the full long-running feed."""
    arrivals = count_first_arrivals(read_input(spark, data_dir, "crash_delivery_year"))
    actuals = arrivals.groupBy("crash_day").agg(F.sum("reported").alias("eventual"))
    return compute_nowcast(arrivals.filter(col("arrival") <= as_of)).join(
        actuals, "crash_day"
    )

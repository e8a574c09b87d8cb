"""Incrementally load daily report batches into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crashmart.operators.duplicates import find_new_rows
from crashmart.plans.ingest import raw_table
from crashmart.plans.measures import casualty_aggs
from crashmart.sources.summary_table import SummaryTable
from crashmart.sources.tables import Table, read_input
from crashmart.sources.workspace import checkpoint, new_temp_path


def append_new_reports(raw: Table, deliveries: DataFrame) -> None:
    """Append distinct delivered reports that are not yet in the raw table, without rewriting existing rows."""
    raw.append(find_new_rows(deliveries, raw.read()))


def merge_deliveries_into_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new reports from the deliveries to a copy of the raw table and return the updated copy."""
    raw = raw_table(spark, output or new_temp_path(spark, "raw"))
    raw.load_if_empty(read_input(spark, data_dir, "raw_accidents"))
    append_new_reports(raw, read_input(spark, data_dir, "crash_deliveries"))
    return raw.read()


def daily_summary_table(spark: SparkSession, base_dir: str) -> SummaryTable:
    """Return the summary table of report counts, casualties and the latest contributing batch per crash day."""
    return SummaryTable(
        spark,
        f"{base_dir}/daily_summary",
        "crash_day DATE, reports BIGINT, injuries BIGINT, deaths BIGINT, last_batch_id STRING",
        merges={
            "reports": F.sum,
            "injuries": F.sum,
            "deaths": F.sum,
            "last_batch_id": F.max,
        },
    )


def compute_daily_totals(reports: DataFrame) -> DataFrame:
    """Aggregate reports by crash day and batch. Undated reports are grouped under a null day."""
    grouped = reports.groupBy(
        expr("date(crash_date) AS crash_day"), expr("batch_id AS last_batch_id")
    )
    return grouped.agg(*casualty_aggs("reports"))


def apply_batch(summary: SummaryTable, totals: DataFrame, batch_id: str) -> bool:
    """Merge one batch's :func:`compute_daily_totals` rows into the summary. Return whether the batch was new."""
    return summary.apply(
        f"batch {batch_id}", totals.filter(col("last_batch_id") == batch_id)
    )


def upsert_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily summary from the raw table, then upsert each delivered batch.

    The latest batch is replayed to simulate a retry. The upsert is idempotent, so it is counted only once.
    """
    summary = daily_summary_table(spark, output or new_temp_path(spark, "summary"))
    history = read_input(spark, data_dir, "raw_accidents").withColumn(
        "batch_id", lit(None).cast("string")
    )
    summary.apply("history", compute_daily_totals(history))
    totals = checkpoint(
        compute_daily_totals(read_input(spark, data_dir, "crash_deliveries"))
    )
    batch_ids = sorted(
        row.last_batch_id for row in totals.select("last_batch_id").distinct().collect()
    )
    for batch_id in batch_ids + batch_ids[-1:]:
        apply_batch(summary, totals, batch_id)
    return summary.read()

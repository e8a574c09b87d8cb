"""Streaming jobs that maintain small summary tables over incoming reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    stddev_samp,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from crashmart.functions.dates import MICROS_PER_HOUR, truncate_to_hour, micros_between
from crashmart.functions.text import normalize_upper
from crashmart.operators.columns import melt, summarize_columns
from crashmart.plans.delivery_quality import LATENESS_THRESHOLD_HOURS
from crashmart.plans.measures import casualty_aggs
from crashmart.schema import CIRCUMSTANCE_COLUMNS, DELIVERY_SCHEMA, NUMERIC_COLUMNS
from crashmart.session import run_concurrently
from crashmart.sources.summary_table import SummaryTable
from crashmart.streaming.arrivals import IdempotentAppendTable, FileStreamSource


class HourlyCounts:
    """Maintains report and casualty counts by hour and severity in ``counts``.

    Reports that arrive late, or whose crash date is null or after their arrival, go to ``untimely`` instead.
    Timeliness is evaluated per row and totals are merged into the table, so there is no watermark dropping
    rows based on arrival order and no unbounded state.
    """

    def __init__(self, feed: FileStreamSource) -> None:
        self._feed = feed
        self.untimely = IdempotentAppendTable(feed, "untimely_reports", DELIVERY_SCHEMA)
        self.counts = SummaryTable(
            feed.spark,
            f"{feed.folder}/hourly_counts",
            "window_start TIMESTAMP_NTZ, severity STRING,"
            " reports BIGINT, injuries BIGINT, deaths BIGINT, crash_day DATE",
            merges=dict.fromkeys(("reports", "injuries", "deaths"), F.sum),
            partitioned_by="crash_day",
        )

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint."""
        lag = micros_between("crash_date", "received_at")
        is_timely = coalesce(
            lag.between(0, LATENESS_THRESHOLD_HOURS * MICROS_PER_HOUR), lit(False)
        )
        return self._feed.start(
            self._feed.deliveries().withColumn("is_timely", is_timely), self._write
        )

    def _write(self, reports: DataFrame, batch_id: int) -> None:
        hour = truncate_to_hour("crash_date")
        severity = normalize_upper("most_severe_injury")
        hourly_counts = (
            reports.filter("is_timely")
            .groupBy(hour.alias("window_start"), severity.alias("severity"))
            .agg(*casualty_aggs("reports"))
            .withColumn("crash_day", to_date("window_start"))
        )
        writes = [
            partial(self.counts.apply, str(batch_id), hourly_counts),
            partial(self.untimely.append, reports.filter("NOT is_timely"), batch_id),
        ]
        run_concurrently(self._feed.spark, writes)


class RunningProfile:
    """Maintains null counts and summary statistics for numeric columns in ``profile``, using one row of state."""

    def __init__(self, feed: FileStreamSource) -> None:
        self._feed = feed
        self.profile = feed.table(
            "running_profile",
            "column_name STRING, non_null BIGINT, null_rows BIGINT,"
            " mean DOUBLE, stddev DOUBLE, min_value BIGINT, max_value BIGINT",
        )
        self.profile.create_if_absent()

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint."""
        statistics = summarize_columns(
            self._feed.deliveries(),
            NUMERIC_COLUMNS,
            non_null=count,
            null_rows=lambda value: count_if(isnull(value)),
            mean=avg,
            stddev=stddev_samp,
            min_value=F.min,
            max_value=F.max,
        )
        return self._feed.start(
            statistics, lambda batch_df, _: self.profile.replace(batch_df), "complete"
        )


class NewLabelMonitor:
    """Tracks circumstance labels absent from ``history`` in ``labels``, with counts and first/last arrival times.

    Known labels are snapshotted from ``history`` on first start. Each micro-batch is aggregated by label
    before being anti-joined against that snapshot.
    """

    def __init__(self, feed: FileStreamSource, history: DataFrame) -> None:
        self._feed = feed
        self._history = history
        self._known = feed.table("known_labels", "column_name STRING, label STRING")
        self.labels = SummaryTable(
            feed.spark,
            f"{feed.folder}/new_labels",
            "column_name STRING, label STRING,"
            " reports BIGINT, first_received TIMESTAMP_NTZ, last_received TIMESTAMP_NTZ",
            merges={"reports": F.sum, "first_received": F.min, "last_received": F.max},
        )

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint."""
        self._known.load_if_empty(_extract_labels(self._history).distinct())
        return self._feed.start(
            _extract_labels(self._feed.deliveries(), "received_at"), self._write
        )

    def _write(self, labels: DataFrame, batch_id: int) -> None:
        label_stats = labels.groupBy("column_name", "label").agg(
            count("*").alias("reports"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        self.labels.apply(
            str(batch_id),
            label_stats.join(self._known.read(), ["column_name", "label"], "anti"),
        )


def _extract_labels(reports: DataFrame, *id_columns: str) -> DataFrame:
    unpivoted = melt(reports, CIRCUMSTANCE_COLUMNS, id_columns).filter(
        "value IS NOT NULL"
    )
    return unpivoted.select(
        *id_columns, "column_name", normalize_upper("value").alias("label")
    )

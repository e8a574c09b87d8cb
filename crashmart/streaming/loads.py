"""Streaming jobs that load the raw table, the clean table and the star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from crashmart.operators.columns import project
from crashmart.plans.cleaning import (
    DamageFillValues,
    compute_damage_fills,
    derive_columns,
    normalize_labels,
)
from crashmart.plans.ingest import cast_records_lenient
from crashmart.plans.star import Star, as_batch
from crashmart.schema import (
    CLEAN_SCHEMA,
    CLEAN_TABLE,
    LINE_SCHEMA,
    RAW_TABLE,
    REPORT_COLUMNS,
    build_schema,
)
from crashmart.session import session_settings
from crashmart.sources import csv_files
from crashmart.sources.tables import Table
from crashmart.sources.workspace import scratch_folder
from crashmart.streaming.arrivals import (
    IdempotentAppendTable,
    BatchWriter,
    FileStreamSource,
)

# Deduplication state is unbounded, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CsvIngest:
    """Loads each CSV file into ``raw`` once, tagged with its file name. Malformed lines go to ``quarantine``."""

    def __init__(self, feed: FileStreamSource) -> None:
        self._feed = feed
        self.raw = IdempotentAppendTable(
            feed, RAW_TABLE, build_schema(("file_name", *REPORT_COLUMNS))
        )
        self.quarantine = IdempotentAppendTable(feed, "quarantine", LINE_SCHEMA)

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Raises if the source contains a file Spark would skip."""
        feed = replace(
            self._feed, spark=csv_files.create_scan_session(self._feed.spark)
        )
        csv_files.list_files(feed.spark, feed.source)
        return feed.start(csv_files.scan_lines(feed.reader(), feed.source), self._write)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = csv_files.with_line_positions(batch_df)
        self.quarantine.append(
            csv_files.get_malformed_lines(lines, REPORT_COLUMNS), batch_id
        )
        self.raw.append(
            cast_records_lenient(csv_files.parse_records(lines, REPORT_COLUMNS)),
            batch_id,
        )


class CleanIngest:
    """Appends deduplicated reports to ``clean``, using fill values computed from ``history``."""

    def __init__(self, feed: FileStreamSource, history: DataFrame) -> None:
        self._feed = feed
        self._history = history
        self.clean = IdempotentAppendTable(feed, CLEAN_TABLE, CLEAN_SCHEMA)

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint."""
        return _start_cleaning_stream(self._feed, self._history, self.clean.append)


class StarIngest:
    """Loads one fact row per distinct report into ``star``, inserting new dimension members as needed."""

    def __init__(self, feed: FileStreamSource, history: DataFrame) -> None:
        self._feed = feed
        self._history = history
        self.star = Star(feed.spark, f"{feed.folder}/model")

    def start(self) -> StreamingQuery:
        """Start the query or resume from its checkpoint."""
        self.star.create_missing_tables()
        return _start_cleaning_stream(self._feed, self._history, self._load)

    def _load(self, reports: DataFrame, batch_id: int) -> None:
        with scratch_folder(self._feed.spark) as staging_dir:
            staging_table = Table(self._feed.spark, staging_dir, CLEAN_SCHEMA)
            staging_table.append(reports)
            if staging_table.is_loaded():
                self.star.load(
                    as_batch(staging_table.read(), f"stream-{batch_id:012d}")
                )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, including on
    replay, so an updated row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _start_cleaning_stream(
    feed: FileStreamSource, history: DataFrame, write_batch: BatchWriter
) -> StreamingQuery:
    reports = deduplicate_stream(
        normalize_labels(project(feed.deliveries(), REPORT_COLUMNS))
    )
    cleaned = derive_columns(reports, _get_or_create_fill_values(feed, history))
    with session_settings(feed.spark, _ROCKSDB_STATE_SETTINGS):
        return feed.start(cleaned, write_batch, "update")


def _get_or_create_fill_values(
    feed: FileStreamSource, history: DataFrame
) -> DamageFillValues:
    """Return the fill values from ``history``, stored on first start so they stay consistent across restarts."""
    fills_table = feed.table("damage_fills", "fill_min DOUBLE, fill_max DOUBLE")
    if not fills_table.is_loaded():
        fills_table.replace(compute_damage_fills(history))
    return DamageFillValues(*fills_table.read().first())

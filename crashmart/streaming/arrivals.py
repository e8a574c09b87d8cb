"""Shared streaming utilities: file source, output tables and query startup."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from crashmart.schema import DELIVERY_SCHEMA
from crashmart.sources.tables import Table

# A foreachBatch callback, which takes the micro-batch DataFrame and its batch ID.
type BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of fully written files landing in ``source``, with its tables and checkpoint stored in ``folder``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available files and stops;
    a restart resumes from the checkpoint. ``batch_bytes`` limits the input size of each micro-batch.
    """

    spark: SparkSession
    source: str
    folder: str
    interval: str | None = None
    batch_bytes: int = 16 * 2**30

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to ``batch_bytes`` per trigger."""
        return self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)

    def deliveries(self) -> DataFrame:
        """Stream delivered reports from the Parquet files in ``source``."""
        return self.reader().schema(DELIVERY_SCHEMA).parquet(self.source)

    def table(self, name: str, schema: str) -> Table:
        """Return a table in the stream's folder."""
        return Table(self.spark, f"{self.folder}/{name}", StructType.fromDDL(schema))

    def start(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the streaming query. After a failure, ``write_batch`` receives the same rows and batch ID again."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )


class IdempotentAppendTable:
    """A table partitioned by micro-batch, so that a replayed batch overwrites its own rows."""

    def __init__(self, source: FileStreamSource, name: str, schema: StructType) -> None:
        stored_schema = StructType([*schema, StructField("micro_batch", LongType())])
        self._table = Table(
            source.spark, f"{source.folder}/{name}", stored_schema, ("micro_batch",)
        )
        self._table.create_if_absent()

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its own partition."""
        self._table.replace_partitions(
            batch_df.withColumn("micro_batch", lit(batch_id))
        )

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches written so far."""
        return self._table.read().drop("micro_batch")

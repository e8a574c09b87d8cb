"""Parquet tables. Write errors always fail the job, and each table expects one writer at a time."""

import re
import secrets
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import length, raise_error, when
from pyspark.sql.types import StructType

from crashmart.functions.names import as_column
from crashmart.operators.columns import (
    conform_to_schema,
    project,
    create_small_dataframe,
)
from crashmart.schema import (
    INPUT_SCHEMAS,
    LAYER_INPUTS,
    LOADED_TABLE_LOCATIONS,
    get_layer_entry,
)
from crashmart.sources import filesystem
from crashmart.sources.workspace import scratch_folder

# Minimum input split size that Spark uses for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20
# Partition values that Spark writes into folder names unescaped.
_SAFE_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Hadoop stages output files in ``_temporary/<attempt>`` and commits everything it finds there. Each append uses
# a random attempt ID so that it never commits files left by a killed job. Overwrites always use the same ID so
# that an incomplete overwrite can be detected.
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
OVERWRITE_ATTEMPT_ID = 2**31 - 1


def read_input(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``, applying its declared schema if it has one.

    The table is read from ``<name>.parquet``, or from the layer and name that the load jobs write it to.
    Use ``spread`` for jobs with expensive per-row work: a table too small to give every core a split is
    repartitioned. Larger tables are never shuffled for this.
    """
    paths = [
        f"{data_dir}/{location}"
        for location in (f"{name}.parquet", *LOADED_TABLE_LOCATIONS.get(name, ()))
    ]
    path = next(
        (candidate for candidate in paths if filesystem.exists(spark, candidate)),
        paths[0],
    )
    if name in INPUT_SCHEMAS:
        df = project(
            spark.read.schema(INPUT_SCHEMAS[name]).parquet(path),
            INPUT_SCHEMAS[name].names,
        )
    else:
        df = spark.read.parquet(path)
    if spread:
        parallelism = spark.sparkContext.defaultParallelism
        if (
            filesystem.get_size_in_bytes(spark, path)
            < parallelism * _MIN_SPLIT_BYTES / 2
        ):
            return df.repartition(parallelism)
    return df


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Read the table for ``layer`` from ``data_dir``."""
    return read_input(spark, data_dir, get_layer_entry(layer, LAYER_INPUTS))


def store(df: DataFrame, path: str, partitioned_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the rows and schema of the table at ``path``, and read the result back.

    If computing ``df`` fails, the existing table is left unchanged.
    """
    with _materialize_before_overwrite(df, path) as output_df:
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partitioned_by)
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with a declared schema.

    Written rows are matched to the schema by column name and cast to its types. A string longer than its limit in
    ``text_limits`` fails the write, and a failed write adds no rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioned_by: tuple[str, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return filesystem.exists(self.spark, self.path)

    def is_loaded(self) -> bool:
        """Return whether the table exists, has rows and has no incomplete overwrite.

        Raises an exception if the table cannot be read.
        """
        is_incomplete = filesystem.exists(
            self.spark, f"{self.path}/_temporary/{OVERWRITE_ATTEMPT_ID}"
        )
        return self.exists() and not is_incomplete and not self.read().isEmpty()

    def create_if_absent(self) -> None:
        """Create an empty table if it does not exist."""
        filesystem.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows. Later appends are not visible in the result."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        # Partition columns are never null, but Spark writes empty strings to the same partition folder as nulls.
        return df.fillna("", self.partitioned_by) if self.partitioned_by else df

    def read_partitions(self, values: Collection[object]) -> DataFrame:
        """Read the partitions matching ``values``. The table must have exactly one partition column.

        Spark lists every file in a table before partition pruning. If the values need no escaping, only their
        folders are read, so the cost does not grow with the table.
        """
        [partition_column] = self.partitioned_by
        if not all(_SAFE_FOLDER_NAME_PATTERN.fullmatch(str(value)) for value in values):
            return self.read().filter(as_column(partition_column).isin(*values))
        folders = (f"{self.path}/{partition_column}={value}" for value in values)
        existing_folders = [
            folder for folder in folders if filesystem.exists(self.spark, folder)
        ]
        if not existing_folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_folders)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(rows).option(
            _ATTEMPT_ID_KEY, secrets.randbelow(OVERWRITE_ATTEMPT_ID)
        ).parquet(self.path, "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite all rows. If computing or validating the new rows fails, the existing rows are preserved."""
        with _materialize_before_overwrite(self._checked(rows), self.path) as output_df:
            writer = output_df.write.partitionBy(*self.partitioned_by).option(
                _ATTEMPT_ID_KEY, OVERWRITE_ATTEMPT_ID
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                self.path, "overwrite"
            )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. They become visible once every task has finished."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite"
        )

    def load_if_empty(self, rows: DataFrame) -> bool:
        """Write ``rows`` unless the table is already loaded. Return whether they were written."""
        if self.is_loaded():
            return False
        self.replace(rows)
        return True

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._checked(rows).write.partitionBy(*self.partitioned_by)

    def _checked(self, rows: DataFrame) -> DataFrame:
        length_checks = {
            name: _enforce_max_length(name, max_length)
            for name, max_length in self.text_limits.items()
        }
        return conform_to_schema(rows, self.schema).withColumns(length_checks)


class InsertOnlyTable(Table):
    """A table whose appends are atomic, even if the writer crashes during the commit.

    Each append is staged in a folder that readers ignore, then committed by renaming it to ``load=<number>``.
    """

    def loads(self) -> int:
        """Return the number of committed appends."""
        return len(filesystem.list_names(self.spark, self.path, "load=*"))

    def read(self) -> DataFrame:
        """Read the rows of all committed appends."""
        return super().read().drop("load")

    def append(self, rows: DataFrame) -> None:
        """Append rows as the next ``load`` partition."""
        with filesystem.temporary_subfolder(
            self.spark, self.path, prefix="_unpublished"
        ) as staging_folder:
            self._writer(rows).parquet(f"{staging_folder}/rows")
            filesystem.rename(
                self.spark,
                f"{staging_folder}/rows",
                f"{self.path}/load={self.loads() + 1}",
            )


@contextmanager
def _materialize_before_overwrite(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Stage ``rows`` if ``path`` already has data, because Spark deletes it before computing the replacement."""
    spark = rows.sparkSession
    if not filesystem.has_content(spark, path):
        yield rows
        return
    with scratch_folder(spark) as staging_folder:
        rows.write.parquet(f"{staging_folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_folder}/rows")


def _enforce_max_length(column_name: str, max_length: int) -> Column:
    column = as_column(column_name)
    error = raise_error(f"{column_name} is longer than {max_length} characters")
    return when(length(column) > max_length, error).otherwise(column)

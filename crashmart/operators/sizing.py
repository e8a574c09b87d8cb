"""Table size measurement, so broadcast and sort decisions use actual sizes instead of optimizer estimates."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, StringType

from crashmart.functions.names import quoted
from crashmart.operators.columns import columns_of_type, sum_or_zero, union_all
from crashmart.session import get_small_table_bytes
from crashmart.sources.workspace import checkpoint

# Bytes per row and per column in a join's hash table, excluding variable-length data.
_ROW_BYTES, _COLUMN_BYTES = 32, 12


@dataclass(frozen=True)
class SizedTable:
    """A flat table that is cheap to re-read, with upper bounds on its size in ``rows`` and ``bytes``."""

    df: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.bytes <= get_small_table_bytes(self.df.sparkSession)

    def reduced_to(self, df: DataFrame) -> Self:
        """Reuse the size bounds for a DataFrame that was filtered, projected or aggregated from this table."""
        return replace(self, df=df)


def fixed_row_bytes(num_columns: int) -> int:
    """Return the in-memory size of a row with ``num_columns`` columns, excluding variable-length data."""
    return _ROW_BYTES + _COLUMN_BYTES * num_columns


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the in-memory size of each row of a flat table."""
    variable_length_columns = columns_of_type(df, StringType, BinaryType)
    lengths = (
        zeroifnull(octet_length(quoted(name))) for name in variable_length_columns
    )
    return sum(lengths, lit(fixed_row_bytes(len(df.columns))).cast("bigint"))


def materialize(df: DataFrame, **metrics: Column) -> SizedTable:
    """Checkpoint a table, computing its size and the numeric aggregates in ``metrics`` in the same job."""
    observation = Observation()
    aggs = {"rows": count("*"), "bytes": sum_or_zero(row_bytes(df)), **metrics}
    checkpointed = checkpoint(
        df.observe(observation, *(agg.alias(name) for name, agg in aggs.items()))
    )
    observed_metrics = observation.get
    return SizedTable(
        checkpointed,
        observed_metrics.pop("rows"),
        observed_metrics.pop("bytes"),
        observed_metrics,
    )


def ensure_sized(table: DataFrame | SizedTable) -> SizedTable:
    """Materialize a table unless it has been measured already."""
    return table if isinstance(table, SizedTable) else materialize(table)


def measure_stored[K](tables: Mapping[K, DataFrame]) -> dict[K, SizedTable]:
    """Measure several stored tables in one scan, without copying them."""
    row_sizes = union_all(
        table.select(lit(index).alias("place"), row_bytes(table).alias("bytes"))
        for index, table in enumerate(tables.values())
    )
    totals = row_sizes.groupBy("place").agg(count("*"), F.sum("bytes"))
    sizes_by_index = {index: size for index, *size in totals.collect()}
    return {
        key: SizedTable(tables[key], *sizes_by_index.get(index, (0, 0)))
        for index, key in enumerate(tables)
    }

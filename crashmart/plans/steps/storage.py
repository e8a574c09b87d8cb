"""Steps that read and write entire tables."""

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators import keys
from crashmart.plans.ingest import raw_table, typed_table
from crashmart.sources.tables import read_input, read_layer, store
from crashmart.sources.workspace import new_temp_path


def layer_scan(spark: SparkSession, data_dir: str, layer: str = "raw") -> DataFrame:
    """Read a layer's full table from the data directory. Raises if the layer is unknown."""
    return read_layer(spark, data_dir, layer)


def overwrite_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the target table's data and schema with the deliveries."""
    output = output or new_temp_path(spark, "deliveries")
    return store(
        read_input(spark, data_dir, "crash_deliveries"), f"{output}/crash_deliveries"
    )


def append_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the typed reports and then the deliveries to one raw table, matching columns by name."""
    table = raw_table(spark, output or new_temp_path(spark, "raw"))
    for name in ("typed_accidents", "crash_deliveries"):
        table.append(read_input(spark, data_dir, name))
    return table.read()


def typed_insert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the typed table if it does not exist and insert the typed reports, enforcing string length limits."""
    table = typed_table(spark, output or new_temp_path(spark, "typed"))
    table.create_if_absent()
    table.append(read_input(spark, data_dir, "typed_accidents"))
    return table.read()


def load_if_empty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw table from the data directory unless it already has rows."""
    table = raw_table(spark, output or new_temp_path(spark, "raw"))
    table.load_if_empty(read_input(spark, data_dir, "raw_accidents"))
    return table.read()


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries table. Raises if it is empty."""
    return keys.require_rows(
        read_input(spark, data_dir, "crash_deliveries"), "The table of deliveries"
    )

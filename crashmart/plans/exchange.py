"""Export reports to other systems as JSON and import them back with data types preserved."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crashmart.plans.cleaning import clean
from crashmart.schema import CLEAN_TABLE, REPORT_SCHEMA
from crashmart.session import run_concurrently
from crashmart.sources import json_records
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import new_temp_path


def json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the JSON export of the typed table and return each record as it was written."""
    output = output or new_temp_path(spark, "export")
    json_records.write_records(
        read_input(spark, data_dir, "typed_accidents"), f"{output}/records"
    )
    return (
        spark.read.text(f"{output}/records")
        .selectExpr(
            "value AS record", "from_json(value, 'MAP<STRING, STRING>') AS members"
        )
        .selectExpr(
            "bigint(members['id']) AS id",
            "record",
            "bigint(members['crash_date']) AS crash_date_ms",
            "bigint(size(filter(map_values(members), member -> member IS NULL))) AS null_members",
        )
    )


def json_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all JSON payloads into a typed ``records`` table and write malformed payloads to ``quarantine``."""
    output = output or new_temp_path(spark, "import")
    payloads = read_input(spark, data_dir, "crash_json_payloads", spread=True)
    records, _ = run_concurrently(
        spark,
        [
            partial(
                store,
                json_records.explode_payloads(payloads, REPORT_SCHEMA),
                f"{output}/records",
            ),
            partial(
                store,
                json_records.get_malformed_payloads(payloads),
                f"{output}/quarantine",
            ),
        ],
    )
    return records


def clean_json_handoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the records from all JSON payloads, export them as JSON and load the clean table from that export."""
    output = output or new_temp_path(spark, "handoff")
    cleaned = clean(
        json_import(spark, data_dir, output).drop("payload_id", "record_no")
    )
    json_records.write_records(cleaned, f"{output}/handoff")
    reloaded = json_records.read_records(spark, f"{output}/handoff", cleaned.schema)
    return store(reloaded, f"{output}/{CLEAN_TABLE}")

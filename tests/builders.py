"""Test data builders. All reports, including the deliberately invalid ones, are synthetic."""

import csv
import io
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashmart.operators.columns import create_small_dataframe
from crashmart.schema import INPUT_SCHEMAS, REPORT_COLUMNS, REPORT_SCHEMA

CSV_HEADER = ",".join(REPORT_COLUMNS)

# A local time skipped by the DST transition in the test session's time zone.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)

_DEFAULT_REPORT = {
    "crash_date": datetime(2023, 7, 29, 13, 0),
    "traffic_control_device": "SIGNAL",
    "weather_condition": "CLEAR",
    "lighting_condition": "DAYLIGHT",
    "first_crash_type": "REAR END",
    "trafficway_type": "ONE WAY",
    "alignment": "STRAIGHT",
    "roadway_surface_cond": "DRY",
    "road_defect": "NONE",
    "crash_type": "DAMAGE ONLY",
    "intersection_related_i": "N",
    "damage": "$501 - $1,500",
    "prim_contributory_cause": "SPEEDING",
    "num_units": 2,
    "most_severe_injury": "UNHURT",
    "injuries_total": 0,
    "injuries_fatal": 0,
    "injuries_incapacitating": 0,
    "injuries_non_incapacitating": 0,
    "injuries_reported_not_evident": 0,
    "injuries_no_indication": 2,
    "crash_hour": 13,
    "crash_day_of_week": 7,
    "crash_month": 7,
}


def report(**overrides: object) -> dict[str, object]:
    """Return the default report with the given columns overridden or added."""
    return _DEFAULT_REPORT | overrides


def make_edge_case_reports() -> list[dict[str, object]]:
    """Return reports covering nulls, blanks, special characters, and unusual amounts and timestamps."""
    return [
        dict.fromkeys(REPORT_COLUMNS),
        dict.fromkeys(REPORT_COLUMNS),
        report(crash_date=DST_GAP_TIME, weather_condition="\u3000Fog\u00a0\n"),
        report(crash_date=DST_GAP_TIME, weather_condition="fog"),
        report(
            crash_date=datetime(2018, 12, 1, 23, 59, 59, 999_999),
            weather_condition=" \t",
            road_defect="",
        ),
        report(
            prim_contributory_cause='O\'BRIEN \\ "WAY" 🚧', damage="$900 - $401 - $7"
        ),
        report(prim_contributory_cause="\uff21 WIDE LETTER", damage=" turnover "),
        report(
            prim_contributory_cause="🚗 FIRST",
            damage="$-5 - $1,0,0",
            num_units=-3,
            crash_hour=99,
        ),
        report(
            lighting_condition=None,
            roadway_surface_cond="DAYLIGHT",
            injuries_total=7,
            injuries_fatal=None,
        ),
        report(
            lighting_condition="DAYLIGHT",
            roadway_surface_cond=None,
            most_severe_injury="N/A",
        ),
    ]


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows keyed by column name. Missing columns are null."""
    return create_small_dataframe(
        spark, (list(map(row.get, schema.names)) for row in rows), schema
    )


def to_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows keyed by column name."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write each named table to ``folder`` as Parquet and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def make_csv_line(**overrides: object) -> str:
    """Return the default report as a CSV record with the given fields overridden."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        (report(crash_date="07/29/2023 01:00:00 PM") | overrides).values()
    )
    return buffer.getvalue()


def write_csv(path: Path, lines: Iterable[str], line_end: str = "\n") -> None:
    """Write a CSV file with the standard report header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in (CSV_HEADER, *lines)).encode())


def evaluate_scalar_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    inputs: Iterable,
    data_type: str = "STRING",
) -> dict:
    """Apply a scalar function and return a mapping from each input to its result."""
    input_df = create_small_dataframe(spark, zip(inputs), f"given {data_type}")
    return dict(input_df.select("given", function("given")).collect())

"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from crashmart.schema import INPUT_SCHEMAS
from crashmart.session import (
    ROWS_PER_TASK,
    SMALL_TABLE_BYTES,
    build_session,
    session_settings,
)
from crashmart.sources.workspace import SHARED_FOLDER_SETTING
from tests.builders import CSV_HEADER, make_edge_case_reports, make_csv_line

_TEST_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with DST to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Chicago",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session shared by all tests."""
    session = build_session("local[*]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that a few dozen rows exercise the large-table code paths."""
    with session_settings(spark, {SMALL_TABLE_BYTES: "1000", ROWS_PER_TASK: "10"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default thresholds and once with :func:`large_tables`."""
    if request.param == "large":
        request.getfixturevalue("large_tables")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables large enough to test the accuracy of estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables plus edge cases, skewed so one row makes up a third of each report table."""
    folder = tmp_path_factory.mktemp("tables")
    for name in (*INPUT_SCHEMAS, "lineitem"):
        sample = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        synthetic = pa.Table.from_pylist(
            _make_synthetic_rows(name, sample), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, synthetic]), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_synthetic_rows(table_name: str, sample: pa.Table) -> list[dict]:
    """Return synthetic rows for a table, including deliberately malformed CSV lines and JSON payloads."""
    duplicates = sample.drop_null().slice(0, 1).to_pylist() * (sample.num_rows // 2)
    match table_name:
        case "raw_accidents":
            return make_edge_case_reports() + duplicates
        case "typed_accidents":
            return [
                row | {"id": 2**40 + 3 * n}
                for n, row in enumerate(make_edge_case_reports() + duplicates)
            ]
        case "crash_deliveries":
            batches = [
                {"batch_id": f"2025-01-0{day}", "received_at": datetime(2025, 1, day)}
                for day in (2, 6)
            ]
            return [
                row | batch for row in make_edge_case_reports() for batch in batches
            ] + duplicates
        case "prior_facts":
            return [{}, {"id": -1, "id_causa": -7, "id_tiempo": 2**50}, *duplicates]
        case "lineitem":
            return [{"l_orderkey": 1, "l_tax": float("nan")}, *duplicates]
        case "crash_csv_lines":
            lines = [
                CSV_HEADER,
                "",
                " ",
                CSV_HEADER,
                '"',
                'a"b,"c""d"',
                make_csv_line() + ",",
                make_csv_line(num_units=" 3 "),
            ]
            return [
                {"file_name": "odd 100%+.csv", "line_no": n, "line_text": t}
                for n, t in enumerate(lines, 1)
            ]
        case "crash_json_payloads":
            payloads = [
                "[{}]",
                "[{}] more",
                "[{}, 1]",
                "[null]",
                "{}",
                '[{"damage": 5, "num_units": "2"}]',
            ]
            return [
                {"payload_id": -n, "payload": text}
                for n, text in enumerate(payloads, 1)
            ]
    return []

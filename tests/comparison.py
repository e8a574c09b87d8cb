"""Helpers for order-independent comparison of Spark results with expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

# Exceptions that a failed Spark action can raise.
JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables it references in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics exclude NaN, so DuckDB would otherwise assume the data contains none.
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows, nulls first. Float columns are the last sort keys, so rounding rarely affects order."""
    return list(
        zip(*(column.to_pylist() for column in _sort_table(table).columns), strict=True)
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [row[0] for row in collect_sorted_rows(df.select(column))]


def count_row_occurrences(df: DataFrame) -> Counter[tuple]:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    if actual.columns == expected.columns:
        return
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Each write generates new file names, so equal sets imply no rewrite."""
    return set(Path(folder).rglob("*.parquet"))


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(pc.field(field.name), "ascending") for field in sort_fields],
        null_placement="at_start",
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

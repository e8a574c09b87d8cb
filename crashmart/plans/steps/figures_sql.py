"""DuckDB SQL for the individual profiling metrics."""

from crashmart.plans.common_sql import cells, mode_sql, union
from crashmart.plans.profiling_sql import (
    density_curve_sql,
    describe_sql,
    preview_sql,
    histogram_sql,
    value_counts_sql,
)
from crashmart.schema import (
    CIRCUMSTANCE_COLUMNS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
)

ROW_COUNT = "SELECT count(*) AS row_count FROM raw_accidents"
CELL_COUNT = f"SELECT *, 24::BIGINT AS column_count, row_count * 24 AS cell_count FROM ({ROW_COUNT})"
DUPLICATE_COUNT = """
    SELECT (SELECT count(*) FROM typed_accidents) - count(*) AS duplicate_rows
    FROM (SELECT DISTINCT * EXCLUDE id FROM typed_accidents)
"""
SCHEMA_PROFILE = union(
    f"""SELECT '{c.name}' AS column_name, {ordinal}::BIGINT AS ordinal, '{c.dataType.simpleString()}' AS data_type,
               count({c.name}) AS non_null, count(*) - count({c.name}) AS null_rows FROM raw_accidents"""
    for ordinal, c in enumerate(REPORT_SCHEMA, start=1)
)
NULL_COUNTS = f"SELECT column_name, null_rows FROM ({SCHEMA_PROFILE})"
TIME_RANGE = (
    "SELECT min(crash_date) AS earliest, max(crash_date) AS latest FROM raw_accidents"
)
PREVIEW = preview_sql(5)
DESCRIBE = describe_sql("raw_accidents", NUMERIC_COLUMNS)
DISTINCT_COUNTS = union(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values FROM raw_accidents"
    for name in REPORT_COLUMNS[1:]
)
FREQUENCY_ORDER = value_counts_sql(CIRCUMSTANCE_COLUMNS)
COLUMN_MODE = union(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS mode FROM {mode_sql(name, 'raw_accidents')}"
    for name in REPORT_COLUMNS[1:]
)
COLUMN_MEDIAN = f"""
    SELECT column_name, median(value::DOUBLE) AS median
    FROM {cells("raw_accidents", NUMERIC_COLUMNS)} WHERE value IS NOT NULL GROUP BY 1
"""
HISTOGRAM = histogram_sql(cells("raw_accidents", NUMERIC_COLUMNS))
DENSITY_CURVE = density_curve_sql(cells("raw_accidents", NUMERIC_COLUMNS))

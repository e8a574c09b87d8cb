"""DuckDB SQL for exact data profiling."""

from collections.abc import Sequence
from itertools import combinations, product

from crashmart.plans.common_sql import (
    cells,
    comma_join,
    quartiles_sql,
    statistics,
    union,
    with_bounds,
)
from crashmart.schema import (
    DAMAGE_BOUNDS,
    INPUT_SCHEMAS,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    TYPED_SCHEMA,
    WHOLE,
)


def preview_sql(limit: int) -> str:
    """Build the query for the first ``limit`` typed reports by id, with row numbers."""
    return f"SELECT row_number() OVER (ORDER BY id) AS row_no, * FROM typed_accidents ORDER BY id LIMIT {limit}"


def describe_sql(table: str, columns: Sequence[str]) -> str:
    """Build the query for summary statistics of the given numeric columns."""
    return union(
        f"""SELECT '{name}' AS column_name, count(x) AS n, count(*) - count(x) AS missing, {statistics("x")}
            FROM (SELECT if(isnan({name}), NULL, {name}::DOUBLE) AS x FROM {table})"""
        for name in columns
    )


def value_counts_sql(columns: Sequence[str]) -> str:
    """Build the query for the frequency and rank of every non-null value in the given raw columns."""
    return f"""
        SELECT column_name, value AS value_text, count(*) AS frequency,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS frequency_rank
        FROM {cells("raw_accidents", columns, "{}::VARCHAR")} WHERE value IS NOT NULL GROUP BY 1, 2
    """


def histogram_sql(subquery: str) -> str:
    """Build the query for a 30-bin histogram per column.

    ``subquery`` must return ``column_name`` and ``value``.
    """
    return f"""
        WITH v AS (FROM {subquery} WHERE value IS NOT NULL),
        bins AS (
            SELECT column_name, if(min(value) = max(value), 0.5, 0)::DOUBLE AS pad,
                   min(value) - pad AS lo, max(value) + pad AS hi, unnest(range(30)) AS bin
            FROM v GROUP BY 1)
        SELECT b.column_name, bin, lo + bin * (hi - lo) / 30 AS bin_low,
               lo + (bin + 1) * (hi - lo) / 30 AS bin_high, count(value) AS frequency
        FROM bins b LEFT JOIN v ON v.column_name = b.column_name AND (value - lo) * 30 >= bin * (hi - lo)
                               AND ((value - lo) * 30 < (bin + 1) * (hi - lo) OR bin = 29)
        GROUP BY ALL
    """


def density_curve_sql(subquery: str) -> str:
    """Build the query for a 200-point Gaussian kernel density curve per column.

    ``subquery`` must return ``column_name`` and ``value``.
    """
    return f"""
        WITH v AS (FROM {subquery} WHERE value IS NOT NULL),
        grid AS (
            SELECT column_name, min(value) AS lo, max(value) AS hi,
                   stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, unnest(range(200)) AS point
            FROM v GROUP BY 1 HAVING lo < hi),
        curve AS (
            SELECT column_name, point, x, bandwidth,
                   sum(copies * exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())
                       * (hi - lo) / 30) AS height
            FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM grid)
            JOIN (SELECT *, count(*) AS copies FROM v GROUP BY ALL) USING (column_name) GROUP BY ALL)
        SELECT * REPLACE (if(height < 1e-9, 0, height) AS height) FROM curve
    """


def _overview_sql(table: str) -> str:
    columns = INPUT_SCHEMAS[table].names
    non_id_columns = comma_join(name for name in columns if name != "id")
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)}::BIGINT AS column_count,
               count(*) * {len(columns)} AS cell_count,
               min(crash_date) AS first_crash, max(crash_date) AS last_crash,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT {non_id_columns} FROM {table})) AS duplicates_without_id
        FROM {table}
    """


PROFILE_REPORT = union(
    f"""SELECT '{field.name}' AS column_name, {ordinal}::BIGINT AS ordinal, '{field.dataType.simpleString()}' AS data_type,
               count(v) AS non_null, count(*) - count(v) AS null_rows, count(DISTINCT v) AS distinct_values,
               {statistics("x")}
        FROM (SELECT {field.name} AS v, {field.name if field.dataType == WHOLE else "NULL"}::DOUBLE AS x FROM typed_accidents)"""
    for ordinal, field in enumerate(TYPED_SCHEMA, start=1)
)

TABLE_OVERVIEW = union(
    map(_overview_sql, ("raw_accidents", "typed_accidents", "crash_deliveries"))
)

PREVIEW_ROWS = preview_sql(10)

DESCRIBE_CONTINUOUS = describe_sql(
    "lineitem",
    "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax".split(),
)

VALUE_COUNTS = value_counts_sql(REPORT_COLUMNS[1:])

CORRELATION_MATRIX = union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS r
        FROM typed_accidents WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(NUMERIC_COLUMNS, repeat=2)
)

_MEAN_RANK = "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2"

RANK_CORRELATIONS = union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, nullif(corr(x, y), 'NaN'::DOUBLE) AS rho
        FROM (SELECT {_MEAN_RANK.format(a)} AS x, {_MEAN_RANK.format(b)} AS y
              FROM typed_accidents WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)

_OUTLIER_SIDES_CTE = f"""
    WITH v AS (FROM {cells("typed_accidents", NUMERIC_COLUMNS)} WHERE value IS NOT NULL),
    sides AS (
        SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low'
                       WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'inside' END AS side
        FROM v JOIN (SELECT column_name, {quartiles_sql("value::DOUBLE")} FROM v GROUP BY 1) USING (column_name))
"""

BOX_STATS = f"""
    {_OUTLIER_SIDES_CTE}
    SELECT column_name, count(value) AS n, q1, median, q3,
           least(min(value) FILTER (side != 'low'), q1) AS whisker_low,
           greatest(max(value) FILTER (side != 'high'), q3) AS whisker_high,
           count(*) FILTER (side != 'inside') AS outliers
    FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN sides USING (column_name)
    GROUP BY column_name, q1, median, q3
"""

BOX_OUTLIERS = f"""
    {_OUTLIER_SIDES_CTE}
    SELECT column_name, value AS outlier_value, side, count(*) AS frequency
    FROM sides WHERE side != 'inside' GROUP BY ALL
"""

DAMAGE_HISTOGRAM = histogram_sql(cells(with_bounds("typed_accidents"), DAMAGE_BOUNDS))

DAMAGE_DENSITY_CURVE = density_curve_sql(
    cells(with_bounds("typed_accidents"), DAMAGE_BOUNDS)
)

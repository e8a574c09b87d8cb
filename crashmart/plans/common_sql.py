"""Shared helpers for the ``*_sql`` modules, which define a DuckDB reference query for each job.

The queries prioritize clarity over speed and share no logic with the jobs. Tests compare their results.
"""

from collections.abc import Iterable

from crashmart.schema import CLEAN_COLUMNS, REPORT_COLUMNS

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CASUALTY_AGGS = "coalesce(sum(injuries_total), 0)::BIGINT AS injuries, coalesce(sum(injuries_fatal), 0)::BIGINT AS deaths"


def comma_join(items: Iterable[str]) -> str:
    """Join the items with commas."""
    return ", ".join(items)


def union(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``, matching columns by name."""
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)


def trim_sql(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def standard(expr: str) -> str:
    """Build an expression that trims and uppercases a string."""
    return f"upper({trim_sql(expr)})"


def whole(expr: str) -> str:
    """Build an expression that parses a decimal string as BIGINT, or yields null if it is not an integer."""
    number = f"try_cast({trim_sql(expr)} AS DECIMAL(38, 18))"
    is_integer = (
        f"regexp_full_match({trim_sql(expr)}, '{DECIMAL_PATTERN}') AND {number} % 1 = 0"
    )
    return f"CASE WHEN {is_integer} THEN try_cast({number} AS BIGINT) END"


def parse_amount_sql(expr: str) -> str:
    """Build an expression that parses the integer amount in one part of a money label, or yields null."""
    stripped = trim_sql(f"replace(replace({expr}, '$', ''), ',', '')")
    return f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN try_cast({stripped} AS DOUBLE) END"


def cells(
    table: str, columns: Iterable[str], value_template: str = "{}", keep: str = ""
) -> str:
    """Build a subquery that unpivots columns into ``column_name`` and ``value``, applying the template to each."""
    queries = (
        f"SELECT {keep} '{name}' AS column_name, {value_template.replace('{}', name)} AS value FROM {table}"
        for name in columns
    )
    return f"({union(queries)})"


def quartiles_sql(expr: str) -> str:
    """Build the ``q1``, ``median`` and ``q3`` aggregates."""
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return comma_join(
        f"quantile_cont({expr}, {p}) AS {name}" for name, p in probabilities.items()
    )


def statistics(expr: str) -> str:
    """Build the summary aggregates: mean, sample standard deviation, min, quartiles and max."""
    return (
        f"avg({expr}) AS mean, stddev_samp({expr}) AS stddev,"
        f" min({expr}) AS min_value, {quartiles_sql(expr)}, max({expr}) AS max_value"
    )


def with_bounds(table: str) -> str:
    """Build a subquery that adds ``rule``, ``damage_min`` and ``damage_max``."""
    return f"""(
        SELECT * EXCLUDE (label, low, high),
               CASE WHEN damage IS NULL THEN 'missing'
                    WHEN contains(label, 'OVER') THEN 'over'
                    WHEN NOT (contains(label, '$') AND contains(label, '-')) THEN 'other'
                    WHEN low IS NOT NULL AND high IS NOT NULL THEN 'range'
                    ELSE 'malformed' END AS rule,
               CASE rule WHEN 'over' THEN 1500 WHEN 'range' THEN low END AS damage_min,
               CASE rule WHEN 'range' THEN high END AS damage_max
        FROM (SELECT *, {standard("damage")} AS label,
                     {parse_amount_sql("split_part(label, ' - ', 1)")} AS low,
                     {parse_amount_sql("split_part(label, ' - ', 2)")} AS high
              FROM {table})
    )"""


def mode_sql(column: str, table: str) -> str:
    """Build a subquery for a column's mode, breaking ties by the lowest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def filled(table: str, fill_source: str) -> str:
    """Build a subquery that adds date parts and damage bounds, imputing missing bounds from ``fill_source``."""
    return f"""(
        SELECT * REPLACE (
                   coalesce(damage_min, {mode_sql("damage_min", with_bounds(fill_source))}) AS damage_min,
                   coalesce(damage_max, (SELECT median(damage_max) FROM {with_bounds(fill_source)})) AS damage_max),
               year(crash_date) AS crash_year, day(crash_date) AS crash_day_of_month
        FROM {with_bounds(table)}
    )"""


def with_normalized_weather(table: str) -> str:
    """Build a subquery that trims and lowercases ``weather_condition``."""
    return f"(SELECT * REPLACE (lower({trim_sql('weather_condition')}) AS weather_condition) FROM {table})"


def natural_keys_sql(table: str) -> str:
    """Build a subquery that normalizes ``weather_condition`` and adds ``crash_year``."""
    return f"(SELECT *, year(crash_date) AS crash_year FROM {with_normalized_weather(table)})"


def clean_table_sql(table: str, fill_source: str | None = None) -> str:
    """Build the query that cleans ``table``, with fill values from ``fill_source`` (``table`` by default)."""
    deduplicated = f"(SELECT DISTINCT {comma_join(REPORT_COLUMNS)} FROM {with_normalized_weather(table)})"
    return f"SELECT {comma_join(CLEAN_COLUMNS)} FROM {filled(deduplicated, fill_source or table)}"


def null_safe_equals_sql(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a null-safe equality condition between two tables on the given columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )

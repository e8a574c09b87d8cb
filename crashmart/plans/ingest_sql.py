"""DuckDB SQL for parsing and validating CSV records."""

from crashmart.plans.common_sql import comma_join, trim_sql, union, whole
from crashmart.schema import NUMERIC_COLUMNS, REPORT_COLUMNS, MAX_TEXT_LENGTHS
from crashmart.sources.csv_files import MISSING_TOKENS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_MISSING_TOKENS_SQL = comma_join(f"'{token}'" for token in MISSING_TOKENS)


def _csv_field_sql(index: int) -> str:
    unquoted_expr = f"""if(starts_with(f[{index}], '"'), replace(f[{index}][2:-2], '""', '"'), f[{index}])"""
    return f"CASE WHEN is_sound AND {unquoted_expr} NOT IN ({_MISSING_TOKENS_SQL}) THEN {unquoted_expr} END"


def parse_us_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a month/day/year timestamp with a 12-hour clock, yielding null if invalid."""
    pattern = r"\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M"
    parsed_expr = f"try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p')"
    return f"CASE WHEN regexp_full_match(upper({expr}), '{pattern}') THEN {parsed_expr} END"


def parse_any_timestamp_sql(expr: str) -> str:
    """Build SQL that trims and parses a US or ISO timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    iso_expr = f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN try_cast({trim_sql(expr)} AS TIMESTAMP) END"
    return f"coalesce({parse_us_timestamp_sql(trim_sql(expr))}, {iso_expr})"


TEXT_RECORDS = f"""
    SELECT file_name, line_no, if(is_sound, NULL, line_text) AS malformed_line,
           {comma_join(f"{_csv_field_sql(index)} AS {name}" for index, name in enumerate(REPORT_COLUMNS, start=1))}
    FROM (SELECT *, regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1) AS f,
                 regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*') AND len(f) <= 24 AS is_sound
          FROM crash_csv_lines WHERE line_no != 1 AND line_text != '')
"""

_VIOLATION_CHECKS = [
    ("*", "malformed", "malformed_line", "true"),
    (
        "crash_date",
        "date",
        "crash_date",
        f"{parse_us_timestamp_sql('crash_date')} IS NULL",
    ),
    *((name, "number", name, f"{whole(name)} IS NULL") for name in NUMERIC_COLUMNS),
    *(
        (name, "length", name, f"length({name}) > {max_length}")
        for name, max_length in MAX_TEXT_LENGTHS.items()
    ),
]

VALIDATE_CSV_FILES = f"WITH records AS MATERIALIZED ({TEXT_RECORDS}) " + union(
    f"""SELECT file_name, line_no, '{column}' AS column_name, '{rule}' AS rule, {value_column} AS found
        FROM records WHERE {value_column} IS NOT NULL AND {condition}"""
    for column, rule, value_column, condition in _VIOLATION_CHECKS
)

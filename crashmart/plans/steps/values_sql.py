"""DuckDB SQL equivalents of the parsing, normalization and imputation steps."""

from crashmart.plans.common_sql import (
    parse_amount_sql,
    mode_sql,
    standard,
    trim_sql,
    whole,
    with_bounds,
)
from crashmart.plans.ingest_sql import (
    TEXT_RECORDS,
    parse_any_timestamp_sql,
    parse_us_timestamp_sql,
)

_BOUNDS_SUBQUERY = with_bounds("typed_accidents")

PARSE_TIMESTAMP = f"""
    SELECT file_name, line_no, {parse_us_timestamp_sql("crash_date")} AS crash_date,
           CASE WHEN malformed_line IS NOT NULL THEN 'malformed'
                WHEN crash_date IS NOT NULL AND {parse_us_timestamp_sql("crash_date")} IS NULL THEN 'date' END AS problem
    FROM ({TEXT_RECORDS})
"""
PARSE_TIMESTAMP_LENIENT = f"""
    SELECT file_name, line_no, crash_date, {parse_any_timestamp_sql("crash_date")} AS crash_time
    FROM ({TEXT_RECORDS}) WHERE malformed_line IS NULL
"""
EXTRACT_YEAR = "SELECT id, year(crash_date) AS crash_year FROM typed_accidents"
EXTRACT_DAY = "SELECT id, day(crash_date) AS crash_day_of_month FROM typed_accidents"
NORMALIZE_LOWER = (
    f"SELECT id, lower({trim_sql('weather_condition')}) AS weather FROM typed_accidents"
)
NORMALIZE_UPPER = f"SELECT id, {standard('damage')} AS damage FROM typed_accidents"
TO_INTEGER_LENIENT = (
    f"SELECT age_of_driver, {whole('age_of_driver')} AS age FROM crash_deliveries"
)
TO_INTEGER = f"SELECT id, damage_min::BIGINT AS damage_min, damage_max::BIGINT AS damage_max FROM {_BOUNDS_SUBQUERY}"
CLASSIFY_CONTAINS = f"""
    SELECT *, CASE WHEN contains(damage, 'OVER') THEN 'over'
                   WHEN contains(damage, '$') AND contains(damage, '-') THEN 'range'
                   WHEN damage IS NOT NULL THEN 'other' END AS looks
    FROM ({NORMALIZE_UPPER})
"""
SPLIT_PICK = f"""
    SELECT *, string_split(damage, ' - ')[1] AS first_piece, string_split(damage, ' - ')[2] AS second_piece
    FROM ({NORMALIZE_UPPER})
"""
PARSE_CURRENCY = f"""
    SELECT id, try_cast({parse_amount_sql("first_piece")} AS BIGINT) AS first_amount,
           try_cast({parse_amount_sql("second_piece")} AS BIGINT) AS second_amount
    FROM ({SPLIT_PICK})
"""
SPLIT_MONEY_RANGE = f"SELECT id, damage, damage_min, damage_max FROM {_BOUNDS_SUBQUERY}"
IMPUTE_MODE = f"SELECT id, coalesce(damage_min, {mode_sql('damage_min', _BOUNDS_SUBQUERY)}) AS damage_min FROM {_BOUNDS_SUBQUERY}"
IMPUTE_MEDIAN = f"SELECT id, coalesce(damage_max, median(damage_max) OVER ()) AS damage_max FROM {_BOUNDS_SUBQUERY}"

"""DuckDB reference queries for the cleaning jobs."""

from crashmart.plans.common_sql import (
    clean_table_sql,
    filled,
    comma_join,
    mode_sql,
    with_normalized_weather,
    trim_sql,
    union,
    whole,
    with_bounds,
)
from crashmart.schema import (
    CLEAN_COLUMNS,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    REPORT_COLUMNS,
    TEXT_COLUMNS,
)

CLEAN_RECORDS = clean_table_sql("raw_accidents")

_DISTINCT_DELIVERIES = f"""(
    SELECT DISTINCT {comma_join(REPORT_COLUMNS)},
           lower({trim_sql("road_condition")}) AS road_condition,
           lower({trim_sql("light_condition")}) AS light_condition,
           {whole("age_of_driver")} AS age_of_driver
    FROM {with_normalized_weather("crash_deliveries")}
)"""

CLEAN_RECORDS_OPTIONAL = f"""
    SELECT {comma_join((*CLEAN_COLUMNS[:-4], *OPTIONAL_COLUMNS, *CLEAN_COLUMNS[-4:]))}
    FROM {filled(_DISTINCT_DELIVERIES, "crash_deliveries")}
"""

CLEAN_RECORDS_BASIC = f"SELECT id, {comma_join(CLEAN_COLUMNS)} FROM {filled('typed_accidents', 'typed_accidents')}"

DAMAGE_LABEL_AUDIT = f"""
    SELECT damage, rule, damage_min, damage_max, count(*) AS frequency
    FROM {with_bounds("raw_accidents")} GROUP BY ALL
"""


def _imputation_audit_sql(bound_col: str, fill_col: str) -> str:
    return f"""
        SELECT '{bound_col}' AS column_name, max({fill_col}) AS fill_value,
               count(*) - count({bound_col}) AS nulls_before,
               count(*) - count(coalesce({bound_col}, {fill_col})) AS nulls_after,
               avg({bound_col}) AS mean_before, avg(coalesce({bound_col}, {fill_col})) AS mean_after,
               count(*) FILTER (
                   {bound_col} IS NULL AND coalesce(damage_max, fill_max) < coalesce(damage_min, fill_min)
               ) AS inverted_rows
        FROM with_fills
    """


IMPUTATION_AUDIT = f"""
    WITH bounds AS {with_bounds("raw_accidents")},
    with_fills AS (
        SELECT *, {mode_sql("damage_min", "bounds")} AS fill_min, median(damage_max) OVER () AS fill_max
        FROM bounds)
    {union([_imputation_audit_sql("damage_min", "fill_min"), _imputation_audit_sql("damage_max", "fill_max")])}
"""

_FILLED_TEXT = (
    f"coalesce({c}, {mode_sql(c, 'typed_accidents')}) AS {c}" for c in TEXT_COLUMNS
)
_FILLED_NUMBERS = (
    f"coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER ()) AS {c}"
    for c in NUMERIC_COLUMNS
)

IMPUTE_ALL_COLUMNS = f"SELECT * REPLACE ({comma_join((*_FILLED_TEXT, *_FILLED_NUMBERS))}) FROM typed_accidents"

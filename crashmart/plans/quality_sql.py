"""DuckDB SQL equivalents of the data quality checks."""

from crashmart.plans.common_sql import cells, comma_join, standard
from crashmart.schema import CATEGORY_COLUMNS, REPORT_COLUMNS

CONSISTENCY_CHECKS = """
    WITH reports AS (FROM typed_accidents)
    SELECT * FROM (
        SELECT id, 'crash_hour' AS column_name, crash_hour AS found, hour(crash_date) AS expected FROM reports
        UNION ALL SELECT id, 'crash_day_of_week', crash_day_of_week, dayofweek(crash_date) + 1 FROM reports
        UNION ALL SELECT id, 'crash_month', crash_month, month(crash_date) FROM reports
        UNION ALL SELECT id, 'injuries_total', injuries_total, injuries_fatal + injuries_incapacitating
                         + injuries_non_incapacitating + injuries_reported_not_evident FROM reports)
    WHERE found != expected
"""

_NULL_COLUMN_NAMES = comma_join(
    f"if({name} IS NULL, '{name}', NULL)" for name in REPORT_COLUMNS
)

MISSING_VALUE_PATTERNS = f"""
    SELECT concat_ws(', ', {_NULL_COLUMN_NAMES}) AS missing_columns,
           list_count([{_NULL_COLUMN_NAMES}]) AS missing_count, count(*) AS reports
    FROM raw_accidents GROUP BY 1, 2
"""

MONTHLY_COMPLETENESS = f"""
    SELECT date_trunc('month', crash_date)::DATE AS month, column_name, count(*) AS reports,
           count(*) FILTER (value) AS null_rows, null_rows / reports AS null_share
    FROM {cells("raw_accidents", REPORT_COLUMNS[1:], "{} IS NULL", keep="crash_date,")} GROUP BY 1, 2
"""

LABEL_VARIANTS = f"""
    WITH spelled AS (
        SELECT *, {standard("value")} AS label, count(*) OVER (PARTITION BY column_name, value) AS copies
        FROM {cells("raw_accidents", CATEGORY_COLUMNS)} WHERE value IS NOT NULL),
    compared AS (
        SELECT *, first(value) OVER (PARTITION BY column_name, label ORDER BY copies DESC, value) AS usual
        FROM spelled)
    SELECT column_name, label, count(DISTINCT value) AS spellings, usual AS usual_spelling,
           count(*) AS reports, count(*) FILTER (value != usual) AS stray_reports
    FROM compared GROUP BY column_name, label, usual HAVING spellings > 1
"""

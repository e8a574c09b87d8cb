"""DuckDB reference queries for the delivery jobs."""

from crashmart.plans.common_sql import CASUALTY_AGGS, comma_join
from crashmart.schema import REPORT_COLUMNS

MERGE_DELIVERIES_INTO_RAW = f"""
    SELECT * FROM raw_accidents
    UNION ALL (SELECT {comma_join(REPORT_COLUMNS)} FROM crash_deliveries EXCEPT SELECT * FROM raw_accidents)
"""

UPSERT_DAILY_SUMMARY = f"""
    SELECT crash_date::DATE AS crash_day, count(*) AS reports, {CASUALTY_AGGS}, max(batch_id) AS last_batch_id
    FROM (SELECT * FROM raw_accidents UNION ALL BY NAME SELECT * FROM crash_deliveries) GROUP BY 1
"""

"""DuckDB SQL equivalent of the incremental refresh, computed as a full rebuild after every batch."""

from crashmart.plans.common_sql import (
    filled,
    comma_join,
    with_normalized_weather,
    with_bounds,
)
from crashmart.schema import CLEAN_COLUMNS, REPORT_COLUMNS

REFRESH_CLEAN_TABLE = f"""
    WITH offered AS MATERIALIZED (
        SELECT *, NULL::VARCHAR AS batch_id, 0 AS step FROM raw_accidents UNION ALL
        SELECT {comma_join(REPORT_COLUMNS)}, batch_id, dense_rank() OVER (ORDER BY batch_id) FROM crash_deliveries),
    steps AS (SELECT step, batch_id FROM offered UNION SELECT 0, NULL),
    bounds AS MATERIALIZED (SELECT step, damage_min, damage_max FROM {with_bounds("offered")}),
    fills AS (
        SELECT *, (SELECT damage_min FROM bounds WHERE bounds.step <= steps.step AND damage_min IS NOT NULL
                   GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS fill_min,
               (SELECT median(damage_max) FROM bounds WHERE bounds.step <= steps.step) AS fill_max
        FROM steps),
    changes AS MATERIALIZED (
        SELECT step, batch_id, fill_min IS DISTINCT FROM lag(fill_min) OVER (ORDER BY step) AS moved_min,
               fill_max IS DISTINCT FROM lag(fill_max) OVER (ORDER BY step) AS moved_max
        FROM fills),
    survivors AS (
        SELECT {comma_join(REPORT_COLUMNS)}, min(step) AS added, first(batch_id ORDER BY step) AS added_batch,
               count(damage_min) = 0 AS lacks_min, count(damage_max) = 0 AS lacks_max
        FROM {with_bounds(with_normalized_weather("offered"))} GROUP BY {comma_join(REPORT_COLUMNS)})
    SELECT {comma_join(CLEAN_COLUMNS)}, added_batch,
           (SELECT max(batch_id) FROM changes
            WHERE step > added AND (lacks_min AND moved_min OR lacks_max AND moved_max)) AS revised_batch
    FROM {filled("survivors", "offered")}
"""

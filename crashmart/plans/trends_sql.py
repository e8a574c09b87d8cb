"""DuckDB SQL equivalents of the trend reports."""

from crashmart.plans.common_sql import (
    CASUALTY_AGGS,
    cells,
    null_safe_equals_sql,
    standard,
)
from crashmart.schema import CIRCUMSTANCE_COLUMNS

TOP_CAUSES_BY_YEAR = f"""
    WITH causes AS (
        SELECT year(crash_date) AS crash_year, {standard("prim_contributory_cause")} AS cause,
               count(*) AS crashes, {CASUALTY_AGGS}
        FROM (SELECT DISTINCT * FROM raw_accidents)
        WHERE crash_date IS NOT NULL AND prim_contributory_cause IS NOT NULL GROUP BY 1, 2),
    ranks AS (
        SELECT *, row_number() OVER (PARTITION BY crash_year ORDER BY crashes DESC, cause) AS cause_rank,
               crashes / sum(crashes) OVER (PARTITION BY crash_year) AS share
        FROM causes)
    SELECT r.crash_year, r.cause, r.cause_rank, r.crashes, r.injuries, r.share, p.cause_rank AS previous_rank
    FROM ranks r LEFT JOIN ranks p ON p.cause = r.cause AND p.crash_year = r.crash_year - 1
    WHERE r.cause_rank <= 10
"""

DAILY_SPIKES = """
    WITH reports AS (SELECT DISTINCT *, crash_date::DATE AS crash_day FROM raw_accidents),
    calendar AS (
        SELECT unnest(generate_series(min(crash_day), max(crash_day), INTERVAL 1 DAY))::DATE AS crash_day
        FROM reports),
    days AS (
        SELECT crash_day, count(crash_date) AS crashes FROM calendar LEFT JOIN reports USING (crash_day) GROUP BY 1),
    compared AS (
        SELECT *, if(count(*) OVER w = 28, avg(crashes) OVER w, NULL) AS baseline,
               if(count(*) OVER w = 28, stddev_samp(crashes) OVER w, NULL) AS spread
        FROM days WINDOW w AS (ORDER BY crash_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT *, (crashes - baseline) / nullif(spread, 0) AS z_score, coalesce(z_score > 3, false) AS is_spike
    FROM compared
"""

WEATHER_DAY_EFFECT = f"""
    WITH reports AS (
        SELECT crash_date::DATE AS crash_day, {standard("weather_condition")} AS stated
        FROM (SELECT DISTINCT * FROM raw_accidents) WHERE crash_date IS NOT NULL),
    days AS (
        SELECT crash_day, first(stated ORDER BY copies DESC, stated NULLS FIRST) AS weather, count(*) AS n
        FROM (SELECT *, count(*) OVER (PARTITION BY crash_day, stated) AS copies FROM reports) GROUP BY 1)
    SELECT weather, count(*) AS days, sum(n)::BIGINT AS crashes, sum(usual) AS expected, crashes / expected AS ratio
    FROM (SELECT *, avg(n) OVER (PARTITION BY strftime(crash_day, '%Y %m %a')) AS usual FROM days) GROUP BY 1
"""

CIRCUMSTANCE_TRENDS = f"""
    WITH crashes AS (
        SELECT *, year(crash_date) AS y, month(crash_date) AS m
        FROM (SELECT DISTINCT * FROM raw_accidents WHERE crash_date IS NOT NULL)),
    counts AS (
        SELECT column_name, value AS label, y, m, count(*) AS n
        FROM {cells("crashes", CIRCUMSTANCE_COLUMNS, standard("{}"), keep="y, m,")} GROUP BY ALL),
    labels AS MATERIALIZED (
        SELECT row_number() OVER () AS number, *
        FROM (SELECT column_name, label, sum(n)::BIGINT AS crashes FROM counts GROUP BY ALL)),
    shares AS (
        SELECT number, months.y, months.m, coalesce(n, 0) / total AS share
        FROM labels CROSS JOIN (SELECT y, m, count(*) AS total FROM crashes GROUP BY ALL) months
        LEFT JOIN counts ON {null_safe_equals_sql("labels", "counts", ["column_name", "label"])}
                        AND {null_safe_equals_sql("months", "counts", ["y", "m"])}),
    slopes AS (
        SELECT number, (b.share - a.share) / (b.y - a.y) AS slope
        FROM shares a JOIN shares b USING (number, m) WHERE a.y < b.y)
    SELECT column_name, label, crashes, count(slope) AS pairs, count(*) FILTER (slope > 0) AS rising,
           count(*) FILTER (slope < 0) AS falling, median(slope) AS share_per_year
    FROM labels LEFT JOIN slopes USING (number) GROUP BY ALL
"""

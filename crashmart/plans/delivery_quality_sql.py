"""DuckDB reference queries for the delivery quality jobs."""

from crashmart.plans.common_sql import cells, comma_join, mode_sql, with_bounds
from crashmart.schema import REPORT_COLUMNS, TEXT_COLUMNS

BATCH_DRIFT = f"""
    WITH delivered AS (
        SELECT batch_id, column_name, value, count(*) AS in_batch, 0 AS in_raw
        FROM {cells("crash_deliveries", TEXT_COLUMNS, keep="batch_id,")} GROUP BY ALL),
    held AS (
        SELECT unnest((SELECT list(DISTINCT batch_id) FROM crash_deliveries)), column_name, value, 0, in_raw
        FROM (SELECT *, count(*) AS in_raw FROM {cells("raw_accidents", TEXT_COLUMNS)} GROUP BY ALL)),
    counted AS (
        SELECT batch_id, column_name, value, sum(in_batch) AS in_batch, sum(in_raw) AS in_raw
        FROM (FROM delivered UNION ALL FROM held) GROUP BY ALL),
    shares AS (
        SELECT *, in_batch / sum(in_batch) OVER w - in_raw / nullif(sum(in_raw) OVER w, 0) AS gap
        FROM counted WINDOW w AS (PARTITION BY batch_id, column_name))
    SELECT batch_id, column_name, sum(in_batch)::BIGINT AS batch_rows,
           sum(if(value IS NULL, in_batch, 0))::BIGINT AS null_rows,
           count(value) FILTER (in_raw = 0) AS new_values, sum(abs(gap)) / 2 AS distance
    FROM shares GROUP BY ALL
"""

DELIVERY_LATENESS = f"""
    SELECT batch_id, count(*) AS reports, count(*) - count(lag) AS undated,
           count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 48) AS late,
           count(*) FILTER (first_batch < batch_id) AS sent_before,
           quantile_cont(lag, 0.5) FILTER (lag >= 0) AS median_lag,
           quantile_cont(lag, 0.95) FILTER (lag >= 0) AS p95_lag
    FROM (SELECT batch_id, (epoch_us(received_at) - epoch_us(crash_date)) / 3600e6 AS lag,
                 min(batch_id) OVER (PARTITION BY {comma_join(REPORT_COLUMNS)}) AS first_batch
          FROM crash_deliveries)
    GROUP BY batch_id
"""

BATCH_FILL_SHIFT = f"""
    WITH history AS {with_bounds("raw_accidents")},
    batches AS (
        SELECT batch_id, count(*) - count(damage_min) AS missing_min,
               count(*) - count(damage_max) AS missing_max,
               first(damage_min ORDER BY copies DESC, damage_min) AS fill_min, median(damage_max) AS fill_max
        FROM (SELECT *, count(damage_min) OVER (PARTITION BY batch_id, damage_min) AS copies
              FROM {with_bounds("crash_deliveries")})
        GROUP BY batch_id)
    SELECT *, fill_min - {mode_sql("damage_min", "history")} AS min_shift,
           fill_max - (SELECT median(damage_max) FROM history) AS max_shift
    FROM batches
"""


def _first_arrivals_sql(table: str) -> str:
    return f"""(
        SELECT crash_date::DATE AS crash_day, min(received_at)::DATE AS arrival
        FROM {table} GROUP BY {comma_join(REPORT_COLUMNS)} HAVING crash_day <= arrival
    )"""


def _nowcast_sql(arrivals: str) -> str:
    return f"""
        WITH reports AS (
            SELECT crash_day, arrival - crash_day AS delay, max(arrival) OVER () - crash_day AS age,
                   max(arrival) OVER () - min(arrival) OVER () AS span
            FROM {arrivals}),
        cells AS (SELECT crash_day, age, delay, count(*) AS n FROM reports WHERE age <= span GROUP BY ALL),
        steps AS (
            SELECT step, sum(n) FILTER (delay < step) / sum(n) AS share
            FROM (SELECT *, unnest(range(delay, age + 1)) AS step FROM cells) GROUP BY step),
        days AS (
            SELECT crash_day, reported,
                   coalesce((SELECT product(share) FROM steps WHERE step > age), 1)
                   * (SELECT avg((delay <= span)::INT) FROM reports) AS completeness
            FROM (SELECT crash_day, age, sum(n)::BIGINT AS reported FROM cells GROUP BY ALL))
        SELECT *, reported / completeness AS expected FROM days
    """


CRASH_COUNT_NOWCAST = _nowcast_sql(_first_arrivals_sql("crash_deliveries"))

NOWCAST_BACKTEST = f"""
    FROM ({_nowcast_sql(_first_arrivals_sql("crash_delivery_year") + " WHERE arrival <= '2024-06-30'")})
    JOIN (SELECT crash_day, count(*) AS eventual FROM {_first_arrivals_sql("crash_delivery_year")} GROUP BY ALL)
    USING (crash_day)
"""

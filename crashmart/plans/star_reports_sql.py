"""DuckDB SQL equivalents of the star schema reports."""

from crashmart.plans.common_sql import CASUALTY_AGGS, comma_join, standard
from crashmart.schema import TRAFFIC

MONTHLY_TREND = f"""
    WITH facts AS MATERIALIZED (
        SELECT *, make_date(crash_year, crash_month, 1) AS first_day
        FROM prior_facts JOIN prior_dim_tiempo USING (id_tiempo)
        WHERE crash_year BETWEEN 1 AND 9999 AND crash_month BETWEEN 1 AND 12),
    calendar AS (
        SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day
        FROM facts),
    months AS (
        SELECT first_day, count(id_tiempo) AS crashes, {CASUALTY_AGGS}
        FROM calendar LEFT JOIN facts USING (first_day) GROUP BY 1)
    SELECT year(first_day) AS crash_year, month(first_day) AS crash_month, crashes, injuries, deaths,
           if(row_number() OVER w > 11, avg(crashes) OVER (w ROWS 11 PRECEDING), NULL) AS moving_average,
           crashes / nullif(lag(crashes, 12) OVER w, 0) - 1 AS yearly_change
    FROM months WINDOW w AS (ORDER BY first_day)
"""

HOUR_WEEKDAY_MATRIX = """
    SELECT crash_day_of_week, crash_hour, count(id_tiempo) AS crashes,
           count(*) FILTER (injuries_total > 0) AS injury_crashes,
           crashes / nullif(sum(count(id_tiempo)) OVER (), 0) AS share,
           injury_crashes / nullif(crashes, 0) AS injury_rate
    FROM (SELECT range AS crash_day_of_week, unnest(range(24)) AS crash_hour FROM range(1, 8))
    LEFT JOIN (FROM prior_facts JOIN prior_dim_tiempo USING (id_tiempo)) USING (crash_day_of_week, crash_hour)
    GROUP BY 1, 2
"""

CONDITIONS_CUBE = f"""
    SELECT grouping(lighting_condition, roadway_surface_cond, weather_condition) AS rolled_up,
           lighting_condition, roadway_surface_cond, weather_condition,
           count(*) AS crashes, {CASUALTY_AGGS}, injuries / crashes AS injuries_per_crash
    FROM prior_facts JOIN prior_dim_clima USING (id_clima)
    GROUP BY CUBE (lighting_condition, roadway_surface_cond, weather_condition) HAVING crashes > 0
"""

SEVERITY_BY_CAUSE = f"""
    SELECT *, crashes / sum(crashes) OVER (PARTITION BY cause) AS share,
           share / (sum(crashes) OVER (PARTITION BY severity) / sum(crashes) OVER ()) AS lift
    FROM (SELECT {standard("prim_contributory_cause")} AS cause, {standard("most_severe_injury")} AS severity,
                 count(*) AS crashes
          FROM prior_facts JOIN prior_dim_causa USING (id_causa) JOIN prior_dim_lesion USING (id_lesion)
          GROUP BY 1, 2)
"""

ROAD_LAYOUT_RISK = f"""
    WITH layouts AS (
        SELECT {comma_join(f"{standard(name)} AS {name}" for name in TRAFFIC.key_columns)},
               count(*) AS crashes, count(*) FILTER (is_serious) AS serious_crashes
        FROM (SELECT *, injuries_fatal > 0 OR injuries_incapacitating > 0 AS is_serious FROM prior_facts)
        JOIN prior_dim_trafico USING (id_trafico) WHERE is_serious IS NOT NULL GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (z, reach), serious_crashes / crashes AS serious_rate,
           (serious_crashes + z * z / 2 - reach) / (crashes + z * z) AS rate_low,
           (serious_crashes + z * z / 2 + reach) / (crashes + z * z) AS rate_high
    FROM (SELECT *, 1.96::DOUBLE AS z,
                 z * sqrt(serious_crashes * (crashes - serious_crashes) / crashes + z * z / 4) AS reach
          FROM layouts)
"""

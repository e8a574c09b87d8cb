"""DuckDB SQL equivalents of the star schema loads. Fact ids are omitted because their assignment is unspecified."""

from crashmart.plans.common_sql import (
    clean_table_sql,
    comma_join,
    natural_keys_sql,
    null_safe_equals_sql,
    with_normalized_weather,
    union,
    with_bounds,
)
from crashmart.schema import DIMENSIONS, FACT_COLUMNS, REPORT_COLUMNS, Dimension


def _dimension_members_sql(
    dimension: Dimension, reports: str, after_prior: bool = False, first_by: str = ""
) -> str:
    """Build a query for a dimension's ``member_id``, ``is_new`` and natural key after loading ``reports``."""
    keys = comma_join(dimension.key_columns)
    order_by = first_by + comma_join(
        f"{name} NULLS FIRST" for name in dimension.key_columns
    )
    row_number_sql = f"row_number() OVER (ORDER BY {order_by})"
    if not after_prior:
        return f"SELECT {row_number_sql} AS member_id, true AS is_new, {keys} FROM {reports} GROUP BY {keys}"
    prior_table = f"prior_{dimension.name}"
    return f"""
        SELECT {dimension.id_column} AS member_id, false AS is_new, {keys} FROM {prior_table}
        UNION ALL
        SELECT {row_number_sql} + (SELECT coalesce(max({dimension.id_column}), 0) FROM {prior_table}), true, {keys}
        FROM (SELECT {keys} FROM {reports} EXCEPT SELECT {keys} FROM {prior_table})
    """


def keyed(reports: str, after_prior: bool = False, first_by: str = "") -> str:
    """Build a subquery that adds the five foreign keys to ``reports``."""
    joins = " ".join(
        f"""JOIN (SELECT min(member_id) AS {d.id_column}, {comma_join(d.key_columns)}
                  FROM ({_dimension_members_sql(d, reports, after_prior, first_by)}) GROUP BY ALL) {d.name}
            ON {null_safe_equals_sql(reports, d.name, d.key_columns)}"""
        for d in DIMENSIONS
    )
    return f"(SELECT {reports}.*, {comma_join(d.id_column for d in DIMENSIONS)} FROM {reports} {joins})"


_CLEAN_CTE = f"WITH clean AS MATERIALIZED ({clean_table_sql('raw_accidents')})"
_FACT_VALUES = comma_join(FACT_COLUMNS[1:])

BUILD_DIMENSIONS = _CLEAN_CTE + union(
    f"SELECT '{d.name}' AS dimension, * EXCLUDE is_new FROM ({_dimension_members_sql(d, 'clean')})"
    for d in DIMENSIONS
)

MERGE_DIMENSIONS = f"WITH delivered AS {natural_keys_sql('crash_deliveries')} " + union(
    f"SELECT '{d.name}' AS dimension, * FROM ({_dimension_members_sql(d, 'delivered', after_prior=True)})"
    for d in DIMENSIONS
)

FACTS_OF_NEW_STAR = f"{_CLEAN_CTE} SELECT {_FACT_VALUES} FROM {keyed('clean')}"

FACTS_ADDED_TO_PRIOR_STAR = (
    f"{_CLEAN_CTE} SELECT {_FACT_VALUES} FROM {keyed('clean', after_prior=True)}"
)

FACTS_BY_BATCH = f"""
    WITH bounds AS {with_bounds("crash_deliveries")},
    usual AS (
        SELECT batch_id, first(damage_min ORDER BY copies DESC, damage_min) AS fill_min
        FROM (SELECT batch_id, damage_min, count(damage_min) AS copies FROM bounds GROUP BY ALL) GROUP BY ALL),
    middle AS (SELECT batch_id, median(damage_max) AS fill_max FROM bounds GROUP BY ALL),
    survivors AS (SELECT DISTINCT batch_id, {comma_join(REPORT_COLUMNS)} FROM {with_normalized_weather("crash_deliveries")}),
    clean AS MATERIALIZED (
        SELECT * REPLACE (coalesce(damage_min, fill_min) AS damage_min,
                          coalesce(damage_max, fill_max) AS damage_max),
               year(crash_date) AS crash_year, day(crash_date) AS crash_day_of_month
        FROM {with_bounds("survivors")} JOIN usual USING (batch_id) JOIN middle USING (batch_id))
    SELECT {_FACT_VALUES}, batch_id FROM {keyed("clean", first_by="min(batch_id), ")}
"""

RECONCILE_LAYERS = f"""
    {_CLEAN_CTE},
    r AS (SELECT year(crash_date) AS crash_year, count(*) AS n, coalesce(sum(injuries_total), 0)::BIGINT AS hurt
          FROM raw_accidents GROUP BY 1),
    c AS (SELECT crash_year, count(*) AS n, coalesce(sum(injuries_total), 0)::BIGINT AS hurt
          FROM clean GROUP BY 1)
    SELECT r.crash_year, r.n AS raw_rows, r.n - c.n AS removed_rows, c.n AS clean_rows, c.n AS fact_rows,
           r.hurt AS raw_injuries, c.hurt AS clean_injuries, c.hurt AS fact_injuries
    FROM r JOIN c ON r.crash_year IS NOT DISTINCT FROM c.crash_year
"""

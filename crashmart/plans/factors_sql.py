"""DuckDB SQL for the crash circumstance reports."""

from itertools import combinations

from crashmart.plans.common_sql import (
    cells,
    comma_join,
    quartiles_sql,
    standard,
    union,
    with_bounds,
)
from crashmart.schema import CATEGORY_COLUMNS, CIRCUMSTANCE_COLUMNS

_LABELS_CTE = f"""labels AS MATERIALIZED (
    SELECT injuries_total, {comma_join(f"{standard(name)} AS {name}" for name in CATEGORY_COLUMNS)}
    FROM raw_accidents)"""
_KNOWN_INJURIES_CTE = "known AS (FROM labels WHERE injuries_total IS NOT NULL)"

DAMAGE_BY_CAUSE = f"""
    SELECT prim_contributory_cause, count(*) AS reports, count(damage_max) AS n, avg(damage_max) AS mean,
           {quartiles_sql("damage_max")}, first(damage_min ORDER BY copies DESC, damage_min) AS usual_min
    FROM (SELECT *, count(damage_min) OVER (PARTITION BY prim_contributory_cause, damage_min) AS copies
          FROM {with_bounds("raw_accidents")})
    GROUP BY 1
"""

INJURY_RISK_BY_FACTOR = f"""
    WITH {_LABELS_CTE}, {_KNOWN_INJURIES_CTE},
    counted AS (
        SELECT column_name, value AS label, count(*) AS crashes,
               count(*) FILTER (injuries_total > 0) AS injury_crashes
        FROM {cells("known", CIRCUMSTANCE_COLUMNS, keep="injuries_total,")} GROUP BY 1, 2)
    SELECT *, injury_crashes / crashes AS injury_rate,
           (sum(injury_crashes) OVER w - injury_crashes) / nullif(sum(crashes) OVER w - crashes, 0) AS other_rate,
           injury_rate / nullif(other_rate, 0) AS relative_risk
    FROM counted WINDOW w AS (PARTITION BY column_name)
"""


def _association_sql(column_a: str, column_b: str) -> str:
    """Build the query for chi-square and Cramer's V of two columns.

    Each unobserved combination adds its expected count to chi-square. Together these equal n minus the
    expected counts of the observed combinations.
    """
    return f"""
        SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, coalesce(sum(seen), 0)::BIGINT AS n,
               count(DISTINCT a) AS levels_a, count(DISTINCT b) AS levels_b,
               CASE WHEN least(levels_a, levels_b) > 1
                    THEN sum(pow(seen - expected, 2) / expected) + n - sum(expected) END AS chi_square,
               sqrt(abs(chi_square) / (n * (least(levels_a, levels_b) - 1))) AS cramers_v
        FROM (SELECT *, sum(seen) OVER (PARTITION BY a) * sum(seen) OVER (PARTITION BY b)
                        / sum(seen) OVER () AS expected
              FROM (SELECT {column_a} AS a, {column_b} AS b, count(*) AS seen FROM labels
                    WHERE {column_a} IS NOT NULL AND {column_b} IS NOT NULL GROUP BY 1, 2))
    """


FACTOR_ASSOCIATION = f"WITH {_LABELS_CTE} " + union(
    _association_sql(a, b) for a, b in combinations(sorted(CATEGORY_COLUMNS), 2)
)

COLUMN_DEPENDENCIES = f"""
    WITH {_LABELS_CTE}, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS report FROM labels),
    stated AS (FROM {cells("numbered", CATEGORY_COLUMNS, keep="report,")} WHERE value IS NOT NULL),
    guesses AS (
        SELECT a.column_name AS determinant, b.column_name AS dependent, b.value AS outcome,
               mode(b.value) OVER (PARTITION BY a.column_name, b.column_name, a.value) AS informed,
               mode(b.value) OVER (PARTITION BY a.column_name, b.column_name) AS blind
        FROM stated a JOIN stated b ON a.report = b.report AND a.column_name != b.column_name)
    SELECT determinant, dependent, count(*) AS n, count(*) FILTER (outcome != informed) AS exceptions,
           1 - exceptions / nullif(count(*) FILTER (outcome != blind), 0) AS strength
    FROM guesses GROUP BY 1, 2
"""


def _itemsets_cte(table: str) -> str:
    items = comma_join(f"'{name}=' || {name}" for name in CIRCUMSTANCE_COLUMNS)
    return f"""itemsets AS (
        SELECT list_sort([item FOR item IN [{items}] IF item IS NOT NULL]) AS items,
               count(*) AS crashes, count(*) FILTER (injuries_total > 0) AS injury_crashes
        FROM {table} GROUP BY CUBE ({comma_join(CIRCUMSTANCE_COLUMNS)})
        HAVING {" AND ".join(f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in CIRCUMSTANCE_COLUMNS)}
           AND (count(*) * 50 >= (SELECT count(*) FROM {table})
                OR injury_crashes * 50 >= (SELECT count(*) FROM {table} WHERE injuries_total > 0)))"""


FREQUENT_CIRCUMSTANCES = f"""
    WITH {_LABELS_CTE}, {_itemsets_cte("labels")}
    SELECT array_to_string(items, ' & ') AS circumstances, len(items) AS item_count, crashes,
           crashes / (SELECT count(*) FROM labels) AS support
    FROM itemsets WHERE len(items) > 0 AND crashes * 50 >= (SELECT count(*) FROM labels)
"""

INJURY_RULES = f"""
    WITH {_LABELS_CTE}, {_KNOWN_INJURIES_CTE}, {_itemsets_cte("known")}
    SELECT array_to_string(items, ' & ') AS circumstances, crashes, injury_crashes,
           injury_crashes / crashes AS confidence, confidence / (injuring / used) AS lift
    FROM (SELECT *, (SELECT count(*) FROM known) AS used,
                 (SELECT count(*) FROM known WHERE injuries_total > 0) AS injuring FROM itemsets)
    WHERE len(items) > 0 AND injuring > 0 AND injury_crashes * 50 >= injuring
      AND 2 * injury_crashes * used >= 3 * crashes * injuring
"""

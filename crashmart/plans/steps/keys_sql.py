"""DuckDB SQL equivalents of the deduplication and surrogate key steps."""

from crashmart.plans.common_sql import comma_join
from crashmart.plans.star_upkeep_sql import key_lookup_sql
from crashmart.schema import CAUSE, CONDITIONS, INJURY, TIME, TRAFFIC

DROP_DUPLICATES = "SELECT DISTINCT * FROM raw_accidents"
DISTINCT_MEMBERS = (
    f"SELECT DISTINCT {comma_join(TRAFFIC.key_columns)} FROM raw_accidents"
)
SURROGATE_KEYS = """
    SELECT row_number() OVER (ORDER BY prim_contributory_cause NULLS FIRST)
           + (SELECT coalesce(max(id_causa), 0) FROM prior_dim_causa) AS id_causa, prim_contributory_cause
    FROM (SELECT prim_contributory_cause FROM raw_accidents
          EXCEPT SELECT prim_contributory_cause FROM prior_dim_causa)
"""
LOOKUP_JOIN = key_lookup_sql([CAUSE, INJURY])
COMPOSITE_LOOKUP_JOIN = key_lookup_sql([TRAFFIC, CONDITIONS, TIME])

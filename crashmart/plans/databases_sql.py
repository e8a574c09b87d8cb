"""DuckDB reference queries for the database jobs."""

from crashmart.plans.common_sql import union
from crashmart.schema import DIMENSIONS, FACT_TABLE

DATABASE_EXTRACT = "SELECT * FROM typed_accidents"

_FOREIGN_KEYS_VALID = " AND ".join(
    f"({d.id_column} IS NULL OR {d.id_column} IN (SELECT {d.id_column} FROM prior_{d.name}))"
    for d in DIMENSIONS
)

_PUBLISHED_DIMENSIONS = [
    f"""SELECT '{d.name}' AS table_name, count(*) AS stored_rows, 0::BIGINT AS refused_rows,
               min({d.id_column}) AS min_id, max({d.id_column}) AS max_id FROM prior_{d.name}"""
    for d in DIMENSIONS
]

_PUBLISHED_FACTS = f"""
    SELECT '{FACT_TABLE}' AS table_name, count(*) AS stored_rows,
           (SELECT count(*) FROM prior_facts) - count(*) AS refused_rows, min(id) AS min_id, max(id) AS max_id
    FROM prior_facts
    WHERE id IN (SELECT id FROM prior_facts GROUP BY id HAVING count(*) = 1) AND {_FOREIGN_KEYS_VALID}
"""

DATABASE_PUBLISH_STAR = union([*_PUBLISHED_DIMENSIONS, _PUBLISHED_FACTS])

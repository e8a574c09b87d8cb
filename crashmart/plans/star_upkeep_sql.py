"""DuckDB SQL equivalents of the star schema integrity checks and maintenance jobs."""

from collections.abc import Sequence

from crashmart.plans.common_sql import (
    comma_join,
    natural_keys_sql,
    null_safe_equals_sql,
    union,
)
from crashmart.schema import DIMENSIONS, FOREIGN_KEYS, NATURAL_KEY_COLUMNS, Dimension

PRIMARY_KEY_CHECK = """
    SELECT *, if(id IS NULL, 'null_key', 'repeated_key') AS problem, count(*) OVER (PARTITION BY id) AS copies
    FROM prior_facts QUALIFY id IS NULL OR copies > 1
"""

FOREIGN_KEY_CHECK = union(
    f"""SELECT id AS fact_id, '{d.id_column}' AS key_column, {d.id_column} AS key_value
        FROM prior_facts ANTI JOIN prior_{d.name} USING ({d.id_column}) WHERE {d.id_column} IS NOT NULL"""
    for d in DIMENSIONS
)

DIMENSION_USAGE = union(
    f"""SELECT '{d.name}' AS dimension, sum(ids)::BIGINT AS stored_rows, count(*) AS members,
               count(*) FILTER (uses = 0) AS unused_members, sum(uses)::BIGINT AS facts,
               max(uses) / nullif(facts, 0) AS top_share
        FROM (SELECT count(DISTINCT d.{d.id_column}) AS ids, count(f.{d.id_column}) AS uses
              FROM prior_{d.name} d LEFT JOIN prior_facts f ON f.{d.id_column} = d.{d.id_column}
              GROUP BY {comma_join(d.key_columns)})
        HAVING members > 0"""
    for d in DIMENSIONS
)


def key_lookup_sql(dimensions: Sequence[Dimension]) -> str:
    """Build a query for the lowest matching surrogate keys of each typed report that matches all ``dimensions``."""
    joins = (
        f"JOIN prior_{d.name} ON {null_safe_equals_sql('r', f'prior_{d.name}', d.key_columns)}"
        for d in dimensions
    )
    return f"""
        SELECT id, {comma_join(f"min({d.id_column}) AS {d.id_column}" for d in dimensions)}
        FROM {natural_keys_sql("typed_accidents")} r {" ".join(joins)} GROUP BY id
    """


LOOKUP_STORED_KEYS = key_lookup_sql(
    sorted(DIMENSIONS, key=lambda dimension: dimension.id_column)
)

_CANONICAL_ID_JOINS = " ".join(
    f"""LEFT JOIN (SELECT {d.id_column} AS stored,
                          min({d.id_column}) OVER (PARTITION BY {comma_join(d.key_columns)}) AS kept
                   FROM prior_{d.name}) {d.name} ON {d.name}.stored = {d.id_column}"""
    for d in DIMENSIONS
)

COMPACT_DIMENSIONS = f"""
    SELECT f.* REPLACE ({comma_join(f"coalesce({d.name}.kept, {d.id_column}) AS {d.id_column}" for d in DIMENSIONS)})
    FROM prior_facts f {_CANONICAL_ID_JOINS}
"""

FLATTEN_STAR = f"""
    SELECT f.* EXCLUDE ({comma_join(FOREIGN_KEYS)}), {comma_join(NATURAL_KEY_COLUMNS)},
           {" + ".join(f"({d.name}.{d.id_column} IS NULL)::BIGINT" for d in DIMENSIONS)} AS unresolved_keys
    FROM prior_facts f
    {" ".join(f"LEFT JOIN prior_{d.name} {d.name} ON {d.name}.{d.id_column} = f.{d.id_column}" for d in DIMENSIONS)}
"""

"""DuckDB reference queries for the JSON jobs."""

from crashmart.plans.common_sql import clean_table_sql, comma_join, whole
from crashmart.schema import NUMERIC_COLUMNS, REPORT_COLUMNS, TEXT_COLUMNS


def _json_field_sql(name: str) -> str:
    json_type = f"json_type(record, '$.{name}')"
    text = f"(record ->> '{name}')"
    if name in TEXT_COLUMNS:
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {name}"
    value = whole(text) if name in NUMERIC_COLUMNS else f"epoch_ms({whole(text)})"
    return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END AS {name}"


JSON_IMPORT = f"""
    WITH arrays AS MATERIALIZED (
        SELECT payload_id, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS records
        FROM crash_json_payloads)
    SELECT payload_id, record_no, {comma_join(map(_json_field_sql, REPORT_COLUMNS))}
    FROM (SELECT payload_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
          FROM arrays WHERE len([r FOR r IN records IF json_type(r) = 'OBJECT']) = len(records))
"""

CLEAN_JSON_HANDOFF = (
    f"WITH imported AS MATERIALIZED ({JSON_IMPORT}) {clean_table_sql('imported')}"
)

EXPORTED_MEMBERS = f"""
    SELECT id, (epoch_us(crash_date) - (epoch_us(crash_date) % 1000 + 1000) % 1000) // 1000 AS crash_date_ms,
           ({" + ".join(f"({name} IS NULL)::BIGINT" for name in REPORT_COLUMNS)}) AS null_members
    FROM typed_accidents
"""

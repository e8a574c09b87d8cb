"""DuckDB SQL equivalents of the column steps."""

from crashmart.plans.common_sql import (
    comma_join,
    with_normalized_weather,
    trim_sql,
    whole,
)
from crashmart.schema import NUMERIC_COLUMNS, OPTIONAL_COLUMNS, TEXT_COLUMNS, TRAFFIC
from crashmart.sources.csv_files import MISSING_TOKENS

PROJECT_COLUMNS = f"SELECT {comma_join(TRAFFIC.key_columns)} FROM raw_accidents"
DROP_COLUMNS = "SELECT * EXCLUDE (crash_date, damage) FROM typed_accidents"
SELECT_BY_TYPE = f"SELECT {comma_join(NUMERIC_COLUMNS)} FROM typed_accidents"
DERIVE_IF_PRESENT = f"""
    SELECT * REPLACE (lower({trim_sql("road_condition")}) AS road_condition,
                      lower({trim_sql("light_condition")}) AS light_condition,
                      {whole("age_of_driver")} AS age_of_driver)
    FROM {with_normalized_weather("crash_deliveries")}
"""
_MISSING_TO_NULL_EXPRS = comma_join(
    f"if({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}"
    for name in ("batch_id", *TEXT_COLUMNS, *OPTIONAL_COLUMNS)
)
MISSING_TO_NULL = f"SELECT * REPLACE ({_MISSING_TO_NULL_EXPRS}) FROM crash_deliveries"

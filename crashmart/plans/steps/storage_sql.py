"""DuckDB SQL equivalents of the table read and write steps."""

from crashmart.plans.common_sql import comma_join
from crashmart.schema import REPORT_COLUMNS

LAYER_SCAN = LOAD_IF_EMPTY = "SELECT * FROM raw_accidents"
OVERWRITE_SINK = REQUIRE_ROWS = "SELECT * FROM crash_deliveries"
APPEND_SINK = f"""
    SELECT * EXCLUDE id FROM typed_accidents UNION ALL SELECT {comma_join(REPORT_COLUMNS)} FROM crash_deliveries
"""
TYPED_INSERT = "SELECT * FROM typed_accidents"

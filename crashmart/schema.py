"""Table and column definitions for crash reports and their star schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
CLOCK_TIME = TimestampNTZType()

# Crash report columns, in source file order.
_REPORT_TYPES: dict[str, DataType] = {
    "crash_date": CLOCK_TIME,
    "traffic_control_device": TEXT,
    "weather_condition": TEXT,
    "lighting_condition": TEXT,
    "first_crash_type": TEXT,
    "trafficway_type": TEXT,
    "alignment": TEXT,
    "roadway_surface_cond": TEXT,
    "road_defect": TEXT,
    "crash_type": TEXT,
    "intersection_related_i": TEXT,
    "damage": TEXT,
    "prim_contributory_cause": TEXT,
    "num_units": WHOLE,
    "most_severe_injury": TEXT,
    "injuries_total": WHOLE,
    "injuries_fatal": WHOLE,
    "injuries_incapacitating": WHOLE,
    "injuries_non_incapacitating": WHOLE,
    "injuries_reported_not_evident": WHOLE,
    "injuries_no_indication": WHOLE,
    "crash_hour": WHOLE,
    "crash_day_of_week": WHOLE,
    "crash_month": WHOLE,
}

REPORT_COLUMNS = tuple(_REPORT_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in _REPORT_TYPES.items() if dtype == TEXT)
NUMERIC_COLUMNS = tuple(name for name, dtype in _REPORT_TYPES.items() if dtype == WHOLE)
CALENDAR_COLUMNS = ("crash_hour", "crash_day_of_week", "crash_month")
COUNT_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name not in CALENDAR_COLUMNS)
CATEGORY_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "damage")
CIRCUMSTANCE_COLUMNS = tuple(
    name
    for name in CATEGORY_COLUMNS
    if name not in ("crash_type", "most_severe_injury")
)
OPTIONAL_COLUMNS = ("road_condition", "light_condition", "age_of_driver")
DAMAGE_BOUNDS = ("damage_min", "damage_max")
CLEAN_COLUMNS = (
    *(name for name in REPORT_COLUMNS if name not in ("crash_date", "damage")),
    "crash_year",
    "crash_day_of_month",
    *DAMAGE_BOUNDS,
)

# Maximum length, in characters, of each string column in the typed table.
MAX_TEXT_LENGTHS = dict.fromkeys(TEXT_COLUMNS, 100) | {
    "road_defect": 50,
    "intersection_related_i": 10,
    "prim_contributory_cause": 255,
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table: a surrogate key and the report columns that make up its natural key."""

    name: str
    id_column: str
    key_columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The table schema: the surrogate key followed by the natural key columns."""
        return build_schema((self.id_column, *self.key_columns))


# Existing reports and dashboards depend on these star schema table and column names.
INJURY = Dimension("dim_lesion", "id_lesion", ("most_severe_injury",))
CAUSE = Dimension("dim_causa", "id_causa", ("prim_contributory_cause",))
TRAFFIC = Dimension(
    "dim_trafico",
    "id_trafico",
    ("intersection_related_i", "traffic_control_device", "trafficway_type"),
)
CONDITIONS = Dimension(
    "dim_clima",
    "id_clima",
    ("lighting_condition", "roadway_surface_cond", "weather_condition"),
)
TIME = Dimension(
    "dim_tiempo",
    "id_tiempo",
    ("crash_day_of_week", "crash_hour", "crash_month", "crash_year"),
)
DIMENSIONS = (INJURY, CAUSE, TRAFFIC, CONDITIONS, TIME)
FACT_TABLE = "hechos_accidentes"

# Tables in the layers upstream of the star schema.
RAW_TABLE = "raw_accidents"
TYPED_TABLE = "accidents"
CLEAN_TABLE = "clean_accidents"

NATURAL_KEY_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.key_columns
)
FOREIGN_KEYS = tuple(sorted(dimension.id_column for dimension in DIMENSIONS))
FACT_COLUMNS = (
    "id",
    "crash_type",
    "first_crash_type",
    *FOREIGN_KEYS,
    *COUNT_COLUMNS,
    "crash_day_of_month",
    *DAMAGE_BOUNDS,
)

_COLUMN_TYPES = (
    _REPORT_TYPES
    | dict.fromkeys(
        (
            "id",
            "crash_year",
            "crash_day_of_month",
            "line_no",
            "payload_id",
            *FOREIGN_KEYS,
        ),
        WHOLE,
    )
    | dict.fromkeys(
        ("batch_id", "file_name", "line_text", "payload", *OPTIONAL_COLUMNS), TEXT
    )
    | dict.fromkeys(DAMAGE_BOUNDS, REAL)
    | {"received_at": CLOCK_TIME}
)


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema from column names. Each column has the same type in every table."""
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in columns])


REPORT_SCHEMA = build_schema(REPORT_COLUMNS)
TYPED_SCHEMA = build_schema(("id", *REPORT_COLUMNS))
CLEAN_SCHEMA = build_schema(CLEAN_COLUMNS)
DELIVERY_SCHEMA = build_schema(
    ("batch_id", "received_at", *REPORT_COLUMNS, *OPTIONAL_COLUMNS)
)
LINE_SCHEMA = build_schema(("file_name", "line_no", "line_text"))
FACT_SCHEMA = build_schema(FACT_COLUMNS)

# Input tables that jobs expect in the data directory.
INPUT_SCHEMAS = {
    "raw_accidents": REPORT_SCHEMA,
    "typed_accidents": TYPED_SCHEMA,
    "crash_deliveries": DELIVERY_SCHEMA,
    "crash_delivery_year": build_schema(("batch_id", "received_at", *REPORT_COLUMNS)),
    "crash_csv_lines": LINE_SCHEMA,
    "crash_json_payloads": build_schema(("payload_id", "payload")),
    "prior_facts": FACT_SCHEMA,
    **{f"prior_{dimension.name}": dimension.schema for dimension in DIMENSIONS},
}
LAYER_INPUTS = {
    "raw": RAW_TABLE,
    "typed": "typed_accidents",
    "clean": CLEAN_TABLE,
    "model": "prior_facts",
}

# Load jobs write each table under its layer's directory, which may be the data directory itself.
LOADED_TABLE_LOCATIONS = {
    name: (f"{layer}/{table}", table)
    for name, layer, table in (
        (RAW_TABLE, "raw", RAW_TABLE),
        ("typed_accidents", "typed", TYPED_TABLE),
        (CLEAN_TABLE, "clean", CLEAN_TABLE),
        ("prior_facts", "model", FACT_TABLE),
        *(
            (f"prior_{dimension.name}", "model", dimension.name)
            for dimension in DIMENSIONS
        ),
    )
}


def get_layer_entry[T](layer: str, entries: Mapping[str, T]) -> T:
    """Return the entry for a layer. An unknown layer raises ``ValueError`` instead of using a default."""
    if layer not in entries:
        raise ValueError(f"Unknown layer {layer!r}; choose from {', '.join(entries)}")
    return entries[layer]

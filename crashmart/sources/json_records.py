"""Read and write JSON records with explicit nulls and ``timestamp_ntz`` values as epoch milliseconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from crashmart.functions.dates import epoch_millis, from_epoch_millis
from crashmart.functions.numbers import to_integer_lenient
from crashmart.operators.columns import (
    ColumnFunction,
    columns_of_type,
    rewrite,
    rewrite_in_loop,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_crashmart_seal"


def write_records(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` as JSON Lines, overwriting any existing export."""
    output_df = rewrite(df, columns_of_type(df, TimestampNTZType), epoch_millis)
    output_df.write.json(folder, mode="overwrite", ignoreNullFields=False)


def read_records(
    spark: SparkSession, folder: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read a JSON export with the given schema. A record that does not match the schema fails the job.

    With ``arrays``, each file is one JSON array of records instead of one record per line.
    """
    timestamp_columns = [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]
    stored_fields = [
        StructField(c.name, LongType() if c.name in timestamp_columns else c.dataType)
        for c in schema
    ]
    records = spark.read.json(
        folder, StructType(stored_fields), mode="FAILFAST", multiLine=arrays
    )
    return rewrite(records, timestamp_columns, from_epoch_millis)


def get_malformed_payloads(payloads: DataFrame) -> DataFrame:
    """Return the rows whose ``payload`` is null or not a complete JSON array of objects."""
    return payloads.filter(isnull(_parse_json_array("payload", members=[])))


def explode_payloads(payloads: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per object in each ``payload``: ``payload_id``, a 1-based ``record_no`` and the schema's columns.

    A field that is missing or has the wrong JSON type yields null for that column only. A malformed payload
    yields no rows.
    """
    objects = posexplode(_parse_json_array("payload", schema.names)).alias(
        "place", "record"
    )
    records = payloads.select("payload_id", objects).selectExpr(
        "payload_id", "place + 1L AS record_no", "record.*"
    )
    for data_type in dict.fromkeys(column.dataType for column in schema):
        column_names = [
            column.name for column in schema if column.dataType == data_type
        ]
        records = rewrite_in_loop(records, column_names, _get_field_parser(data_type))
    return records.drop(_SENTINEL_FIELD)


def _parse_json_array(payload_col: str, members: Sequence[str]) -> Column:
    """Parse a JSON array of objects with ``members`` as variant fields. Return null for any other payload."""
    record_schema = StructType(
        [StructField(name, VariantType()) for name in members]
    ).add(_SENTINEL_FIELD, LongType())
    # The parser stops at the end of the first value, so append a sentinel element to detect trailing content.
    # The sentinel holds the payload's hash so that the payload cannot forge it.
    sentinel = xxhash64(payload_col)
    wrapped = concat(
        lit("["),
        payload_col,
        lit(f',[{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]]"),
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        has_sentinel = get(get(wrapper, 1), 0)[_SENTINEL_FIELD] == sentinel
        return when(has_sentinel & forall(get(wrapper, 0), isnotnull), get(wrapper, 0))

    # Passing the parsed value through a lambda keeps the optimizer from repeating the parse for each use.
    parsed = from_json(
        wrapped, ArrayType(ArrayType(record_schema)), _STRICT_JSON_OPTIONS
    )
    return get(transform(array(parsed), unwrap_if_valid), 0)


def _get_field_parser(data_type: DataType) -> ColumnFunction:
    """Return a JSON value parser for ``data_type``. Strings accept only JSON strings; other types reject them."""

    def parse_field(value: Column) -> Column:
        text = value.cast("string")
        is_string = schema_of_variant(value) == "STRING"
        match data_type:
            case StringType():
                return when(is_string, text)
            case LongType():
                return when(~is_string, to_integer_lenient(text))
            case TimestampNTZType():
                return when(
                    ~is_string, from_epoch_millis(text.try_cast("decimal(18, 3)"))
                )
            case _:
                return when(~is_string, text.try_cast(data_type))

    return parse_field

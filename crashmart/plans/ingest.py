"""Ingestion of landed CSV files: lenient loads into the raw table and strict loads into the typed table."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    get,
    inline,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from crashmart.errors import IntegrityError
from crashmart.functions.dates import (
    US_TIMESTAMP,
    parse_timestamp,
    parse_timestamp_lenient,
)
from crashmart.functions.numbers import to_integer, to_integer_lenient
from crashmart.operators.columns import (
    project,
    rewrite_in_loop,
    create_small_dataframe,
    sum_or_zero,
)
from crashmart.plans.cleaning import clean
from crashmart.schema import (
    CLEAN_TABLE,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    RAW_TABLE,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    MAX_TEXT_LENGTHS,
    TYPED_SCHEMA,
    TYPED_TABLE,
    WHOLE,
    build_schema,
)
from crashmart.sources import csv_files
from crashmart.sources.csv_headers import read_by_header
from crashmart.sources.tables import InsertOnlyTable, Table, store
from crashmart.sources.workspace import new_temp_path

# The validation rule that the strict load applies to each field.
_VALIDATION_RULES = (
    {"crash_date": "date"}
    | dict.fromkeys(NUMERIC_COLUMNS, "number")
    | dict.fromkeys(MAX_TEXT_LENGTHS, "length")
)
_LOADED_FILES_SCHEMA = (
    build_schema(["file_name"]).add("count", WHOLE).add("load", WHOLE)
)

log = logging.getLogger(__name__)


def raw_table(spark: SparkSession, base_dir: str) -> Table:
    """Return the raw table in ``base_dir``: the 24 report columns, without a key or length limits."""
    return Table(spark, f"{base_dir}/{RAW_TABLE}", REPORT_SCHEMA)


def typed_table(spark: SparkSession, base_dir: str) -> InsertOnlyTable:
    """Return the typed table in ``base_dir``: an id and the report columns, with length limits."""
    return InsertOnlyTable(
        spark, f"{base_dir}/{TYPED_TABLE}", TYPED_SCHEMA, text_limits=MAX_TEXT_LENGTHS
    )


def cast_records_lenient(records_df: DataFrame) -> DataFrame:
    """Drop malformed records and cast the rest to their declared types. Unparseable dates and numbers become null."""
    return _with_lenient_types(csv_files.filter_valid_records(records_df))


def cast_records_strict(records_df: DataFrame) -> DataFrame:
    """Cast records to their declared types. An unparseable date or number fails the job."""
    parsed_df = records_df.withColumn("crash_date", parse_timestamp("crash_date"))
    return rewrite_in_loop(parsed_df, NUMERIC_COLUMNS, to_integer)


def violations(records_df: DataFrame) -> DataFrame:
    """Return each strict-load violation with its ``column_name``, the failed ``rule`` and the text ``found``.

    The rules are ``malformed`` (the whole line, as column ``*``), ``date``, ``number`` and ``length``.
    """
    violations_df = records_df.select(
        "file_name", "line_no", inline(_field_violations())
    )
    column, rule = (
        get(lit(names), "place")
        for names in (
            ["*", *_VALIDATION_RULES],
            ["malformed", *_VALIDATION_RULES.values()],
        )
    )
    return violations_df.select(
        "file_name", "line_no", column.alias("column_name"), rule.alias("rule"), "found"
    )


def load_raw(spark: SparkSession, source: str, output_dir: str) -> bool:
    """Load the CSV files in ``source`` into the raw table in ``output_dir``, unless it already has rows.

    Malformed lines go to ``quarantine`` in the same directory. The raw table is written last, so an
    interrupted run can be retried. Returns whether the load ran.
    """
    target_table = raw_table(spark, output_dir)
    if target_table.is_loaded():
        log.info("%s already has rows; nothing is loaded", target_table.path)
        return False
    lines = csv_files.read_lines(spark, source)
    store(
        csv_files.get_malformed_lines(lines, REPORT_COLUMNS), f"{output_dir}/quarantine"
    )
    target_table.replace(
        cast_records_lenient(csv_files.parse_records(lines, REPORT_COLUMNS))
    )
    return True


def load_by_header(
    spark: SparkSession, source: str, raw_dir: str, clean_dir: str
) -> DataFrame:
    """Overwrite the raw and clean tables from CSV files with differing schemas, and return the clean table.

    Columns are matched by each file's own header, and quoted fields may contain line breaks. Report columns
    missing from a file are null. Extra columns are kept as strings and included when cleaning compares rows.
    """
    lines = csv_files.read_lines(spark, source)
    observation = Observation()
    records_df, malformed_df = read_by_header(lines, REPORT_COLUMNS, observation)
    raw_df = store(_with_lenient_types(records_df), f"{raw_dir}/{RAW_TABLE}")
    # Rescan the files only if there are malformed records to quarantine.
    store(
        malformed_df if observation.get["malformed"] else malformed_df.limit(0),
        f"{raw_dir}/quarantine",
    )
    optional_columns = [name for name in OPTIONAL_COLUMNS if name in raw_df.columns]
    extra_columns = [
        name
        for name in raw_df.columns
        if name not in (*REPORT_COLUMNS, *optional_columns)
    ]
    clean_df = clean(
        project(raw_df, [*REPORT_COLUMNS, *optional_columns, *extra_columns])
    )
    return store(
        project(clean_df, sorted(clean_df.columns, key=extra_columns.__contains__)),
        f"{clean_dir}/{CLEAN_TABLE}",
    )


def summarize_rejected_files(records_df: DataFrame) -> DataFrame:
    """Return each invalid file's count of ``violations``, with the first violation as the rejection reason."""
    first_violation = F.min(struct("line_no", "column_name", "rule", "found"))
    return (
        violations(records_df)
        .groupBy("file_name")
        .agg(count("*").alias("violations"), first_violation.alias("reason"))
        .select("file_name", "violations", "reason.*")
    )


def load_typed(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Append the valid CSV files in ``source`` to the typed table in ``output_dir``, creating it if absent.

    Any violation rejects the entire file. Files listed in ``loaded_files`` are skipped without being opened,
    so the load can be rerun once rejected files are fixed. Ids continue after the maximum stored id, ordered
    by file name and line. Returns the :func:`summarize_rejected_files` result as stored in ``refused_files``.
    """
    target_table = typed_table(spark, output_dir)
    manifest_table = Table(
        spark,
        f"{output_dir}/loaded_files",
        _LOADED_FILES_SCHEMA,
        partitioned_by=("load",),
    )
    landed_files_df = create_small_dataframe(
        spark, zip(csv_files.list_files(spark, source)), "landed STRING"
    )
    for table in (target_table, manifest_table):
        table.create_if_absent()
    # Files are added to the manifest before their rows are written, so ignore entries from uncommitted loads.
    load_id = target_table.loads() + 1
    loaded_files_df = manifest_table.read().filter(col("load") < load_id)
    max_id = _get_verified_max_id(target_table, loaded_files_df)
    new_files_df = landed_files_df.join(
        loaded_files_df,
        csv_files.decode_file_name(col("landed")) == col("file_name"),
        "anti",
    )
    lines = csv_files.read_lines(
        spark, source, sorted(row.landed for row in new_files_df.collect())
    )
    line_stats = csv_files.Census.take(
        csv_files.split_records(lines, REPORT_COLUMNS), size(_field_violations()) > 0
    )
    invalid_df = csv_files.split_records(line_stats.flagged_lines(), REPORT_COLUMNS)
    rejected_files_df = store(
        summarize_rejected_files(invalid_df), f"{output_dir}/refused_files"
    )
    accepted_stats = line_stats.without(rejected_files_df)
    manifest_table.replace_partitions(
        accepted_stats.records_per_file().withColumn("load", lit(load_id))
    )
    if not accepted_stats.records_per_file().isEmpty():
        target_table.append(
            cast_records_strict(
                csv_files.parse_records(
                    accepted_stats.with_ids(lines, max_id), REPORT_COLUMNS
                )
            )
        )
    return rejected_files_df


def infer_column_types(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Infer and write each CSV file's ``column_types`` to help detect schema drift."""
    lines = csv_files.read_lines(spark, source)
    records_df = csv_files.parse_records(lines, REPORT_COLUMNS)
    return store(
        csv_files.infer_types(records_df, REPORT_COLUMNS), f"{output_dir}/column_types"
    )


def validate_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every line and field violation that would make the strict load reject a CSV file."""
    output = output or new_temp_path(spark, "validation")
    records_df = csv_files.read_line_table(spark, data_dir, REPORT_COLUMNS)
    return store(violations(records_df), f"{output}/violations")


def _with_lenient_types(records_df: DataFrame) -> DataFrame:
    parsed_df = records_df.withColumn(
        "crash_date", parse_timestamp_lenient("crash_date")
    )
    return rewrite_in_loop(parsed_df, NUMERIC_COLUMNS, to_integer_lenient)


def _field_violations() -> Column:
    """Return a record's violations: the field index ``place`` (0 for the whole line) and the text ``found``."""
    rules = lit(["malformed", *_VALIDATION_RULES.values()])
    max_lengths = lit([None, *map(MAX_TEXT_LENGTHS.get, _VALIDATION_RULES)])

    def validate_field(value: Column, index: Column) -> Column:
        is_invalid = (
            when(rules[index] == "length", length(value) > max_lengths[index])
            .when(rules[index] == "number", to_integer_lenient(value).isNull())
            .when(rules[index] == "date", US_TIMESTAMP.parse(value).isNull())
            .otherwise(True)
        )
        return when(
            value.isNotNull() & is_invalid,
            struct(index.alias("place"), value.alias("found")),
        )

    return array_compact(
        transform(array("malformed_line", *_VALIDATION_RULES), validate_field)
    )


def _get_verified_max_id(table: Table, loaded_files_df: DataFrame) -> int:
    """Return the maximum stored id, or 0. Raise if the table has fewer rows than the file manifest records."""
    actual_count, max_id = table.read().agg(count("*"), zeroifnull(F.max("id"))).first()
    expected_count = loaded_files_df.agg(sum_or_zero("count")).first()[0]
    if actual_count < expected_count:
        raise IntegrityError(
            f"{table.path} holds {actual_count} rows, but its loaded files have {expected_count} records"
        )
    return max_id

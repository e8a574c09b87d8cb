"""Readers for CSV files with a header and one record per line.

Spark's CSV reader silently repairs unclosed quotes and does not expose line numbers, so files are read as
text and only well-formed lines are passed to its parser. Large files are still read in parallel
blocks, without shuffling the lines.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from crashmart.errors import UnreadableInputError
from crashmart.functions.names import as_column
from crashmart.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from crashmart.operators.columns import melt, missing_to_null
from crashmart.operators.joins import lookup
from crashmart.operators.numbering import row_index_in_task, compute_split_offsets
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.session import clone_session
from crashmart.sources import filesystem
from crashmart.sources.tables import read_input, store

# Tokens that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field is either quoted, with embedded quotes doubled, or does not start with a quote.
OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:{OPEN_FIELD}"|(?!")[^,]*+)'
# The Unicode noncharacter that Spark's CSV parser treats as a record terminator.
_RECORD_END = "\uffff"
# Candidate types for schema inference, from narrowest to widest.
_TYPES = ["bigint", "double", "string"]

# File names that Spark's readers skip, and the subset that Spark itself creates when writing.
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_MARKER_NAME = re.compile(r"_SUCCESS|_temporary|\..*\.crc", re.DOTALL)
_BLOCK = ["file_name", "_block"]


def encode_file_name(file_name: str) -> str:
    """Percent-encode a file name's prefix so Spark does not skip it as hidden. Scans restore the original name."""
    return re.sub(
        r"\A(?:[_.]|%(?=5F|2E|25))", lambda match: f"%{ord(match[0]):02X}", file_name
    )


def decode_file_name(encoded_name: Column) -> Column:
    """Decode a file name produced by :func:`encode_file_name`."""
    prefix = left(encoded_name, lit(3))
    rest = substr(encoded_name, lit(4))
    return when(
        prefix.isin("%5F", "%2E", "%25"), concat(url_decode(prefix), rest)
    ).otherwise(encoded_name)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted data file names. Raises if it is missing or contains data that Spark would skip."""
    if not filesystem.exists(spark, folder):
        raise UnreadableInputError(f"{folder} does not exist")
    is_file = filesystem.list_entries(spark, folder)
    names = sorted(name for name in is_file if not _MARKER_NAME.fullmatch(name))
    if subfolders := [name for name in names if not is_file[name]]:
        raise UnreadableInputError(
            f"Files must lie directly in {folder}, but it has the folders {subfolders}"
        )
    if hidden := {
        name: encode_file_name(name) for name in names if _HIDDEN_NAME.fullmatch(name)
    }:
        raise UnreadableInputError(
            f"Spark would skip files in {folder}; finish them or rename them: {hidden}"
        )
    return names


def create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session that scans at most one file block per task, so task row indexes are block line indexes."""
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    settings = {
        "spark.sql.files.openCostInBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    return clone_session(spark, settings)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read a batch or stream of lines as ``file_name``, ``_block``, ``line_text`` and the stripped ``_line_end``."""
    return reader.text(paths, lineSep="\n").select(
        decode_file_name(
            expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        ).alias("file_name"),
        expr("_metadata.file_block_start AS _block"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
        expr(r"IF(endswith(value, '\r'), '\r\n', '\n') AS _line_end"),
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add the line index (``_place``) and record index (``_record``) within each file block.

    ``_record`` is null for headers and empty lines. The lines must have been scanned in a session from
    :func:`create_scan_session`.
    """
    is_record = expr("line_text != '' AND _block + _place > 0")
    return lines.withColumn("_place", row_index_in_task()).withColumn(
        "_record", when(is_record, row_index_in_task())
    )


def read_lines(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of a folder's files, or only those in ``names``, and apply :func:`with_line_positions`."""
    all_names = list_files(spark, folder)
    paths = (
        folder
        if names in (None, all_names)
        else [f"{folder}/{_escape_glob(name)}" for name in names]
    )
    return with_line_positions(scan_lines(create_scan_session(spark).read, paths))


@dataclass(frozen=True)
class Census:
    """Statistics from a single scan: line and record counts per file block, plus any flagged lines.

    Line indexes are local to a block. Line numbers and ids are offset by the counts of the preceding blocks.
    """

    tally: SizedTable

    @classmethod
    def take(cls, lines: DataFrame, is_flagged: Column | bool = False) -> "Census":
        """Count lines and records per block in the output of :func:`read_lines`, retaining flagged records."""
        is_flagged_record = isnotnull("_record") & lit(is_flagged)
        df = lines.withColumn(
            "_kept", when(is_flagged_record, struct("_place", "line_text"))
        )
        counts = count("*").alias("_lines"), count("_record").alias("_records")
        return cls(
            materialize(
                df.groupBy(*_BLOCK, "_kept")
                .agg(*counts)
                .selectExpr("* EXCEPT (_kept)", "_kept.*")
            )
        )

    def flagged_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line_text`` for each flagged line."""
        flagged = self.with_line_numbers(self.tally.df.filter("_place IS NOT NULL"))
        return flagged.select("file_name", "line_no", "line_text")

    def with_line_numbers(self, lines: DataFrame) -> DataFrame:
        """Add ``line_no``, the 1-based line number within each file."""
        joined = lookup(
            lines,
            compute_split_offsets(
                self._blocks(), ["_block"], "_lines", within=["file_name"]
            ),
            _BLOCK,
        )
        return joined.withColumn("line_no", expr("_before + _place + 1")).drop(
            "_before"
        )

    def with_ids(self, records: DataFrame, after: int) -> DataFrame:
        """Assign consecutive ids above ``after`` to the scanned files' records, ordered by file name and line."""
        joined = lookup(
            records, compute_split_offsets(self._blocks(), _BLOCK, "_records"), _BLOCK
        )
        return joined.withColumn("id", expr("_before + _record") + (after + 1)).drop(
            "_before"
        )

    def without(self, files: DataFrame) -> "Census":
        """Return the statistics excluding ``files``, whose ``file_name`` values must be distinct."""
        remaining = lookup(
            self.tally.df,
            self.tally.reduced_to(files.select("file_name")),
            ["file_name"],
            "anti",
        )
        return Census(self.tally.reduced_to(remaining))

    def records_per_file(self) -> DataFrame:
        """Return ``file_name`` and record ``count`` for each file with at least one record."""
        return (
            self.tally.df.groupBy("file_name")
            .agg(F.sum("_records").alias("count"))
            .filter("count > 0")
        )

    def _blocks(self) -> SizedTable:
        counts = self.tally.df.groupBy(*_BLOCK).agg(
            *(F.sum(name).alias(name) for name in ("_lines", "_records"))
        )
        return (
            self.tally.reduced_to(counts)
            if self.tally.is_small
            else materialize(counts)
        )


def is_malformed(line: Column, max_fields: int) -> Column:
    """Return whether a line has invalid quoting or more than ``max_fields`` fields."""
    return ~line.rlike(rf"\A{FIELD}(?:,{FIELD}){{0,{max_fields - 1}}}+\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields, which may contain any character."""

    def unquote(field: Column) -> Column:
        content = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),")), unquote
    )


def split_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line, adding ``malformed_line`` and one string column per name in ``columns``.

    Short records are padded with nulls, and missing-value tokens become null. For a line with extra fields or
    invalid quoting, all fields are null and ``malformed_line`` holds the original text.
    """
    line = col("line_text")
    names = ("_front", *columns)

    def to_struct(fields: Column) -> Column:
        return struct(
            *(get(fields, index).alias(name) for index, name in enumerate(names))
        )

    # Prepend an empty field so the parser does not strip a leading byte order mark (BOM).
    padded = concat(lit(","), line)
    schema = StructType([StructField(name, StringType()) for name in names])
    csv_fields = from_csv(padded, schema.toDDL(), {"escape": '"'})
    regex_fields = transform(array(split_fields(padded)), to_struct)[0]
    fields = when(line.contains(_RECORD_END), regex_fields).otherwise(csv_fields)
    records = (
        lines.withColumn("malformed_line", when(is_malformed(line, len(columns)), line))
        .withColumn("_fields", when(isnull("malformed_line"), fields))
        .selectExpr("* EXCEPT (_fields)", "_fields.* EXCEPT (_front)")
    )
    return missing_to_null(
        records, MISSING_TOKENS, exclude=set(records.columns) - set(columns)
    )


def parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse scanned lines with :func:`split_records`, skipping headers and empty lines."""
    return split_records(lines.filter("_record IS NOT NULL"), columns)


def store_records(
    spark: SparkSession, folder: str, columns: Sequence[str], path: str
) -> DataFrame:
    """Write a folder's CSV records as string columns, with ``file_name``, ``line_no`` and ``malformed_line``."""
    lines = read_lines(spark, folder)
    records = parse_records(Census.take(lines).with_line_numbers(lines), columns)
    return store(
        records.select(
            "file_name", "line_no", "malformed_line", *map(as_column, columns)
        ),
        path,
    )


def read_line_table(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Parse the ``crash_csv_lines`` input table into records with the same schema as :func:`store_records`."""
    lines = read_input(spark, data_dir, "crash_csv_lines", spread=True)
    return split_records(
        lines.filter("line_no != 1 AND line_text != ''"), columns
    ).drop("line_text")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the ``malformed_line`` column."""
    return records.filter("malformed_line IS NULL").drop("malformed_line")


def get_malformed_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the malformed lines to quarantine, as ``file_name``, ``line_no`` and ``line_text``."""
    return Census.take(
        lines, is_malformed(col("line_text"), len(columns))
    ).flagged_lines()


def infer_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column.

    Also returns non-null and null counts and the maximum field length. All-null columns default to double.
    """
    value = col("value")
    type_index = (
        when(
            value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
            _TYPES.index("bigint"),
        )
        .when(value.rlike(DECIMAL_PATTERN), _TYPES.index("double"))
        .when(value.isNotNull(), _TYPES.index("string"))
    )
    max_type_index = coalesce(F.max(type_index), lit(_TYPES.index("double")))
    return (
        melt(filter_valid_records(records), columns, keep=["file_name"])
        .groupBy("file_name", "column_name")
        .agg(
            get(lit(_TYPES), max_type_index).alias("inferred_type"),
            count(value).alias("non_null"),
            count_if(value.isNull()).alias("null_rows"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )


def read_inferred(
    spark: SparkSession, folder: str, path: str, quarantine: str
) -> DataFrame:
    """Load CSV files that share a layout into ``path``, using header names and types inferred from all records.

    Malformed lines are written to ``quarantine``.
    """
    columns = spark.read.csv(folder, header=True, escape='"').columns
    lines = read_lines(spark, folder)
    store(get_malformed_lines(lines, columns), quarantine)
    records = parse_records(lines, columns)
    types_df = (
        infer_types(records, columns)
        .filter("non_null > 0")
        .select("column_name", "inferred_type")
        .distinct()
    )
    widest_types = dict(
        sorted(types_df.collect(), key=lambda row: _TYPES.index(row.inferred_type))
    )
    typed_columns = (
        as_column(name).cast(widest_types.get(name, "double")).alias(name)
        for name in columns
    )
    return store(filter_valid_records(records).select(*typed_columns), path)


def _escape_glob(name: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)

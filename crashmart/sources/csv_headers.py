"""Read CSV files with per-file headers and quoted fields that may contain line breaks.

Spark's multi-line reader assigns a whole file to one task, and an unclosed quote corrupts the records after it.
This module reads files as lines in parallel blocks and shuffles only the lines of multi-line records. The first
scan locates those lines, the second fetches them along with the headers, and the third reads the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    lag,
    last,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from crashmart.functions.text import normalize_lower
from crashmart.operators.columns import missing_to_null
from crashmart.operators.joins import lookup
from crashmart.operators.numbering import row_index_in_task
from crashmart.operators.ordering import add_running_totals
from crashmart.operators.sizing import SizedTable, materialize
from crashmart.sources.csv_files import (
    FIELD,
    MISSING_TOKENS,
    OPEN_FIELD,
    Census,
    split_fields,
)
from crashmart.sources.workspace import checkpoint

_LINE_KEY_COLUMNS = ["file_name", "line_no"]
_COMPLETE_RECORD_PATTERN = rf"\A(?:{FIELD},)*+{FIELD}\z"
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{FIELD},)*+{OPEN_FIELD}\z"


def read_by_header(
    lines: DataFrame,
    expected_columns: Sequence[str],
    observation: Observation | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records as string columns, and the malformed records with their file and first line number.

    The output has ``expected_columns`` first, then all other header columns in alphabetical order. Column names
    are trimmed and lowercased; for duplicates, the first occurrence is used. A record is malformed if it has
    invalid quoting or more fields than its header, or if the header itself is invalid or empty.

    After the valid records have been written, ``observation`` holds the ``malformed`` record count.
    """
    census = _count_quote_lines(lines)
    numbered_lines = census.with_line_numbers(lines)
    spans = _find_record_spans(census)
    merged = checkpoint(
        _merge_span_lines(
            lookup(numbered_lines, spans, _LINE_KEY_COLUMNS, has_hot_keys=False)
        )
    )
    single_lines = lookup(
        numbered_lines, spans, _LINE_KEY_COLUMNS, "anti", has_hot_keys=False
    ).select(*merged.columns)
    records = single_lines.filter("line_text != ''").union(merged)

    text = col("line_text")
    headers = merged.filter(
        (col("line_no") == 1) & (text != "") & text.rlike(_COMPLETE_RECORD_PATTERN)
    )
    headers = checkpoint(
        headers.select(
            "file_name", transform(split_fields(text), _to_column_name).alias("names")
        )
    )
    header_columns = {
        row.name
        for row in headers.select(explode("names").alias("name")).distinct().collect()
    }
    columns = [*expected_columns, *sorted(header_columns - set(expected_columns))]
    positions = (
        array_position("names", name).cast("int").alias(f"place_{n}")
        for n, name in enumerate(columns)
    )
    layouts = headers.select("file_name", size("names").alias("width"), *positions)

    fields = when(text.rlike(_COMPLETE_RECORD_PATTERN), split_fields(text))
    # The explode prevents the optimizer from splitting each line twice, for the filter and for the projection.
    body = lookup(records.filter("line_no > 1"), layouts, ["file_name"], "left")
    body = body.withColumn("fields", explode(array(fields)))
    is_valid = expr("fields IS NOT NULL AND size(fields) <= zeroifnull(width)")
    values = (
        get("fields", col(f"place_{n}") - 1).alias(name)
        for n, name in enumerate(columns)
    )
    observed_df = (
        body
        if observation is None
        else body.observe(observation, count_if(~is_valid).alias("malformed"))
    )
    valid_df = missing_to_null(
        observed_df.filter(is_valid).select(*values), MISSING_TOKENS
    )
    return valid_df, body.filter(~is_valid).select(*_LINE_KEY_COLUMNS, "line_text")


def _to_column_name(field: Column, place: Column) -> Column:
    name = normalize_lower(field)
    return when(name != "", name).otherwise(concat(lit("column_"), place + 1))


def _count_quote_lines(lines: DataFrame) -> Census:
    """Build a ``Census`` of the lines with an unescaped quote, since only those can open or close a quoted field.

    Lines that end inside a quoted field or could continue one are flagged. Their text is replaced with whether they
    end inside quotes when starting outside (``opens``) and inside (``reopens``, null if that would be malformed).
    """
    text = col("line_text")
    as_quoted = concat(lit('"'), text)
    opens = text.rlike(_UNCLOSED_QUOTE_PATTERN)
    reopens = when(as_quoted.rlike(_UNCLOSED_QUOTE_PATTERN), 1).when(
        as_quoted.rlike(_COMPLETE_RECORD_PATTERN), 0
    )
    indexed_df = lines.withColumn(
        "_record", when(replace(text, lit('""')).contains('"'), row_index_in_task())
    )
    quote_state = struct(
        "_block", "_record", opens.cast("int").alias("opens"), reopens.alias("reopens")
    )
    flagged_df = indexed_df.withColumns(
        {"line_text": quote_state, "is_flagged": opens | reopens.isNotNull()}
    )
    return Census.take(flagged_df, col("is_flagged"))


def _find_record_spans(census: Census) -> SizedTable:
    """Map each line of a header or multi-line record to the record's ``first_line`` number.

    A line with an unescaped quote that cannot validly continue a quoted field always starts a new record,
    regardless of the preceding lines. This applies to nearly all ordinary lines, so it splits a file into short
    runs in which a window can track the quote state. An unclosed quote therefore corrupts only its own record.
    """
    flagged_df = census.with_ids(
        census.flagged_lines().select(*_LINE_KEY_COLUMNS, "line_text.*"), after=0
    ).drop("_block", "_record")
    runs = add_running_totals(
        flagged_df, ["file_name"], ["line_no"], isnotnull("reopens").cast("int")
    )
    # The id counts lines with a quote; the running total counts those that could continue a field. The rest start runs.
    runs = runs.withColumn("run", col("id") - col("running_total"))
    run_window = Window.partitionBy("file_name", "run").orderBy("line_no")

    # Each line either sets, toggles or preserves the quote state.
    toggle_count = count_if(col("opens") > col("reopens")).over(run_window)
    known_state = when(expr("opens = coalesce(reopens, opens)"), expr("opens + flips"))
    is_open = (
        zeroifnull(last(known_state, ignorenulls=True).over(run_window)) + col("flips")
    ) % 2 == 1
    first_line = F.max(when(~col("continues"), col("line_no"))).over(run_window)
    headers = census.tally.df.selectExpr(
        "file_name", "1L AS line_no", "1L AS first_line"
    )
    return materialize(
        runs.withColumn("flips", toggle_count)
        .withColumn("is_open", is_open)
        .withColumn("continues", lag("is_open", default=False).over(run_window))
        .withColumns(
            {"first_line": first_line, "previous": lag("line_no").over(run_window)}
        )
        .filter("continues")
        .selectExpr(
            "file_name", "explode(sequence(previous, line_no)) AS line_no", "first_line"
        )
        .union(headers)
        .distinct()
    )


def _merge_span_lines(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each span, preserving the original line endings between them."""
    parts = sort_array(
        collect_list(struct("line_no", array("line_text", "_line_end").alias("texts")))
    )
    spans = lines.groupBy("file_name", "first_line").agg(
        flatten(parts["texts"]).alias("texts")
    )
    text = array_join(F.slice("texts", 1, size("texts") - 1), "")
    return spans.select(
        "file_name", col("first_line").alias("line_no"), text.alias("line_text")
    )

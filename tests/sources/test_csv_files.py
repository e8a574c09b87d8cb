import csv
import gzip
import io
import random

import pytest

from crashmart.errors import UnreadableInputError
from crashmart.operators.columns import create_small_dataframe
from crashmart.session import session_settings
from crashmart.sources import csv_files
from tests.comparison import collect_sorted_rows, collect_sorted_values

COLUMNS = ["a", "b", "c"]


def split(spark, lines):
    lines_df = create_small_dataframe(
        spark, enumerate(lines), "line_no INT, line_text STRING"
    )
    return [
        row[2:]
        for row in collect_sorted_rows(csv_files.split_records(lines_df, COLUMNS))
    ]


def test_parses_quotes_whitespace_and_null_tokens(spark):
    expected = {
        '"$501 - $1,500","say ""hi"", ok",x': ("$501 - $1,500", 'say "hi", ok', "x"),
        'N/A,"NULL",""': (None, None, None),
        ' N/A ,2" step, "b"': (" N/A ", '2" step', ' "b"'),
        "short": ("short", None, None),
        ",,back\\": (None, None, "back\\"),
        '"""",","': ('"', ",", None),
        'not\uffffcut,"""\uffff,",NA': ("not\uffffcut", '"\uffff,', None),
        "\ufeffa,#\x00,\r": ("\ufeffa", "#\x00", "\r"),
    }
    assert split(spark, expected) == [(None, *fields) for fields in expected.values()]


def test_lines_with_extra_fields_or_invalid_quoting_are_malformed(spark):
    # These lines are intentionally malformed.
    lines = ["1,2,3,4", "1,2,3,", '1,"open', '1,"doubled""', '"closed"early,2', '"']
    assert split(spark, lines) == [(line, None, None, None) for line in lines]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(7)
    records = [
        ["".join(rng.choices('x,"\\ é🚗 ', k=rng.randint(1, 6))) for _ in COLUMNS]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "," * 20_000, "x" * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert split(spark, buffer.getvalue().split("\n")[:-1]) == [
        (None, *record) for record in records
    ]


def test_lines_and_records_are_numbered_across_partitions_and_files(spark, tmp_path):
    lines = {
        line_no: "" if line_no % 7 < 2 else str(line_no) for line_no in range(2, 400)
    }
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "b 100%+.csv").write_bytes(
        "\r\n".join(["a,b,c", *lines.values()]).encode()
    )
    (source_dir / "a.csv.gz").write_bytes(gzip.compress(b"\nfirst\n \n"))
    (source_dir / "c.csv").write_text("only,a,header\n")
    expected = [("a.csv.gz", 2, "first"), ("a.csv.gz", 3, " ")]
    expected += [
        ("b 100%+.csv", line_no, text) for line_no, text in lines.items() if text
    ]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_partition_conf):
        lines_df = csv_files.read_lines(spark, str(source_dir))
    assert lines_df.rdd.getNumPartitions() > 5
    line_counts = csv_files.Census.take(lines_df)
    records_df = csv_files.parse_records(
        line_counts.with_ids(line_counts.with_line_numbers(lines_df), after=10), COLUMNS
    )
    actual = collect_sorted_rows(records_df.select("id", "file_name", "line_no", "a"))
    assert actual == [
        (record_id, *record) for record_id, record in enumerate(expected, start=11)
    ]


def test_hidden_files_raise_unless_their_names_are_encoded(spark, tmp_path):
    source_dir = tmp_path / "source"
    names = ["%25.csv", "%5Fa.csv", "%other.csv", ".b.csv", "_late.csv"]
    source_dir.mkdir()
    for name in names:
        (source_dir / csv_files.encode_file_name(name)).write_text("a\n1\n")
    (source_dir / "_SUCCESS").touch()
    assert (
        collect_sorted_values(
            csv_files.store_records(
                spark, str(source_dir), COLUMNS, f"{tmp_path}/records"
            ),
            "file_name",
        )
        == names
    )
    (source_dir / "_unseen.csv").write_text("a\n1\n")
    with pytest.raises(UnreadableInputError, match="_unseen.csv"):
        csv_files.list_files(spark, str(source_dir))


def test_types_are_inferred_from_all_raw_values(spark):
    cases = {
        "whole": (["-1", "+20", None], "bigint"),
        "huge": (["1", str(2**63), None], "double"),
        "decimal": (["1", "1.0", "-.5e3"], "double"),
        "suffixed": (["1", "3d", None], "string"),
        "padded": (["1", " 2", None], "string"),
        "empty": ([None, None, None], "double"),
    }
    rows = [
        (name, None, value) for name, (values, _) in cases.items() for value in values
    ]
    records_df = create_small_dataframe(
        spark, rows, "file_name STRING, malformed_line STRING, a STRING"
    )
    inferred = {
        row.file_name: row for row in csv_files.infer_types(records_df, ["a"]).collect()
    }
    assert {name: row.inferred_type for name, row in inferred.items()} == {
        n: dtype for n, (_, dtype) in cases.items()
    }
    assert inferred["whole"][3:] == (2, 1, 3)


def test_schema_inference_widens_types_across_files(spark, tmp_path):
    source_dir = tmp_path / "source"
    quarantine_dir = str(tmp_path / "quarantine")
    source_dir.mkdir()
    (source_dir / "a.csv").write_text("units,cost.low,the note,unused\n1,2,3,\n")
    (source_dir / "b.csv").write_text(
        "units,cost.low,the note,unused\nN/A,2.5,x\nmore,than,four,fields,here\n"
    )
    df = csv_files.read_inferred(
        spark, str(source_dir), str(tmp_path / "staging"), quarantine_dir
    )
    assert df.dtypes == [
        ("units", "bigint"),
        ("cost.low", "double"),
        ("the note", "string"),
        ("unused", "double"),
    ]
    assert collect_sorted_rows(df) == [(None, 2.5, "x", None), (1, 2.0, "3", None)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_dir)) == [
        ("b.csv", 3, "more,than,four,fields,here")
    ]

import csv
import random

import pytest

from crashmart.session import session_settings
from crashmart.sources.csv_files import read_lines
from crashmart.sources.csv_headers import read_by_header
from tests.comparison import collect_sorted_rows


def read(spark, input_dir):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df, malformed_df = read_by_header(
            read_lines(spark, str(input_dir)), ["a", "b"]
        )
    return (
        records_df.columns,
        collect_sorted_rows(records_df),
        collect_sorted_rows(malformed_df),
    )


def test_matches_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("\ufeffb, A \n2,1\n\nN/A\n")
    (tmp_path / "two.csv").write_text('line_no,"x.y",a,\n7,8,3,9\n')
    columns, records, malformed = read(spark, tmp_path)
    assert columns == ["a", "b", "column_4", "line_no", "x.y"]
    assert records == [
        (None,) * 5,
        ("1", "2", None, None, None),
        ("3", None, "9", "7", "8"),
    ]
    assert malformed == []


@pytest.mark.usefixtures("either_route")
def test_csv_writer_output_round_trips_across_file_splits(spark, tmp_path):
    rng = random.Random(3)
    records = [
        tuple("".join(rng.choices('x,"\n\r é', k=rng.randint(1, 5))) for _ in "ab")
        for _ in range(400)
    ]
    with (tmp_path / "one.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *records])
    assert read(spark, tmp_path)[1:] == (sorted(records), [])


def test_unclosed_quote_invalidates_only_its_own_record(spark, tmp_path):
    # Synthetic malformed records.
    (tmp_path / "one.csv").write_text(
        'a,b\n1,"open\n2,plain\n3,"x,y"\n4,"two\nlines",extra\n5,"never closed\n6,last\n'
    )
    _, records, malformed = read(spark, tmp_path)
    assert records == [("2", "plain"), ("3", "x,y"), ("6", "last")]
    assert [row[1:] for row in malformed] == [
        (2, '1,"open'),
        (5, '4,"two\nlines",extra'),
        (7, '5,"never closed'),
    ]


def test_handles_multiline_empty_or_malformed_headers_and_header_only_files(
    spark, tmp_path
):
    # Synthetic edge-case files.
    files = {
        "spanning.csv": '"x\n\ny",a\n1,2\n1,2\n,\n',
        "blank.csv": "\n3\n",
        "broken.csv": '"a"b,c\n4,5\n',
        "alone.csv": "z",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert read(spark, tmp_path) == (
        ["a", "b", "x\n\ny", "z"],
        [(None,) * 4, ("2", None, "1", None), ("2", None, "1", None)],
        [("blank.csv", 2, "3"), ("broken.csv", 2, "4,5")],
    )


def test_valid_quoted_field_in_later_split_terminates_unclosed_field(spark, tmp_path):
    # Synthetic malformed record.
    unquoted_lines = "2,plain\n" * 100
    (tmp_path / "one.csv").write_text(
        f'a,b\n1,"open\n{unquoted_lines}3,"x,y"\n{unquoted_lines}4,inch"\n'
    )
    _, records, malformed = read(spark, tmp_path)
    assert records == [*[("2", "plain")] * 200, ("3", "x,y"), ("4", 'inch"')]
    assert malformed == [("one.csv", 2, '1,"open')]

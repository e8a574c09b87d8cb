import gzip
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from crashmart.errors import IntegrityError, UnreadableInputError
from crashmart.plans import ingest
from crashmart.schema import TYPED_SCHEMA
from crashmart.sources import csv_files, filesystem
from crashmart.sources.tables import store
from tests.builders import make_csv_line, report, table, write_csv
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.faults import InjectedError, inject_failure


def test_load_raw_runs_once_and_quarantines_malformed_lines(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "raw")
    write_csv(
        source_dir / "a.csv",
        [
            make_csv_line(),
            "",
            make_csv_line(),
            '"open',
            make_csv_line(crash_date="soon", num_units="2.5"),
        ],
    )
    assert ingest.load_raw(spark, str(source_dir), output_dir)
    write_csv(source_dir / "b.csv", [make_csv_line()])
    assert not ingest.load_raw(spark, str(source_dir), output_dir)
    loaded_df = (
        ingest.raw_table(spark, output_dir).read().select("crash_date", "num_units")
    )
    assert collect_sorted_rows(loaded_df) == [
        (None, None),
        *[(datetime(2023, 7, 29, 13), 2)] * 2,
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        ("a.csv", 5, '"open')
    ]


def test_load_raw_skips_headers_of_many_small_files_and_writes_once(spark, tmp_path):
    for i in range(40):
        write_csv(tmp_path / "source" / f"{i}.csv", [make_csv_line(num_units=i)])
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        ingest.load_raw(spark, f"{tmp_path}/source", str(tmp_path))
    assert [call.args[1] for call in write_spy.call_args_list] == [
        f"{tmp_path}/quarantine",
        f"{tmp_path}/raw_accidents",
    ]
    assert collect_sorted_values(
        ingest.raw_table(spark, str(tmp_path)).read(), "num_units"
    ) == list(range(40))


def test_load_raw_fails_on_missing_source(spark, tmp_path):
    with pytest.raises(UnreadableInputError):
        ingest.load_raw(spark, str(tmp_path / "absent"), str(tmp_path))
    assert not ingest.raw_table(spark, str(tmp_path)).exists()


def test_load_typed_is_atomic_and_idempotent_per_file(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "typed")
    write_csv(
        source_dir / "a.csv",
        [make_csv_line(num_units=3, intersection_related_i="é" * 10)],
    )
    write_csv(
        source_dir / "B.csv",
        [make_csv_line(num_units=1), "", make_csv_line(num_units=" 2.0")],
    )
    invalid_lines = {
        "date": make_csv_line(crash_date="2023-07-29"),
        "length": make_csv_line(intersection_related_i="é" * 11),
        "malformed": make_csv_line() + ",",
        "number": make_csv_line(num_units="2.5"),
    }
    for rule, line in invalid_lines.items():
        write_csv(source_dir / f"{rule}.csv", [make_csv_line(), line, line])
    rejected_df = ingest.load_typed(spark, str(source_dir), output_dir)
    reasons_df = rejected_df.select("file_name", "violations", "line_no", "rule")
    assert collect_sorted_rows(reasons_df) == [
        (f"{rule}.csv", 2, 3, rule) for rule in invalid_lines
    ]

    write_csv(source_dir / "date.csv", [make_csv_line(num_units=4)], line_end="\r\n")
    with inject_failure(filesystem, "rename"), pytest.raises(InjectedError):
        ingest.load_typed(spark, str(source_dir), output_dir)
    ingest.load_typed(spark, str(source_dir), output_dir)
    typed_df = ingest.typed_table(spark, output_dir).read()
    assert collect_sorted_rows(typed_df.select("id", "num_units")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_load_typed_detects_row_count_mismatch(spark, tmp_path):
    write_csv(tmp_path / "source" / "a.csv", [make_csv_line(), make_csv_line()])
    ingest.load_typed(spark, str(tmp_path / "source"), str(tmp_path))
    store(table(spark, [report(id=1)], TYPED_SCHEMA), f"{tmp_path}/accidents/load=1")
    with pytest.raises(
        IntegrityError, match="holds 1 rows, but its loaded files have 2"
    ):
        ingest.load_typed(spark, str(tmp_path / "source"), str(tmp_path))


def test_load_typed_reads_only_new_files_on_rerun(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path)
    source_dir.mkdir()
    (source_dir / "%5Ffirst.csv.gz").write_bytes(
        gzip.compress(f"header\n{make_csv_line(num_units=1)}\n".encode())
    )
    ingest.load_typed(spark, str(source_dir), output_dir)
    # Intentionally corrupt the loaded file so that any job that reads it again fails.
    (source_dir / "%5Ffirst.csv.gz").write_bytes(b"no longer gzip")
    write_csv(
        source_dir / "next [2]*.csv", [make_csv_line(num_units=2, alignment="\uffff")]
    )
    for _ in range(2):
        assert ingest.load_typed(spark, str(source_dir), output_dir).isEmpty()
    assert collect_sorted_rows(
        ingest.typed_table(spark, output_dir).read().select("id", "num_units")
    ) == [(1, 1), (2, 2)]


def test_load_by_header_preserves_optional_columns_and_multiline_values(
    spark, tmp_path
):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        'age_of_driver,weather_condition,alignment\n34.0,"FOG\n","A\r\nB"\n'
    )
    (tmp_path / "source" / "b.csv").write_text(
        "district,num_units\nnorth,2.0\nnorth,2\n"
    )
    clean_df = ingest.load_by_header(
        spark, f"{tmp_path}/source", f"{tmp_path}/raw", f"{tmp_path}/clean"
    )
    assert collect_sorted_rows(
        clean_df.select(
            "district", "num_units", "age_of_driver", "weather_condition", "alignment"
        )
    ) == [
        (None, None, 34, "fog", "A\r\nB"),
        ("north", 2, None, None, None),
    ]


def test_load_by_header_scans_three_times_plus_once_for_malformed_records(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    lines_scanned = spark.sparkContext.accumulator(0)
    count_lines_udf = udf(
        lambda: lines_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    # The unclosed quote is intentional. The second load must also clear the records quarantined by the first.
    for last_line, expected_scans, quarantined in [
        ('"open', 4, [("a.csv", 3, '"open')]),
        (make_csv_line(), 3, []),
    ]:
        write_csv(source_dir / "a.csv", [make_csv_line(), last_line])
        lines_scanned.value = 0
        lines_df = csv_files.read_lines(spark, str(source_dir)).filter(
            count_lines_udf()
        )
        with patch.object(csv_files, "read_lines", return_value=lines_df):
            clean_df = ingest.load_by_header(
                spark, str(source_dir), f"{tmp_path}/raw", f"{tmp_path}/clean"
            )
        assert (clean_df.count(), lines_scanned.value) == (1, 3 * expected_scans)
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/raw/quarantine"))
            == quarantined
        )


@pytest.mark.parametrize(
    ("text", "quarantined"),
    [("", []), ("num_units\n", []), ("\n2\n", [("a.csv", 2, "2")])],
)
def test_load_by_header_writes_empty_tables_when_no_records_are_valid(
    spark, tmp_path, text, quarantined
):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(text)
    assert ingest.load_by_header(
        spark, f"{tmp_path}/source", f"{tmp_path}/raw", f"{tmp_path}/clean"
    ).isEmpty()
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/raw/quarantine"))
        == quarantined
    )

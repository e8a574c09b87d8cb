from datetime import datetime
from pathlib import Path

import pytest

from crashmart.catalog import discover_jobs
from crashmart.cli import main
from crashmart.sources.database import throwaway_database
from tests.builders import make_csv_line, report, write_csv, write_inputs
from tests.comparison import assert_same_rows, collect_sorted_values


def test_list_prints_jobs_and_options(capsys):
    main(["list"])
    assert "clean_records [output=] [strict=]" in capsys.readouterr().out


def test_readme_lists_all_main_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    main_jobs = [
        name for name, job in discover_jobs().items() if ".steps." not in job.__module__
    ]
    assert [name for name in main_jobs if f"`{name}`" not in readme] == []


def test_run_passes_options_and_writes_result(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, typed_accidents=[report(id=report_id) for report_id in (7, 3, 5)]
    )
    main(
        ["run", "preview", data_dir, "rows=2", "--result", str(tmp_path / "result")],
        spark,
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "result")), "id"
    ) == [3, 5]


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "data"],
        ["run", "row_count", "data", "output=folder"],
        ["run", "clean_records", "data", "strict=maybe"],
        ["stream", "clean", "source", "folder"],
        ["--conf", "no-value", "list"],
    ],
)
def test_exits_on_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    for file_index in range(40):
        write_csv(tmp_path / "source" / f"{file_index}.csv", [make_csv_line()])
    main(["stream", "csv", str(tmp_path / "source"), str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "raw_accidents")).count() == 40


def test_batches_round_trip_through_star_schema_and_database(spark, tmp_path):
    delivery_metadata = {"received_at": datetime(2025, 1, 1)}
    write_inputs(
        tmp_path,
        crash_deliveries=[
            report(batch_id=day, **delivery_metadata) for day in ("monday", "tuesday")
        ],
    )
    main(
        ["load-batches", f"{tmp_path}/crash_deliveries.parquet", f"{tmp_path}/model"],
        spark,
    )
    with throwaway_database(spark) as database:
        main(
            ["publish", f"{tmp_path}/model", database.url, f"{tmp_path}/refused"], spark
        )
        main(["extract", database.url, f"{tmp_path}/copy", "--layer", "model"], spark)
    stored_df, extracted_df = (
        spark.read.parquet(f"{tmp_path}/{subdir}/hechos_accidentes")
        for subdir in ("model", "copy")
    )
    assert extracted_df.count() == 2
    assert_same_rows(extracted_df, stored_df.drop("batch_id"))

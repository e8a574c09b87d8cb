import json
from pathlib import Path

import pytest

from crashmart.errors import EmptyInputError, LoadFailedError, UnreadableInputError
from crashmart.plans.full_load import LayerPaths, full_load
from crashmart.plans.layer_reports import publish_layer_reports
from crashmart.plans.star_reports import monthly_trend
from crashmart.plans.star_upkeep import flatten_star, foreign_key_check
from crashmart.plans.steps.storage import layer_scan
from tests.builders import make_csv_line, write_csv
from tests.comparison import collect_sorted_rows, list_data_files, collect_sorted_values


def read_run_metadata(layers):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(layers.raw, "runs").glob("*.json"))
    ]


def test_downstream_jobs_read_layers_written_by_full_load(spark, tmp_path):
    lake_dir = str(tmp_path)
    layers = LayerPaths.under(str(tmp_path))
    with pytest.raises(UnreadableInputError, match="raw_accidents"):
        publish_layer_reports(spark, layers, f"{lake_dir}/reports")
    write_csv(
        tmp_path / "source" / "a.csv",
        [
            make_csv_line(),
            make_csv_line(),
            make_csv_line(crash_month=9, injuries_total=3),
        ],
    )
    full_load(spark, f"{lake_dir}/source", layers)

    assert [
        layer_scan(spark, lake_dir, layer).count()
        for layer in ("raw", "clean", "model")
    ] == [3, 2, 2]
    assert collect_sorted_values(
        flatten_star(spark, lake_dir), "weather_condition"
    ) == ["clear", "clear"]
    assert foreign_key_check(spark, layers.model).isEmpty()
    assert [
        row[1:4] for row in collect_sorted_rows(monthly_trend(spark, lake_dir))
    ] == [(7, 1, 0), (8, 0, 0), (9, 1, 3)]

    files_before = list_data_files(lake_dir)
    trend_df = publish_layer_reports(spark, layers, f"{lake_dir}/reports")
    assert collect_sorted_rows(
        trend_df.select("crash_month", "raw_rows", "clean_rows")
    ) == [(7, 2, 1), (8, 0, 0), (9, 1, 1)]
    assert (
        list_data_files(lake_dir) - list_data_files(f"{lake_dir}/reports")
        == files_before
    )


def test_empty_clean_table_fails_load_before_writing_model_layer(spark, tmp_path):
    write_csv(tmp_path / "source" / "reports.csv", [])
    layers = LayerPaths.under(str(tmp_path))
    with pytest.raises(LoadFailedError) as exc_info:
        full_load(spark, str(tmp_path / "source"), layers)
    assert isinstance(exc_info.value.__cause__, EmptyInputError)
    assert not Path(layers.model).exists()


def test_unknown_layer_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown layer 'gold'"):
        LayerPaths.under(str(tmp_path)).table_of(spark, "gold")

import pytest
from pyspark.sql import functions as F

from crashmart.operators.columns import create_small_dataframe
from crashmart.sources import filesystem
from crashmart.sources.summary_table import SummaryTable
from crashmart.sources.tables import Table
from tests.comparison import collect_sorted_rows, list_data_files
from tests.faults import InjectedError, inject_failure

SCHEMA = "hour INT, reports BIGINT, latest INT, day INT"


@pytest.fixture
def summary(spark, tmp_path):
    table = SummaryTable(
        spark,
        str(tmp_path),
        SCHEMA,
        {"reports": F.sum, "latest": F.max},
        partitioned_by="day",
    )
    table.apply(
        "first/day",
        create_small_dataframe(spark, [(None, 1, 1, 1), (8, 2, 1, 2)], SCHEMA),
    )
    return table


@pytest.fixture
def change(spark):
    return create_small_dataframe(spark, [(None, 10, 2, 1), (9, 20, 2, 1)], SCHEMA)


EXPECTED_MERGED_ROWS = [(None, 11, 2, 1), (8, 2, 1, 2), (9, 20, 2, 1)]


def test_apply_is_idempotent_and_rewrites_only_affected_partitions(
    tmp_path, summary, change
):
    unaffected_files = list_data_files(tmp_path / "current" / "day=2")
    assert summary.apply("second", change)
    assert not summary.apply("second", change)
    assert not summary.apply("first/day", change)
    assert collect_sorted_rows(summary.read()) == EXPECTED_MERGED_ROWS
    assert list_data_files(tmp_path / "current" / "day=2") == unaffected_files


@pytest.mark.parametrize(
    ("owner", "step"),
    [(filesystem, "write_note"), (Table, "replace_partitions"), (filesystem, "rename")],
)
def test_retry_after_failure_at_any_step_applies_change_exactly_once(
    summary, change, owner, step
):
    with inject_failure(owner, step), pytest.raises(InjectedError):
        summary.apply("second", change)
    summary.apply("second", change)
    assert collect_sorted_rows(summary.read()) == EXPECTED_MERGED_ROWS

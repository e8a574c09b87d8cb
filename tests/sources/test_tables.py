from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from crashmart.operators.columns import create_small_dataframe
from crashmart.sources import filesystem
from crashmart.sources.tables import OVERWRITE_ATTEMPT_ID, InsertOnlyTable, Table, store
from tests.comparison import (
    JOB_FAILURE_EXCEPTIONS,
    collect_sorted_rows,
    list_data_files,
)
from tests.faults import InjectedError, inject_failure

SCHEMA = "id BIGINT, label STRING"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL(SCHEMA),
        text_limits={"label": 3},
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


def test_append_matches_columns_by_name_and_casts_to_schema(spark, table, rows):
    table.append(rows((1, "a")))
    initial_files = list_data_files(table.path)
    table.append(
        create_small_dataframe(
            spark, [("ééé", 0, 2)], "label STRING, extra INT, id INT"
        )
    )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "ééé")]
    assert initial_files < list_data_files(table.path)


def test_string_over_length_limit_fails_append_without_adding_rows(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(
        JOB_FAILURE_EXCEPTIONS, match="label is longer than 3 characters"
    ):
        table.append(rows((2, "b"), (3, "long")).repartition(2))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_append_does_not_commit_orphaned_task_output(table, rows):
    table.append(rows((1, "a")))
    store(rows((2, "b")), f"{table.path}/_temporary/0/task_202501010000_0001_m_000000")
    table.append(rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_load_if_empty_writes_only_to_missing_or_empty_table(table, rows):
    assert table.load_if_empty(rows())
    assert table.load_if_empty(rows((1, "a")))
    assert not table.load_if_empty(rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_reloads_after_interrupted_overwrite_but_not_after_interrupted_append(
    table, rows
):
    table.replace(rows((1, "a")))
    Path(table.path, "_SUCCESS").unlink()
    Path(table.path, "_temporary", "0").mkdir(parents=True)
    assert table.is_loaded()
    Path(table.path, "_temporary", str(OVERWRITE_ATTEMPT_ID)).mkdir()
    assert table.load_if_empty(rows((1, "a"), (2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_load_if_empty_raises_on_corrupt_table(table, rows):
    table.create_if_absent()
    # Simulate a corrupt Parquet file.
    Path(table.path, "part-0.parquet").write_text("no Parquet at all")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        table.load_if_empty(rows((1, "a")))


def test_store_overwrites_schema(spark, tmp_path, rows):
    store(rows((1, "a")), str(tmp_path))
    store(spark.range(1).toDF("other"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).columns == ["other"]


def test_failed_overwrite_preserves_existing_rows(spark, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="longer than 3"):
        table.replace(rows((2, "long")))
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="made up"):
        store(
            spark.range(1).selectExpr("id + int(raise_error('made up')) AS id"),
            table.path,
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_insert_that_fails_before_rename_exposes_no_rows(spark, tmp_path, rows):
    table = InsertOnlyTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    table.append(rows((1, "a")))
    store(rows((9, "left by a killed writer")), f"{tmp_path}/_unpublished-0/rows")
    with inject_failure(filesystem, "rename"), pytest.raises(InjectedError):
        table.append(rows((2, "b"), (3, "c")).repartition(2))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(rows((2, "b")))
    assert (collect_sorted_rows(table.read()), table.loads()) == (
        [(1, "a"), (2, "b")],
        2,
    )


def test_replace_partitions_preserves_unaffected_partitions(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), partitioned_by=("label",)
    )
    table.replace(rows((1, "007"), (2, "a/b")))
    table.replace_partitions(rows((3, "a/b")))
    assert collect_sorted_rows(table.read()) == [(1, "007"), (3, "a/b")]


def test_read_partitions_lists_only_requested_partitions(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), partitioned_by=("label",)
    )
    table.replace(rows((1, "007"), (2, "a/b"), (3, ""), (4, "other")))
    pruned_df = table.read_partitions(["007", "absent"])
    assert (collect_sorted_rows(pruned_df), len(pruned_df.inputFiles())) == (
        [(1, "007")],
        1,
    )
    assert collect_sorted_rows(table.read_partitions(["a/b", ""])) == [
        (2, "a/b"),
        (3, ""),
    ]
    assert collect_sorted_rows(table.read_partitions(["absent"])) == []

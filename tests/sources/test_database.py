import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from crashmart.operators.columns import create_small_dataframe
from crashmart.sources.database import (
    Database,
    DatabaseTable,
    open_database,
    throwaway_database,
)
from tests.builders import DST_GAP_TIME
from tests.comparison import (
    JOB_FAILURE_EXCEPTIONS,
    assert_same_rows,
    count_row_occurrences,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def database(spark):
    with throwaway_database(spark) as embedded_db:
        yield embedded_db


def make_database_table(name, schema, **key_constraints):
    return DatabaseTable(name, StructType.fromDDL(schema), **key_constraints)


def test_replace_and_read_preserve_all_values(spark, database):
    database.replace(
        make_database_table("kept", "old INT", primary_key="old"),
        spark.range(2).toDF("old"),
    )
    table = make_database_table(
        "kept", "hour BIGINT, at TIMESTAMP_NTZ, label STRING, cost DOUBLE"
    )
    rows = [
        (2**63 - 1, DST_GAP_TIME, " é🚗 " * 10_000, 0.1),
        (-(2**63), None, "", 0.0),
        *[(None,) * 4] * 2,
    ]
    source_df = create_small_dataframe(spark, rows, table.schema)
    database.replace(table, source_df)
    assert_same_rows(database.read(table), source_df)


@pytest.mark.usefixtures("large_tables")
def test_read_balances_partitions_with_skewed_ids(spark, database):
    ids = [-(2**62), *range(150), 2**62]
    table = make_database_table("uneven", "id BIGINT", primary_key="id")
    database.replace(table, create_small_dataframe(spark, zip(ids), table.schema))
    extracted_df = database.read(table)
    assert collect_sorted_values(extracted_df, "id") == ids
    assert (
        max(count_row_occurrences(extracted_df.select(spark_partition_id())).values())
        <= 20
    )


@pytest.mark.usefixtures("large_tables")
def test_read_balances_partitions_with_no_primary_key_and_constant_hour(
    spark, database
):
    spark_created_table, sql_created_table = (
        make_database_table(name, "hour BIGINT, units BIGINT, label STRING")
        for name in ("ours", "theirs")
    )
    source_df = spark.range(160).selectExpr(
        "8L AS hour", "nullif(id, 5) - 80 AS units", "'x' AS label"
    )
    database.replace(spark_created_table, source_df)
    database.execute(
        'CREATE TABLE theirs ("hour" BIGINT, "units" BIGINT, "label" CLOB)'
    )
    database.execute('INSERT INTO theirs SELECT "hour", "units", "label" FROM ours')
    for table in (spark_created_table, sql_created_table):
        assert_same_rows(database.read(table), source_df)
        assert (
            max(
                count_row_occurrences(
                    database.read(table).select(spark_partition_id())
                ).values()
            )
            <= 21
        )


def test_insert_missing_skips_existing_rows(spark, database):
    table = make_database_table("resumed", "id BIGINT", primary_key="id")
    database.replace(table, spark.range(3))
    database.insert_missing(table, spark.range(5))
    assert database.extent(table) == (5, 0, 4)


def test_foreign_key_violation_fails_write_and_preserves_existing_rows(spark, database):
    database.create_if_absent(
        make_database_table("roads", "road BIGINT", primary_key="road")
    )
    crashes_table = make_database_table(
        "crashes",
        "id BIGINT, road BIGINT",
        primary_key="id",
        foreign_keys={"road": "roads"},
    )
    database.replace(
        crashes_table, create_small_dataframe(spark, [(7, None)], crashes_table.schema)
    )
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="foreign key"):
        database.replace(
            crashes_table,
            create_small_dataframe(spark, [(1, 404)], crashes_table.schema),
        )
    assert database.extent(crashes_table) == (1, 7, 7)


def test_repr_hides_credentials(spark):
    # Dummy password used only in this test.
    assert "made-up" not in repr(
        Database(
            spark, "jdbc:mysql://host/db?password=made-up", {"password": "made-up"}
        )
    )


def test_cluster_requires_explicit_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor can reach"), open_database(
        spark
    ):
        pass

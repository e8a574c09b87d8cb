import pytest

from crashmart.plans import profiling, profiling_sql
from crashmart.schema import COUNT_COLUMNS
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def test_profile_report_writes_auxiliary_tables(spark, data_dir, tmp_path):
    profile_df = profiling.profile_report(spark, data_dir, str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    overview_sql = (
        f"FROM ({profiling_sql.TABLE_OVERVIEW}) WHERE table_name = 'typed_accidents'"
    )
    assert_same_rows(read_output("overview"), run_sql(overview_sql, data_dir))
    assert_same_rows(
        read_output("correlations"), run_sql(profiling_sql.CORRELATION_MATRIX, data_dir)
    )
    assert_same_rows(
        read_output("box_stats"), run_sql(profiling_sql.BOX_STATS, data_dir)
    )
    totals_df = read_output("value_counts").groupBy("column_name").sum("frequency")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        profile_df.where("column_name != 'crash_date'").select(
            "column_name", "non_null"
        )
    )


def test_profiles_table_without_numeric_or_date_columns(spark, tmp_path):
    flags_df = spark.range(3).selectExpr("id > 0 AS flag")
    assert collect_sorted_rows(
        profiling.publish_profile(flags_df, "flags", str(tmp_path))
    ) == [("flag", 1, "boolean", 3, 0, 2)]


def test_principal_components_are_eigenvectors_of_correlation_matrix(spark, data_dir):
    correlations = (
        run_sql("FROM typed_accidents", data_dir)
        .select(COUNT_COLUMNS)
        .drop_null()
        .to_pandas()
        .corr()
    )
    components = profiling.principal_components(spark, data_dir).toPandas()
    assert len(components) == 3 * len(COUNT_COLUMNS)
    for _, component in components.groupby("component"):
        eigenvector = component.loading.to_numpy()
        assert correlations.to_numpy() @ eigenvector == pytest.approx(
            component.eigenvalue.to_numpy() * eigenvector
        )

import pytest
from crashmart.operators import duplicates
from crashmart.operators.columns import create_small_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def facts(spark):
    rows = [(1, 1, 1), (2, 9, None), (2, 9, -64), (None, 1, 64), (-(2**63), None, 1)]
    return create_small_dataframe(spark, rows, "id BIGINT, road BIGINT, cause BIGINT")


@pytest.fixture
def targets(spark):
    return {
        "road": create_small_dataframe(
            spark, [(1, None), (2, "x")], "road BIGINT, name STRING"
        ),
        "cause": create_small_dataframe(spark, zip([1, 64]), "cause BIGINT"),
    }


def test_rows_with_nulls_count_as_duplicates(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, None), (3, None), (4, "")], "id INT, label STRING"
    )
    assert collect_sorted_rows(duplicates.count_duplicates(df)) == [(0,)]
    assert collect_sorted_rows(duplicates.count_duplicates(df, exclude=["id"])) == [
        (2,)
    ]


@pytest.mark.usefixtures("either_route")
def test_find_new_rows_compares_full_rows_by_column_name(spark):
    shared_rows = [(str(number), "x") for number in range(40)]
    existing_df = create_small_dataframe(
        spark, [*shared_rows, ("a", None), (None, None)], "first STRING, second STRING"
    )
    rows = [
        (second, first, 0)
        for first, second in [
            *shared_rows,
            (None, None),
            (None, "a"),
            (None, "a"),
            ("A", None),
        ]
    ]
    incoming_df = create_small_dataframe(
        spark, rows, "second STRING, first STRING, extra INT"
    )
    assert collect_sorted_rows(duplicates.find_new_rows(incoming_df, existing_df)) == [
        (None, "a"),
        ("A", None),
    ]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    versions = {
        "original": [(1, None), (2, 2)],
        "reordered": [(2, 2), (1, None)],
        "null moved": [(None, 1), (2, 2)],
        "repeated": [(1, None), (2, 2), (2, 2), (2, 2)],
    }
    rows = [
        (name, *row) for name, version_rows in versions.items() for row in version_rows
    ]
    df = create_small_dataframe(spark, rows, "version STRING, a INT, b INT")
    fingerprints = dict(
        df.groupBy("version").agg(duplicates.fingerprint(["a", "b"])).collect()
    )
    assert fingerprints["original"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == 3

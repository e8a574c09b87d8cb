from crashmart.plans import star_upkeep
from crashmart.schema import CAUSE, FACT_SCHEMA, FOREIGN_KEYS
from crashmart.sources.tables import read_input
from tests.builders import table
from tests.comparison import collect_sorted_rows, collect_sorted_values


def test_compact_star_keeps_lowest_surrogate_key_per_dimension_member(spark, tmp_path):
    causes_by_id = {5: "a", 2: "a", 7: None, 8: None, 9: "A"}
    causes_df = table(
        spark,
        (
            {"id_causa": n, "prim_contributory_cause": c}
            for n, c in causes_by_id.items()
        ),
        CAUSE.schema,
    )
    facts_df = table(
        spark,
        ({"id": n, "id_causa": key} for n, key in enumerate([5, 2, 8, None, 404])),
        FACT_SCHEMA,
    )
    remapped_df = star_upkeep.compact_star(facts_df, {CAUSE: causes_df}, str(tmp_path))
    assert collect_sorted_rows(remapped_df.select("id", "id_causa")) == list(
        enumerate([2, 2, 7, None, 404])
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / CAUSE.name))) == [
        (2, "a"),
        (7, None),
        (9, "A"),
    ]


def test_key_lookup_writes_unmatched_reports_to_separate_partition(
    spark, data_dir, tmp_path
):
    matched_ids = collect_sorted_values(
        star_upkeep.lookup_stored_keys(spark, data_dir, str(tmp_path)), "id"
    )
    unmatched_df = spark.read.parquet(
        str(tmp_path / "report_keys" / "lacks_member=true")
    )
    all_ids = collect_sorted_values(
        read_input(spark, data_dir, "typed_accidents"), "id"
    )
    assert sorted(matched_ids + collect_sorted_values(unmatched_df, "id")) == all_ids
    assert unmatched_df.dropna(subset=FOREIGN_KEYS).isEmpty()

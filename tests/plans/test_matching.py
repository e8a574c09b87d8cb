"""Check near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from crashmart.operators.columns import create_small_dataframe
from crashmart.operators.similarity import link_near_duplicate_rows
from crashmart.plans import matching
from crashmart.schema import COUNT_COLUMNS, TEXT_COLUMNS
from tests.brute_force import find_connected_components, one_edit_apart
from tests.builders import make_edge_case_reports, report, write_inputs
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.tasks import tasks_per_stage

COMPARISON_COLUMNS = (*TEXT_COLUMNS, *COUNT_COLUMNS)


def is_same_crash(left, right):
    if not (left["crash_date"] and right["crash_date"]):
        return False
    within_time_window = abs(left["crash_date"] - right["crash_date"]) <= timedelta(
        minutes=10
    )
    return (
        within_time_window
        and sum(left[name] != right[name] for name in COMPARISON_COLUMNS) <= 1
    )


def make_random_report(rng, base_time):
    changed_columns = rng.sample(COMPARISON_COLUMNS, rng.choice([0, 1, 1, 2]))
    overrides = {
        name: rng.choice([None, 9 if name in COUNT_COLUMNS else ""])
        for name in changed_columns
    }
    offset = timedelta(
        minutes=5 * rng.randint(-40, 40), microseconds=rng.choice([0, 0, 1])
    )
    return report(
        crash_date=base_time + offset, crash_hour=rng.randint(0, 23), **overrides
    )


def test_repeated_reports(spark, tmp_path):
    rng = random.Random(8)
    chain_start = datetime(2001, 1, 1)
    reports = [make_random_report(rng, datetime(1970, 1, 1)) for _ in range(200)]
    reports += [
        report(crash_date=chain_start + timedelta(minutes=10 * n), num_units=n)
        for n in range(20)
    ]
    reports += [*make_edge_case_reports(), *[report()] * 100]
    reports_by_id = dict(
        zip(rng.sample(range(-500, 500), len(reports)), reports, strict=True)
    )
    data_dir = write_inputs(
        tmp_path,
        typed_accidents=[row | {"id": key} for key, row in reports_by_id.items()],
    )
    groups = find_connected_components(
        list(reports_by_id),
        lambda a, b: is_same_crash(reports_by_id[a], reports_by_id[b]),
    )
    assert collect_sorted_rows(
        matching.repeated_report_groups(spark, data_dir)
    ) == sorted(
        (key, group[0], len(group))
        for group in groups
        if len(group) > 1
        for key in group
    )


@pytest.mark.usefixtures("large_tables")
def test_repeated_reports_with_skewed_buckets(spark, tmp_path):
    test_repeated_reports(spark, tmp_path)


def test_linking_shuffles_rows_once_without_shuffling_signatures(spark):
    df = spark.range(-100, 100).selectExpr(
        "id", "10 * id AS time", "id AS first", "0 AS second", "0 AS third"
    )
    links_df = link_near_duplicate_rows(
        df, "id", "time", 10, ["first", "second", "third"]
    )
    assert (
        get_physical_plan(links_df).count("Exchange "),
        get_physical_plan(links_df).count("ExistingRDD"),
    ) == (1, 0)
    pairs = {frozenset(link) for link in links_df.collect()}
    assert (
        len(
            find_connected_components(
                list(range(-100, 100)), lambda a, b: {a, b} in pairs
            )
        )
        == 1
    )


@pytest.mark.usefixtures("large_tables")
def test_merge_parallelism_scales_with_report_count(spark, tmp_path):
    originals = [
        report(id=n, crash_date=datetime(2023, 1, 1) + timedelta(days=n))
        for n in range(60)
    ]
    duplicates = [
        row | {"id": row["id"] + 100, "alignment": None} for row in originals[:40]
    ]
    with tasks_per_stage(spark) as task_counts:
        merged_df = matching.merge_repeated_reports(
            spark, write_inputs(tmp_path, typed_accidents=originals + duplicates)
        )
    actual = [row.asDict() for row in sorted(merged_df.collect())]
    assert actual == [
        row | {"reports": 2 if row["id"] < len(duplicates) else 1} for row in originals
    ]
    assert max(task_counts) >= 20


@pytest.mark.usefixtures("large_tables")
def test_unique_reports_use_broadcast_anti_join_with_many_groups(
    spark, tmp_path, monkeypatch
):
    originals = [
        report(id=n, crash_date=datetime(2023, 1, 1) + timedelta(days=n))
        for n in range(40)
    ]
    duplicates = [row | {"id": row["id"] + 100} for row in originals[:15]]
    monkeypatch.setattr(matching, "store", lambda df, path: df)
    merged_df = matching.merge_repeated_reports(
        spark, write_inputs(tmp_path, typed_accidents=originals + duplicates)
    )
    assert re.findall(r"(\w+Join) .*LeftAnti", get_physical_plan(merged_df)) == [
        "BroadcastHashJoin"
    ]
    assert collect_sorted_rows(merged_df.select("id", "reports")) == [
        (n, 2 if n < len(duplicates) else 1) for n in range(40)
    ]


def test_strings_compare_exactly_after_shuffle(spark):
    # Synthetic strings that could collide under naive serialization.
    texts = [
        None,
        "",
        " ",
        "null",
        '"',
        '","',
        "\\",
        "\\n",
        "\n",
        "\0",
        "[]",
        "1",
        "1.0",
        "🚗",
    ]
    distinct_rows = [(n, 0, text, "same", text) for n, text in enumerate(texts)]
    near_duplicates = [
        (n + 100, 0, text, "same", f"other {n}") for n, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark,
        distinct_rows + near_duplicates,
        "id BIGINT, time BIGINT, x STRING, y STRING, z STRING",
    )
    links_df = link_near_duplicate_rows(df, "id", "time", 10, ["x", "y", "z"]).filter(
        "a != b"
    )
    assert collect_sorted_rows(links_df) == [(n + 100, n) for n in range(len(texts))]


def test_merge_keeps_earliest_timestamp_and_most_frequent_values(spark, tmp_path):
    late = {"crash_date": datetime(2023, 7, 29, 13, 4)}
    early = {"crash_date": datetime(2023, 7, 29, 12, 58), "crash_hour": 12}
    undated = report(id=1, crash_date=None)
    group = [
        report(id=5, alignment=None, **late),
        report(id=7, **late),
        report(id=9, num_units=1, **early),
    ]
    merged_df = matching.merge_repeated_reports(
        spark, write_inputs(tmp_path, typed_accidents=[undated, *group])
    )
    actual = [row.asDict() for row in sorted(merged_df.collect())]
    assert actual == [undated | {"reports": 1}, report(id=5, reports=3, **early)]


def test_standardize_labels_preserves_all_reports(spark, tmp_path):
    causes = ["SPEEDING", "SPEEDING", " speding", "ICE", None]
    raw_reports = [
        report(prim_contributory_cause=cause, alignment="bend\n") for cause in causes
    ]
    standardized_df = matching.standardize_labels(
        spark, write_inputs(tmp_path, raw_accidents=raw_reports)
    )
    expected = [(cause, "BEND") for cause in (None, "ICE", *["SPEEDING"] * 3)]
    assert (
        collect_sorted_rows(
            standardized_df.select("prim_contributory_cause", "alignment")
        )
        == expected
    )


def add_typo(rng, text):
    position = rng.randint(0, len(text))
    return (
        text[:position]
        + rng.choice(["", "A", "É", "🚗"])
        + text[position + rng.randint(0, 1) :]
    )


def test_cause_spelling_groups_match_brute_force(spark, tmp_path):
    # Synthetic misspellings. Each may receive further typos, forming chains of transitive matches.
    rng = random.Random(9)
    causes = [
        "",
        "A",
        "AB",
        "BA",
        "SPEEDING",
        "AAAABAAAA",
        "1:X",
        "".join(rng.choices("AB", k=3000)),
    ]
    causes += [causes[-1][:-1] + "C", causes[-1][:-2] + "DD"]
    for _ in range(120):
        variant = add_typo(rng, rng.choice(causes))
        causes.append(add_typo(rng, variant) if rng.random() < 0.3 else variant)
    raw_causes = [*causes, " speeding\n", *["SPEEDING"] * 60]
    data_dir = write_inputs(
        tmp_path,
        raw_accidents=[report(prim_contributory_cause=c) for c in (*raw_causes, None)],
    )
    counts = Counter(cause.strip().upper() for cause in raw_causes)
    assert collect_sorted_rows(
        matching.cause_spelling_groups(spark, data_dir)
    ) == sorted(
        (
            spelling,
            counts[spelling],
            max(group, key=counts.get),
            len(group),
            sum(map(counts.get, group)),
        )
        for group in find_connected_components(list(counts), one_edit_apart)
        for spelling in group
    )

import math
import random

import pytest

from crashmart.models.unusual import score_reports, unusual_reports
from tests.builders import report, write_inputs

SURFACE_BY_WEATHER = {"CLEAR": "DRY", "RAIN": "WET", "SNOW": "ICY"}


def test_scores_distinguish_conflicting_pairs_from_rare_values(spark, tmp_path):
    conditions = random.Random(11).choices(list(SURFACE_BY_WEATHER), k=1500)
    inliers = [
        report(
            id=n,
            weather_condition=weather,
            roadway_surface_cond=SURFACE_BY_WEATHER[weather],
        )
        for n, weather in enumerate(conditions)
    ]
    contradictory = report(id=-1, weather_condition="snow ", roadway_surface_cond="DRY")
    outlier = report(id=-2, num_units=40)
    blank = {"id": -3}
    data_dir = write_inputs(
        tmp_path, typed_accidents=[*inliers, contradictory, outlier, blank]
    )
    scores = {row.id: row for row in unusual_reports(spark, data_dir).collect()}

    assert len(scores) == 1503
    assert all(math.isfinite(row.surprise) for row in scores.values())
    assert (
        max(scores, key=lambda report_id: scores[report_id].conflict)
        == contradictory["id"]
    )
    assert (
        scores[contradictory["id"]].oddest_pair
        == "weather_condition & roadway_surface_cond"
    )
    assert max(scores, key=lambda report_id: scores[report_id].rarity) == outlier["id"]
    assert scores[blank["id"]].surprise == 0


def test_detects_conflicting_pair_for_low_frequency_value(spark):
    pairs = [("CLEAR", "DRY")] * 40_000 + [("RAIN", "WET")] * 40_000
    pairs += [("SAND", "DRY")] * 60 + [("HAIL", "WET")] * 60 + [("HAIL", "DRY")]
    reports = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "id LONG, sky STRING, road STRING"
    )
    anomalies = score_reports(reports, ["sky", "road"]).filter("conflict > 0").collect()
    assert [(pairs[row.id], row.conflict) for row in anomalies] == [
        (pairs[-1], pytest.approx(math.log(61 / 2), abs=0.01))
    ]


def test_rarer_labels_score_higher_in_high_cardinality_column(spark, tmp_path):
    causes = (
        ["common"] * 1500
        + ["scarce"] * 40
        + ["twice", " Twice"]
        + [f"once {n}" for n in range(900)]
    )
    reports = [
        report(id=n, prim_contributory_cause=cause) for n, cause in enumerate(causes)
    ]
    scores = unusual_reports(
        spark, write_inputs(tmp_path, typed_accidents=reports)
    ).collect()
    score_by_cause = {causes[row.id]: row.surprise for row in scores}
    score_deltas = [
        score_by_cause[cause] - score_by_cause["common"]
        for cause in ("scarce", "twice", "once 0")
    ]
    assert score_deltas == pytest.approx(
        [math.log(1500 / count) for count in (40, 2, 1)], abs=0.01
    )

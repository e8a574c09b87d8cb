from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crashmart.models import injury
from crashmart.schema import CIRCUMSTANCE_COLUMNS
from tests.builders import report, table, write_inputs

HELD_OUT_TIME = datetime(2024, 1, 1)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def numbered(reports):
    return [row | {"id": row_id} for row_id, row in enumerate(reports)]


def test_injury_model_beats_crash_type_baseline(
    spark, sample_dir, tmp_path, earlier, later
):
    scored = (
        injury.injury_classifier(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("id")
    )
    assert sorted(scored.index) == sorted(later.index)
    assert scored.probability.between(0, 1).all()

    training = earlier.dropna(subset="injuries_total")
    held_out = later.dropna(subset="injuries_total")
    injured = held_out.injuries_total > 0
    probs = scored.probability[held_out.index]
    rates = (training.injuries_total > 0).groupby(training.first_crash_type).mean()
    baseline = held_out.first_crash_type.map(rates).fillna(
        (training.injuries_total > 0).mean()
    )
    assert (
        scored.injured.dropna().sort_index().tolist() == injured.sort_index().tolist()
    )
    assert area_under_curve(probs, injured) > area_under_curve(baseline, injured)
    assert probs.mean() == pytest.approx(injured.mean(), abs=0.05)

    unseen_df = table(spark, [{}, report(injuries_total=0), report(injuries_total=5)])
    rescored = injury.with_probabilities(
        PipelineModel.load(str(tmp_path / "injury_model")), unseen_df
    )
    all_null_prob, uninjured_prob, injured_prob = (
        row.chances[1] for row in rescored.collect()
    )
    assert 0 < all_null_prob < 1
    assert uninjured_prob == injured_prob


def test_calibration_counts_only_labeled_held_out_crashes(spark, tmp_path):
    negative = report(injuries_total=0)
    positive = report(injuries_total=1, first_crash_type="HEAD ON")
    held_out = [
        negative,
        negative,
        negative | {"injuries_total": 1},
        positive,
        positive | {"injuries_total": None},
    ]
    reports = [negative, positive] * 300 + [
        row | {"crash_date": HELD_OUT_TIME} for row in held_out
    ]
    data_dir = write_inputs(
        tmp_path, typed_accidents=numbered([*reports, positive | {"crash_date": None}])
    )
    low, high = sorted(injury.injury_model_calibration(spark, data_dir).collect())
    assert (low.band_low, low.band_high, low.crashes, low.injured_share) == (
        0,
        0.1,
        3,
        1 / 3,
    )
    assert (high.band_low, high.band_high, high.crashes, high.injured_share) == (
        0.9,
        1,
        1,
        1,
    )
    assert high.brier_score == pytest.approx((1 - high.mean_probability) ** 2)


def test_severity_model_beats_class_prior_baseline(spark, sample_dir, earlier, later):
    scored = injury.severity_classifier(spark, sample_dir).toPandas()
    priors = earlier.most_severe_injury.value_counts(normalize=True)
    assert (
        len(scored.drop_duplicates(["id", "grade"]))
        == len(scored)
        == len(later) * len(priors)
    )
    assert scored.groupby("id").probability.sum().to_numpy() == pytest.approx(1)
    labeled = scored.dropna(subset="is_actual")
    actual = labeled.is_actual.astype(float)
    assert ((labeled.probability - actual) ** 2).sum() <= 0.96 * (
        (labeled.grade.map(priors) - actual) ** 2
    ).sum()


@pytest.mark.parametrize("grades", [1, 20])
def test_probabilities_sum_to_one_for_single_and_many_classes(spark, tmp_path, grades):
    reports = [report(most_severe_injury=f"grade {n}") for n in range(grades)] + [
        {"crash_date": HELD_OUT_TIME}
    ]
    scored = injury.severity_classifier(
        spark, write_inputs(tmp_path, typed_accidents=numbered(reports))
    ).collect()
    assert {(row.grade, row.is_actual) for row in scored} == {
        (f"GRADE {n}", None) for n in range(grades)
    }
    assert sum(row.probability for row in scored) == pytest.approx(1)


def test_twenty_separable_classes_are_predicted_equally_well(spark, tmp_path):
    class_examples = [
        report(most_severe_injury=f"grade {n}", first_crash_type=f"type {n}")
        for n in range(20)
    ]
    reports = numbered(
        class_examples * 200
        + [row | {"crash_date": HELD_OUT_TIME} for row in class_examples]
    )
    scored = injury.severity_classifier(
        spark, write_inputs(tmp_path, typed_accidents=reports)
    )
    probs = [row.probability for row in scored.where("is_actual").collect()]
    assert probs == pytest.approx([probs[0]] * 20, abs=0.01)
    assert probs[0] > 0.8


def test_adjusted_odds_ratios_match_newtons_method(spark, sample_dir, raw):
    labeled = raw.dropna(subset="injuries_total")
    counts = {
        (name, value): n
        for name in CIRCUMSTANCE_COLUMNS
        for value, n in labeled[name].value_counts().items()
    }
    features = [feature for feature, n in counts.items() if 200 * n >= len(labeled)]
    design = np.column_stack(
        [*(labeled[name] == value for name, value in features), np.ones(len(labeled))]
    )
    injured = (labeled.injuries_total > 0).to_numpy()
    ridge = np.diag([0.001] * len(features) + [0])
    weights = np.zeros(len(ridge))
    for _ in range(10):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - injured) / len(labeled) + ridge @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(labeled) + ridge, gradient
        )

    actual = {
        row[:2]: row[2:]
        for row in injury.adjusted_injury_odds(spark, sample_dir).collect()
    }
    odds_ratios = dict(zip(features, np.exp(weights[:-1]), strict=True))
    assert actual == {
        feature: (counts[feature], pytest.approx(odds_ratios[feature], rel=1e-5))
        for feature in features
    }


def test_adjusted_odds_are_empty_for_constant_outcome(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_accidents=[report(), report(injuries_total=None)]
    )
    assert injury.adjusted_injury_odds(spark, data_dir).isEmpty()

from datetime import datetime

import numpy as np

from crashmart.models.damage import impute_damage_learned
from tests.builders import report, write_inputs
from tests.comparison import collect_sorted_rows


def test_imputation_beats_median_baseline_and_fills_only_nulls(
    spark, sample_dir, typed, earlier, later
):
    imputed = (
        impute_damage_learned(spark, sample_dir)
        .toPandas()
        .set_index("id")
        .loc[typed.index]
    )
    assert (np.isfinite(imputed.predicted_max) & (imputed.predicted_max >= 0)).all()
    assert (
        imputed.filled_max.tolist()
        == typed.damage_max.fillna(imputed.predicted_max).tolist()
    )
    observed = later.damage_max.dropna()
    model_mae = (imputed.predicted_max[observed.index] - observed).abs().mean()
    assert model_mae < (earlier.damage_max.median() - observed).abs().mean()


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    undated = report(id=2, crash_date=None)
    held_out = report(id=3, crash_date=datetime(2024, 1, 1))
    reports = [report(id=1, damage="OVER"), undated, held_out]
    imputed = impute_damage_learned(
        spark, write_inputs(tmp_path, typed_accidents=reports)
    )
    assert collect_sorted_rows(imputed) == [
        (1, None, None, None),
        (2, 1500, None, 1500),
        (3, 1500, None, 1500),
    ]

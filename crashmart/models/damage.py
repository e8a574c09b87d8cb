"""Regression imputation of missing upper damage bounds from other report fields."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit

from crashmart.models import linear
from crashmart.operators.vocabulary import Vocabulary
from crashmart.plans.cleaning import with_damage_bounds
from crashmart.schema import CATEGORY_COLUMNS
from crashmart.sources.tables import read_input
from crashmart.sources.workspace import checkpoint, new_temp_path

FEATURES = (*CATEGORY_COLUMNS, "num_units", "injuries_total")

# Ridge penalty, expressed as a number of pseudo-observations in which a feature has no effect.
_PRIOR_ROWS = 3.0


def fit_damage_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on log-transformed ``damage_max``, or return None if there are no training rows.

    Costs are right-skewed, so back-transforming the mean log cost approximates the median, which
    minimizes absolute error.
    """
    vocabulary = Vocabulary.learn(train_df, FEATURES, linear.FEATURE_SHARE)
    if not vocabulary.total:
        return None
    patterns = linear.by_pattern(train_df, vocabulary).agg(
        expr("avg(log1p(greatest(damage_max, 0))) AS label"), expr("count(*) AS weight")
    )
    penalty = _PRIOR_ROWS / vocabulary.total
    estimator = LinearRegression(
        weightCol="weight", regParam=penalty, standardization=False
    )
    return linear.fit(estimator, checkpoint(patterns), vocabulary)


def impute_damage_learned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_ends: date = linear.TRAINING_ENDS,
) -> DataFrame:
    """Train and save a model, then return each typed report's stated, predicted and coalesced upper bounds."""
    output = output or new_temp_path(spark, "damage")
    reports = with_damage_bounds(read_input(spark, data_dir, "typed_accidents"))
    model = fit_damage_model(
        reports.filter(linear.dated_before(training_ends) & isnotnull("damage_max"))
    )
    if model is None:
        scored = reports.withColumn("predicted_max", lit(None).cast("double"))
    else:
        scored = linear.score(
            linear.save_and_load(model, f"{output}/damage_model"), reports, FEATURES
        )
        scored = scored.withColumn(
            "predicted_max", expr("greatest(expm1(prediction), 0)")
        )
    imputed_max = coalesce("damage_max", "predicted_max")
    return scored.select(
        "id", "damage_max", "predicted_max", imputed_max.alias("filled_max")
    )

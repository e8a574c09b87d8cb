"""Logistic regression models of injury probability and severity."""

import math
from datetime import date
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
)

from crashmart.functions.text import normalize_upper
from crashmart.models import linear
from crashmart.operators.columns import create_small_dataframe, union_all
from crashmart.operators.vocabulary import Vocabulary
from crashmart.plans.measures import injury_count_aggs, is_injury_crash
from crashmart.schema import CALENDAR_COLUMNS, CIRCUMSTANCE_COLUMNS
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import checkpoint, new_temp_path

# Crash attributes, excluding outcome columns.
FEATURES = (*CIRCUMSTANCE_COLUMNS, "num_units", *CALENDAR_COLUMNS)

# Inverse variance of the Gaussian prior on each coefficient. Its influence decreases as the training set grows.
_PRIOR_PRECISION = 5.0


def fit_classifier(train_df: DataFrame, classes: int) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` (0 to ``classes - 1``) from :data:`FEATURES`.

    Each class gets a featureless pseudo-observation of weight 0.5, so the model is defined even if a class is absent.
    """
    vocabulary = Vocabulary.learn(train_df, FEATURES, linear.FEATURE_SHARE)
    prior_rows = ((label, 0.5) for label in range(max(classes, 2)))
    prior_df = create_small_dataframe(
        train_df.sparkSession, prior_rows, "label INT, weight DOUBLE"
    )
    weighted_df = union_all([train_df.withColumn("weight", lit(1.0)), prior_df])
    penalty = _PRIOR_PRECISION / (vocabulary.total + 1)
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
    )
    return _fit_weighted(estimator, weighted_df, vocabulary)


def with_probabilities(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Add ``chances``, the array of class probabilities."""
    scored = linear.score(model, reports, FEATURES)
    return scored.select(
        *reports.columns, vector_to_array("probability").alias("chances")
    )


def injury_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_ends: date = linear.TRAINING_ENDS,
) -> DataFrame:
    """Train and save an injury classifier on crashes before ``training_ends``, then score the later crashes."""
    output = output or new_temp_path(spark, "injury")
    reports = read_input(spark, data_dir, "typed_accidents").withColumn(
        "injured", is_injury_crash()
    )
    is_training = linear.dated_before(training_ends)
    train_df = reports.filter(is_training & isnotnull("injured")).withColumn(
        "label", expr("int(injured)")
    )
    model = linear.save_and_load(
        fit_classifier(train_df, classes=2), f"{output}/injury_model"
    )
    scored = with_probabilities(model, reports.filter(~is_training))
    return scored.selectExpr("id", "injured", "chances[1] AS probability")


def injury_model_calibration(
    spark: SparkSession, data_dir: str, output: str | None = None, num_bins: int = 10
) -> DataFrame:
    """Evaluate the injury model's calibration on holdout crashes, using equal-width probability bins.

    The model is well calibrated where a bin's ``injured_share`` is close to its ``mean_probability``.
    """
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1))
    return (
        injury_classifier(spark, data_dir, output)
        .filter("injured IS NOT NULL")
        .groupBy(
            (bin_index / num_bins).alias("band_low"),
            ((bin_index + 1) / num_bins).alias("band_high"),
        )
        .agg(
            expr("count(*) AS crashes"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(int(injured)) AS injured_share"),
            expr("avg(pow(probability - int(injured), 2)) AS brier_score"),
        )
    )


def severity_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_ends: date = linear.TRAINING_ENDS,
) -> DataFrame:
    """Train on crashes before ``training_ends`` and predict each injury grade's probability for later crashes.

    Each grade is a separate class. Saves the model and the ``grades`` label index, and uses both for scoring.
    """
    output = output or new_temp_path(spark, "severity")
    typed_df = read_input(spark, data_dir, "typed_accidents")
    reports = typed_df.withColumn("grade", normalize_upper("most_severe_injury"))
    is_training = linear.dated_before(training_ends)
    labeled_df = reports.filter(is_training & isnotnull("most_severe_injury"))
    grade_names = sorted(
        row.grade for row in labeled_df.select("grade").distinct().collect()
    )
    classes = store(
        create_small_dataframe(
            spark, enumerate(grade_names), "label INT, grade STRING"
        ),
        f"{output}/grades",
    )
    grades = lit([row.grade for row in sorted(classes.collect())]).cast("array<string>")
    train_df = labeled_df.withColumn(
        "label", (array_position(grades, col("grade")) - 1).cast("int")
    )
    model = linear.save_and_load(
        fit_classifier(train_df, classes=len(grade_names)), f"{output}/severity_model"
    )
    # The model requires two classes, so with a single grade the second is only a placeholder.
    probability = lit(1.0) if len(grade_names) == 1 else expr("chances[label]")
    return (
        with_probabilities(model, reports.filter(~is_training))
        .select(
            "id",
            "chances",
            col("grade").alias("actual"),
            posexplode(grades).alias("label", "grade"),
        )
        .select(
            "id",
            "grade",
            expr("grade = actual AS is_actual"),
            probability.alias("probability"),
        )
    )


def adjusted_injury_odds(
    spark: SparkSession,
    data_dir: str,
    min_share: Fraction = Fraction(1, 200),
    penalty: float = 0.0005,
) -> DataFrame:
    """Estimate the injury odds ratio for each common circumstance, controlling for all the others.

    Every label with at least ``min_share`` of the crashes is a feature. The model minimizes the mean log loss
    plus ``penalty`` times the sum of squared coefficients. Returns no rows if the outcome is constant.
    """
    schema = "column_name STRING, label STRING, crashes BIGINT, odds_ratio DOUBLE"
    labeled_df = read_input(spark, data_dir, "raw_accidents").filter(
        "injuries_total IS NOT NULL"
    )
    totals = labeled_df.agg(*injury_count_aggs()).first()
    if totals.injury_crashes in (0, totals.crashes):
        return create_small_dataframe(spark, [], schema)

    vocabulary = Vocabulary.learn(labeled_df, CIRCUMSTANCE_COLUMNS, min_share)
    train_df = labeled_df.withColumns(
        {"label": is_injury_crash().cast("int"), "weight": lit(1.0)}
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-14,
        maxIter=1000,
    )
    coefficients = (
        _fit_weighted(estimator, train_df, vocabulary).stages[-1].coefficients.toArray()
    )
    odds_ratios = [
        (column, label, vocabulary.labels[column][label], math.exp(coefficients[index]))
        for index, (column, label) in enumerate(vocabulary.features)
    ]
    return create_small_dataframe(spark, odds_ratios, schema)


def _fit_weighted(
    estimator: LogisticRegression, train_df: DataFrame, vocabulary: Vocabulary
) -> PipelineModel:
    patterns = linear.by_pattern(train_df, vocabulary, "label").agg(
        F.sum("weight").alias("weight")
    )
    return linear.fit(estimator, checkpoint(patterns), vocabulary)

"""Forecast an establishment's next inspection using only its prior inspections."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.dates import start_of_day
from kitchenscope.functions.text import is_closure
from kitchenscope.models.fitted import drop_training_summary
from kitchenscope.operators.ordered import (
    last_preceding,
    add_inspection_measures,
    sum_preceding,
)
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize


def _features() -> list[Column]:
    """Return point-in-time feature expressions over the columns from `build_history_features`."""
    n_inspections = F.col("visits")
    n_scored = F.col("scored")
    mean_score = F.try_divide("score_sum", n_scored)
    # A mean over few inspections is noisy; interaction terms let a linear model down-weight it.
    shrinkage_weight = n_scored / (n_scored + 2)
    features = [
        shrinkage_weight,
        mean_score,
        mean_score * shrinkage_weight,
        F.col("critical_sum") / (n_inspections + 2),
        F.col("violation_sum") / (n_inspections + 2),
        F.col("closures") / (n_inspections + 2),
        F.col("last_score"),
        F.col("last_score").isNull(),
        F.col("last.critical_violations"),
        F.col("last.violation_count"),
        F.col("last.is_closure"),
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def build_history_features(inspections_df: DataFrame) -> DataFrame:
    """Build `features` from prior inspections, dropping each establishment's first inspection.

    The hygiene index is excluded because it is scaled over all rows and would leak future data.
    """
    materialized_df = materialize(
        inspections_df.withColumn("is_closure", is_closure(F.col("action")))
    )
    score = F.col("score")
    history_df = add_inspection_measures(
        materialized_df,
        visits=sum_preceding(F.lit(1)),
        scored=sum_preceding(score.isNotNull().cast("int")),
        score_sum=sum_preceding(score),
        critical_sum=sum_preceding(F.col("critical_violations")),
        violation_sum=sum_preceding(F.col("violation_count")),
        closures=sum_preceding(F.col("is_closure").cast("int")),
        last_score=last_preceding(score),
        last=last_preceding(
            F.struct("critical_violations", "violation_count", "is_closure")
        ),
    )
    features_df = history_df.filter(F.col("visits") > 0).select(
        *INSPECTION_KEY, "score", "is_closure", F.array(*_features()).alias("features")
    )
    return materialize(features_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def split_by_date(features_df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (before `cutoff`) and a test set (on or after it)."""
    is_before_cutoff = F.col("inspection_date") < start_of_day(cutoff)
    return features_df.filter(is_before_cutoff), features_df.filter(~is_before_cutoff)


def _prepare_training_data(features_df: DataFrame, label: Column) -> DataFrame:
    """Return labelled features or, if there are none, two dummy rows so the model predicts 0.5."""
    labelled_df = features_df.select(
        "features", label.cast("double").alias("label")
    ).dropna()
    if not labelled_df.isEmpty():
        return labelled_df
    dummy_rows = [([0.0] * len(_features()), value) for value in (0.0, 1.0)]
    fallback_df = create_small_dataframe(
        features_df.sparkSession, dummy_rows, "features array<double>, label double"
    )
    return fallback_df.withColumn("features", array_to_vector(F.col("features")))


def train_closure_model(features_df: DataFrame) -> LogisticRegressionModel:
    """Train a logistic regression that predicts closure from inspection history."""
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5)
    return drop_training_summary(
        estimator.fit(_prepare_training_data(features_df, F.col("is_closure")))
    )


def predict_closure_risk(
    features_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return each inspection's predicted closure probability (`risk`) and actual outcome."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(features_df).select(*INSPECTION_KEY, "is_closure", risk)


def train_score_model(features_df: DataFrame) -> LinearRegressionModel:
    """Train a ridge regression of the score on inspection history, in a single pass."""
    estimator = LinearRegression(regParam=0.01, solver="normal")
    return drop_training_summary(
        estimator.fit(_prepare_training_data(features_df, F.col("score")))
    )


def predict_scores(features_df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return each inspection's `predicted_score` and actual score."""
    predicted = F.col("prediction").alias("predicted_score")
    return model.transform(features_df).select(*INSPECTION_KEY, "score", predicted)

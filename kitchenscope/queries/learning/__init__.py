"""Machine learning models, trained on data before a cutoff date and applied to the remaining rows."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.plans.learning import (
    forecast_closures,
    forecast_scores,
    learn_critical_text,
    segment_establishments,
)
from kitchenscope.queries.inputs import load_cleaned_rows
from kitchenscope.sources.scratch import create_scratch_dir

TRAINING_CUTOFF = "2024-01-01"


def _models_folder(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/models"


def critical_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a description is critical for rows outside the training set."""
    predictions_df = learn_critical_text(
        load_cleaned_rows(spark, data_dir), _models_folder(spark), TRAINING_CUTOFF
    )
    return predictions_df.select(
        "row_seq", "label", "is_critical_description", "probability", "predicted"
    )


def closure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection's closure risk from the establishment's prior inspections."""
    return forecast_closures(
        load_cleaned_rows(spark, data_dir), _models_folder(spark), TRAINING_CUTOFF
    )


def next_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection's score from the establishment's prior inspections."""
    return forecast_scores(
        load_cleaned_rows(spark, data_dir), _models_folder(spark), TRAINING_CUTOFF
    )


def establishment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster establishments into five hygiene risk profiles that complement the letter grade."""
    return segment_establishments(
        load_cleaned_rows(spark, data_dir), _models_folder(spark)
    )

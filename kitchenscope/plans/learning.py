"""Training jobs: each fits a model on cleaned rows, saves it and returns its predictions."""

from pyspark.sql import DataFrame

from kitchenscope.models import forecasts, segments, text_classifier
from kitchenscope.operators.history import build_inspections
from kitchenscope.operators.scoring import add_hygiene_index


def _prepare_inspections(cleaned: DataFrame) -> DataFrame:
    return build_inspections(cleaned).drop("grade", "zipcode")


def learn_critical_text(cleaned: DataFrame, folder: str, cutoff: str) -> DataFrame:
    """Train on descriptions labelled before `cutoff` and classify the rest."""
    train_df, inference_df = text_classifier.split_descriptions(cleaned, cutoff)
    model = text_classifier.train_classifier(train_df)
    model.write().overwrite().save(f"{folder}/critical_text")
    return text_classifier.classify(inference_df, model)


def forecast_closures(cleaned: DataFrame, folder: str, cutoff: str) -> DataFrame:
    """Train on inspections before `cutoff` and predict closure risk for later ones."""
    train_df, inference_df = forecasts.split_by_date(
        forecasts.build_history_features(_prepare_inspections(cleaned)), cutoff
    )
    model = forecasts.train_closure_model(train_df)
    model.write().overwrite().save(f"{folder}/closure_risk")
    return forecasts.predict_closure_risk(inference_df, model)


def forecast_scores(cleaned: DataFrame, folder: str, cutoff: str) -> DataFrame:
    """Train on inspections before `cutoff` and predict scores for later ones."""
    train_df, inference_df = forecasts.split_by_date(
        forecasts.build_history_features(_prepare_inspections(cleaned)), cutoff
    )
    model = forecasts.train_score_model(train_df)
    model.write().overwrite().save(f"{folder}/next_score")
    return forecasts.predict_scores(inference_df, model)


def segment_establishments(cleaned: DataFrame, folder: str) -> DataFrame:
    """Cluster establishments by hygiene profile and assign each to a segment."""
    profiles_df = segments.build_establishment_profiles(
        add_hygiene_index(_prepare_inspections(cleaned))
    )
    model = segments.fit_segments(profiles_df)
    model.save(cleaned.sparkSession, f"{folder}/segments.json")
    return model.assign(profiles_df)

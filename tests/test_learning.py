"""Tests for the ML models, with predictions evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kitchenscope.models.forecasts import build_history_features
from kitchenscope.models.segments import FEATURES, Segmentation
from kitchenscope.models.text_classifier import classify
from kitchenscope.operators.cleaning import clean
from kitchenscope.plans import learning as jobs
from kitchenscope.queries import learning
from kitchenscope.queries.inputs import load_cleaned_rows, inspections
from kitchenscope.queries.learning import TRAINING_CUTOFF
from kitchenscope.sources.scratch import materialize_measuring
from tests.helpers import (
    assert_same_rows,
    at,
    create_raw_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def to_pandas(df):
    return pd.DataFrame(collect_dicts(df))


@pytest.fixture(scope="module")
def repeat_visits(medium_data):
    history = pd.DataFrame(run_sql("establishment_history", medium_data)).sort_values(
        "inspection_date"
    )
    history["score_before"] = history.groupby("camis")["score"].shift()
    return history[history["inspection_number"] > 1]


def test_classifier_outperforms_keyword_baseline(spark, medium_data):
    predictions = to_pandas(learning.critical_text_classifier(spark, medium_data))
    violations = pd.DataFrame(run_sql("clean_inspections", medium_data)).dropna(
        subset="violation_description"
    )
    train_mask = violations["critical_flag"].isin(["Critical", "Not Critical"]) & (
        violations["inspection_date"] < TRAINING_CUTOFF
    )
    assert sorted(predictions["row_seq"]) == sorted(violations["row_seq"][~train_mask])
    assert predictions["probability"].between(0, 1).all()
    labelled = predictions.dropna(subset="label")
    accuracy = (labelled["predicted"] == labelled["label"]).mean()
    assert (
        accuracy
        > 0.95
        > (labelled["is_critical_description"] == labelled["label"]).mean()
    )


def test_saved_classifier_uses_full_text_and_ignores_labels_after_cutoff(
    spark, tmp_path
):
    # The violation descriptions are synthetic.
    def make_records(day, critical_text, non_critical_text):
        labels = {critical_text: "Critical", non_critical_text: "Not Critical"}
        return [
            {
                "inspection_date": day,
                "violation_description": text,
                "critical_flag": label,
            }
            for text, label in labels.items()
        ]

    records = (
        make_records("2023-05-01", "mice", "paint") * 20
        + make_records("2024-05-01", "PAINT", "MICE") * 99
    )
    predictions = jobs.learn_critical_text(
        clean(create_raw_df(spark, records)), str(tmp_path), TRAINING_CUTOFF
    )
    assert set(
        collect_sorted_tuples(predictions, "violation_description", "predicted")
    ) == {
        ("MICE", True),
        ("PAINT", False),
    }
    long_text_df = create_raw_df(
        spark, [{"violation_description": "and " * 20_000 + "Mice"}]
    )
    model = PipelineModel.load(f"{tmp_path}/critical_text")
    assert (
        classify(long_text_df, model).first().probability
        == predictions.agg(F.max("probability")).first()[0]
    )


def test_closure_risk_meets_auc_and_calibration_thresholds(
    spark, medium_data, repeat_visits
):
    # Models must also work in a session that has observed a metric.
    materialize_measuring(spark.range(1), rows=F.count("*"))
    predictions = to_pandas(learning.closure_risk_model(spark, medium_data))
    assert (
        len(predictions) == (repeat_visits["inspection_date"] >= TRAINING_CUTOFF).sum()
    )
    positive_scores, negative_scores = (
        predictions["risk"][predictions["is_closure"] == flag].to_numpy()
        for flag in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.65
    assert 0.5 < predictions["risk"].mean() / predictions["is_closure"].mean() < 2


@pytest.mark.parametrize("factor", [1, 20, -1])
def test_forecast_outperforms_mean_and_previous_score_baselines(
    spark, medium_data, repeat_visits, tmp_path, factor
):
    cleaned_df = load_cleaned_rows(spark, medium_data).withColumn(
        "score", F.col("score") * factor
    )
    predictions = to_pandas(
        jobs.forecast_scores(cleaned_df, str(tmp_path), TRAINING_CUTOFF)
    )
    repeat_visits = repeat_visits.assign(
        **repeat_visits[["score", "score_before"]] * factor
    )
    assert np.isfinite(predictions["predicted_score"]).all()
    holdout = predictions.merge(
        repeat_visits, on=["camis", "inspection_date", "score"]
    ).dropna(subset="score")
    train_mean = repeat_visits["score"][
        repeat_visits["inspection_date"] < TRAINING_CUTOFF
    ].mean()
    forecasts = (
        holdout["predicted_score"],
        train_mean,
        holdout["score_before"].fillna(train_mean),
    )
    model_mse, *baseline_mses = (
        ((holdout["score"] - y_pred) ** 2).mean() for y_pred in forecasts
    )
    assert len(holdout) > 1000 and model_mse < min(baseline_mses)


def test_history_features_do_not_leak_current_inspection(
    spark, small_data, either_size
):
    original_df = inspections(spark, small_data, "score", "action")
    camis, day = (
        original_df.where("camis = '50000000'")
        .orderBy("inspection_date")
        .take(20)[-1][:2]
    )
    is_target = (F.col("camis") == camis) & (
        F.col("inspection_date").cast("string") == str(day)
    )
    overrides = {
        "score": 150.0,
        "action": "closed",
        "critical_violations": 40,
        "violation_count": 50,
    }
    modified_df = original_df.withColumns(
        {n: F.when(is_target, v).otherwise(F.col(n)) for n, v in overrides.items()}
    )
    before, after = (
        {row[:2]: row.features for row in build_history_features(df).collect()}
        for df in (
            original_df,
            modified_df,
        )
    )
    assert {key for key in before if before[key] != after[key]} == {
        key for key in before if key[0] == camis and key[1] > day
    }


def test_segments_have_low_inertia_and_are_ordered_by_hygiene_index(
    spark, medium_data, tmp_path
):
    segments_df = jobs.segment_establishments(
        load_cleaned_rows(spark, medium_data), str(tmp_path)
    )
    actual = to_pandas(segments_df)
    history = pd.DataFrame(run_sql("scored_history", medium_data))
    is_closure = history["action"].str.contains("closed", case=False, na=False)
    has_critical = history["critical_violations"] > 0
    columns = (
        history["hygiene_index"],
        history["violation_count"],
        has_critical,
        is_closure,
    )
    expected = (
        pd.concat(columns, axis=1, keys=FEATURES).groupby(history["camis"]).mean()
    )
    assert_same_rows(
        segments_df.drop("segment"), expected.reset_index().to_dict("records")
    )

    features = actual[list(FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(actual["segment"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids[FEATURES[0]].is_monotonic_increasing
    )
    sq_distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[actual.index, actual["segment"] - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() > 0.97
    assert assigned_sq_distances.sum() < 0.5 * (standardized**2).to_numpy().sum()
    loaded_model = Segmentation.load(spark, f"{tmp_path}/segments.json")
    assert_same_rows(loaded_model.assign(segments_df.drop("segment")), segments_df)


def test_models_handle_empty_training_data(spark, tmp_path):
    record = {"camis": "1", "violation_description": "Drain", "score": "1e300"}
    cleaned_df = clean(
        create_raw_df(
            spark, [{**record, "inspection_date": f"2024-0{n}-01"} for n in (1, 2)]
        )
    )
    model_dir = str(tmp_path)
    second_key = ("1", at("2024-02-01"))
    assert collect_sorted_tuples(
        jobs.forecast_closures(cleaned_df, model_dir, TRAINING_CUTOFF)
    ) == [(*second_key, False, 0.5)]
    assert collect_sorted_tuples(
        jobs.forecast_scores(cleaned_df, model_dir, TRAINING_CUTOFF)
    ) == [(*second_key, 1e300, 0.5)]
    assert (
        collect_sorted_tuples(
            jobs.learn_critical_text(cleaned_df, model_dir, TRAINING_CUTOFF),
            "probability",
        )
        == [(0.5,)] * 2
    )
    assert collect_sorted_tuples(
        jobs.segment_establishments(cleaned_df, model_dir), "segment"
    ) == [(1,)]
    assert jobs.segment_establishments(
        cleaned_df.where("score IS NULL"), model_dir
    ).isEmpty()

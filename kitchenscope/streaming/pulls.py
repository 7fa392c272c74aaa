"""Alerts and scores from a stream of cleaned pulls with duplicate and revised inspections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitchenscope.functions.text import is_closure
from kitchenscope.operators.history import aggregate_inspections
from kitchenscope.operators.refresh import aggregate_pulls
from kitchenscope.operators.scoring import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    IndexScale,
    Weights,
    fit_scale,
)
from kitchenscope.operators.skew import deduplicate_by_key
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.keyed_table import KeyedTable
from kitchenscope.sources.scratch import materialize, scratch_scope
from kitchenscope.streaming.runtime import StreamJob


def emit_closure_alerts(pulls_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append one row to `alerts` per inspection with a closure, in the first batch reporting it."""
    key_columns = list(INSPECTION_KEY)
    closures_df = pulls_df.filter(is_closure(F.col("action"))).dropna(
        subset=key_columns
    )
    alerts_df = closures_df.select(
        *key_columns, F.col("row_seq").alias("trigger_row_seq"), "zipcode"
    )
    return job.append_to(deduplicate_by_key(alerts_df, key_columns), "alerts")


def load_or_fit_scale(
    baseline: DataFrame, path: str, weights: Weights = DEFAULT_WEIGHTS
) -> IndexScale:
    """Load the scale from `path`, or fit it to the cleaned `baseline` and save it if missing."""
    spark = baseline.sparkSession
    scale = IndexScale.load(spark, path)
    if scale is None:
        with scratch_scope(spark):
            components = aggregate_inspections(baseline, ["score"]).select(*COMPONENTS)
            scale = fit_scale(materialize(components), weights)
        scale.save(spark, path)
    return scale


def get_scores_table(spark: SparkSession, job: StreamJob) -> KeyedTable:
    """Return the table that `score_pulls` maintains."""
    return KeyedTable(
        spark, f"{job.folder}/scores", INSPECTION_KEY, version="pulled_at"
    )


def score_pulls(
    pulls_df: DataFrame,
    job: StreamJob,
    baseline: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
) -> StreamingQuery:
    """Score each inspection's latest version on a fixed scale, so published scores stay stable."""
    scale = load_or_fit_scale(baseline, f"{job.folder}/scale.json", weights)
    scores_table = get_scores_table(pulls_df.sparkSession, job)
    scored_df = aggregate_pulls(pulls_df, ["score"]).withColumn(
        "hygiene_index", scale.index()
    )
    return job.for_each_batch(
        scored_df, lambda batch_df, _: scores_table.upsert(batch_df)
    )

"""Feature engineering jobs that build the scored history and its index scale from cleaned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kitchenscope.operators.history import add_sequence, build_inspections
from kitchenscope.operators.refresh import backfill
from kitchenscope.operators.scoring import (
    COMPONENTS,
    DEFAULT_WEIGHTS,
    Weights,
    fit_scale,
    compute_scaling_statistics,
)
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.scratch import (
    materialize,
    materialize_measuring,
    scratch_scope,
)


def score_history(
    inspections_df: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    entity: str = "camis",
    date: str = "inspection_date",
    store: bool = False,
) -> DataFrame:
    """Add sequence columns and the hygiene index, evaluating the inspection rollup only once.

    `store` materializes the history so it is cheap to reuse. The index range is then collected
    during that write instead of in a separate pass.
    """
    materialized_df = materialize(inspections_df)
    scale = fit_scale(materialized_df, weights, as_draft=store)
    history_df = add_sequence(materialized_df, entity, date)
    if store:
        history_df, metrics = materialize_measuring(
            history_df, raw_range=scale.raw_range()
        )
        scale = scale.with_raw_range(metrics["raw_range"])
    return scale.apply(history_df)


def write_history(
    cleaned_df: DataFrame,
    path: str,
    weights: Weights = DEFAULT_WEIGHTS,
    entity: str = "camis",
    date: str = "inspection_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Write the scored history, ordered by establishment and date."""
    with scratch_scope(cleaned_df.sparkSession):
        inspections_df = build_inspections(cleaned_df, entity, date, carry)
        # Materialize first: orderBy samples its input, which would evaluate the window twice.
        history_df = score_history(inspections_df, weights, entity, date, store=True)
        return write_parquet(history_df.orderBy(entity, date), path)


def write_backfilled_history(
    feed_df: DataFrame,
    archive_df: DataFrame,
    path: str,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write one scored history from two cleaned tables, deduplicating overlapping inspections."""
    with scratch_scope(feed_df.sparkSession):
        history_df = score_history(
            backfill(build_inspections(feed_df), build_inspections(archive_df)), weights
        )
        return write_parquet(
            history_df.select(*history_df.drop("source").columns, "source"), path
        )


def publish_scale(
    cleaned_df: DataFrame, output_dir: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Write `scale.json` for scoring future inspections, along with its scaling `statistics`."""
    with scratch_scope(cleaned_df.sparkSession):
        components_df = materialize(build_inspections(cleaned_df).select(*COMPONENTS))
        scale = fit_scale(components_df, weights)
        scale.save(cleaned_df.sparkSession, f"{output_dir}/scale.json")
        return write_parquet(
            compute_scaling_statistics(scale.apply(components_df)),
            f"{output_dir}/statistics",
        )

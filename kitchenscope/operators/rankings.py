"""Rankings of ZIPs and establishments by hygiene index."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.text import is_closure
from kitchenscope.operators.ordered import (
    numeric_block_keys,
    add_window_measures,
    top_n_per_group,
    sum_preceding,
)
from kitchenscope.operators.scoring import DEFAULT_WEIGHTS, Weights, fit_scales
from kitchenscope.operators.skew import salted_join
from kitchenscope.operators.summaries import critical_share
from kitchenscope.sources.scratch import materialize

# Round indexes to this precision for ranking, so floating-point summation order cannot break ties.
RANK_DECIMALS = 6

WEIGHT_SCENARIOS = {
    "default": DEFAULT_WEIGHTS,
    "equal": Weights(1, 1, 1),
    "score_only": Weights(1, 0, 0),
    "critical_only": Weights(0, 1, 0),
}


def worst_zips_by_year(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ZIPs with the highest mean index in each calendar year."""
    zips = (
        scored.dropna(subset=["zipcode", "hygiene_index"])
        .groupBy(F.year("inspection_date").alias("year"), "zipcode")
        .agg(
            F.count("*").alias("inspections"),
            F.avg("hygiene_index").alias("mean_hygiene_index"),
            critical_share(),
        )
    )
    order_by = [F.round("mean_hygiene_index", RANK_DECIMALS).desc(), F.col("zipcode")]
    return top_n_per_group(zips, ["year"], order_by, top_n).select(
        "year", "position", *zips.columns[1:]
    )


def build_watch_list(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each ZIP's worst establishments by latest inspection, with all-time statistics."""
    inspection = F.struct("zipcode", "inspection_date", "grade", "hygiene_index")
    history_cols = ["inspections", "closures", "mean_hygiene_index"]
    establishments = (
        scored.groupBy("camis")
        .agg(
            F.max_by(inspection, "inspection_date").alias("latest"),
            F.count("*").alias("inspections"),
            F.count_if(is_closure(F.col("action"))).alias("closures"),
            F.avg("hygiene_index").alias("mean_hygiene_index"),
        )
        .select("camis", "latest.*", *history_cols)
        .dropna(subset=["zipcode", "hygiene_index"])
    )
    order_by = [F.round("hygiene_index", RANK_DECIMALS).desc(), F.col("camis")]
    return top_n_per_group(establishments, ["zipcode"], order_by, top_n).select(
        "zipcode",
        "position",
        "camis",
        "inspection_date",
        "grade",
        "hygiene_index",
        *history_cols
    )


def rank_zips_by_scenario(
    inspections: DataFrame, scenarios: Mapping[str, Weights] = WEIGHT_SCENARIOS
) -> DataFrame:
    """Compute each ZIP's mean index and rank under each weighting scenario. Ties share a rank.

    All scenarios are fitted and averaged in the same passes over the inspections.
    """
    materialized = materialize(inspections)
    scales = dict(
        zip(scenarios, fit_scales(materialized, list(scenarios.values())), strict=True)
    )
    mean_exprs = [
        F.struct(
            F.lit(name).alias("scenario"),
            F.avg(scale.index()).alias("mean_hygiene_index"),
        )
        for name, scale in scales.items()
    ]
    zips = materialize(
        materialized.dropna(subset=["zipcode"])
        .groupBy("zipcode")
        .agg(F.count("*").alias("inspections"), F.array(*mean_exprs).alias("means"))
        .select("zipcode", "inspections", F.inline("means"))
        .withColumn("level", -F.round("mean_hygiene_index", RANK_DECIMALS))
    )
    level_counts = zips.dropna(subset=["level"]).groupBy("scenario", "level").count()
    block_keys = numeric_block_keys(F.col("level"))
    worse_count = sum_preceding(F.col("count"))
    ranks = add_window_measures(
        level_counts, ["scenario"], ["level"], block_keys, worse=worse_count
    )
    zip_rank = (F.col("worse") + 1).alias("zip_rank")
    return salted_join(zips, ranks, ["scenario", "level"], "left").select(
        "scenario", "zipcode", "inspections", "mean_hygiene_index", zip_rank
    )

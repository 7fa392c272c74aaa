"""Exact, linearly interpolated quantiles that never hold a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.operators.ordered import (
    numeric_block_keys,
    add_window_measures,
    sum_preceding,
    sum_over_key,
)
from kitchenscope.operators.skew import get_hot_key_threshold
from kitchenscope.sources.scratch import materialize_measuring


def exact_quantiles(
    df: DataFrame,
    key: str | Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per `key` with a non-null `value_col`, and one column per named quantile.

    Values are pre-aggregated into counts before the shuffle, and cumulative counts give the ranks
    of each distinct value. The key must not be null; wrap nullable columns in a struct.
    `weight_col` names a column of frequency weights.

    Pass additional aggregates in `beside` only if each key is known to have few rows. Rows are
    then ranked in one pass without pre-aggregation, and every key is returned, even a null key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value = F.col(value_col).cast("double")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    block_keys = []
    if beside:
        counts = df.withColumns(
            {"value": value, "copies": F.when(value.isNotNull(), weight)}
        )
    else:
        counts = (
            df.filter(F.col(value_col).isNotNull())
            .groupBy(*keys, value.alias("value"))
            .agg(F.sum(weight).alias("copies"))
        )
        counts, metrics = materialize_measuring(
            counts, values=F.approx_count_distinct("value")
        )
        if metrics["values"] > get_hot_key_threshold(df.sparkSession):
            block_keys = numeric_block_keys(F.col("value"))
    frequency = F.col("copies")
    ranked = add_window_measures(
        counts,
        keys,
        ["value"],
        block_keys,
        smaller=sum_preceding(frequency),
        size=sum_over_key(frequency),
    )
    return ranked.groupBy(*keys).agg(
        *beside,
        *[_interpolate(quantile).alias(name) for name, quantile in quantiles.items()],
    )


def _interpolate(quantile: float) -> Column:
    rank = (F.col("size") - 1) * quantile
    lower, upper = (
        F.max(F.when(F.col("smaller") <= integer_rank, F.col("value")))
        for integer_rank in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def median_bounds(value_col: str) -> Column:
    """Return an aggregate expression for two column values guaranteed to bound the median."""
    return F.percentile_approx(value_col, [0.499, 0.501], accuracy=10_000)


def exact_median(
    df: DataFrame,
    value_col: str,
    bounds: list[float] | None,
    weight_col: str | None = None,
) -> float | None:
    """Compute the exact median of a column, given its `median_bounds`.

    Scores are mostly integers, so the bounds are usually equal and no further pass is needed.
    """
    if bounds is None:
        return None
    if bounds[0] == bounds[1] and weight_col is None:
        return bounds[0]
    keyed = df.withColumn("column", F.lit(value_col))
    return exact_quantiles(
        keyed, "column", value_col, {"median": 0.5}, weight_col
    ).first()["median"]

"""Approximate summaries for very large inputs, built on mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.operators.series import trailing_months_window
from kitchenscope.operators.summaries import MEASURES, additive_measures, assign_periods

# 2^14 HyperLogLog buckets give a standard error of 0.8%; low cardinalities are nearly exact.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

PERCENTILES = (10, 25, 50, 75, 90, 99)


def _establishment_sketch() -> Column:
    # Hash first to support IDs of any type, including empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.xxhash64("camis"), HLL_LG_CONFIG_K)


def approximate_area_summary(
    scored: DataFrame,
    area_col: str = "zipcode",
    date_col: str = "inspection_date",
    frequency: str = "M",
) -> DataFrame:
    """Build the area summary in one shuffle, with approximate medians and establishment counts."""
    grouped = assign_periods(scored, area_col, date_col, frequency).groupBy(
        area_col, "period"
    )
    summary = grouped.agg(
        *additive_measures(),
        F.percentile_approx("hygiene_index", 0.5, PERCENTILE_ACCURACY).alias(
            "median_hygiene_index"
        ),
        F.hll_sketch_estimate(_establishment_sketch()).alias("unique_establishments"),
    )
    return summary.select(area_col, "period", *MEASURES)


def yearly_index_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate citywide index percentiles, with one row per year and percentile."""
    quantiles = [percentile / 100 for percentile in percentiles]
    yearly = (
        scored.dropna(subset=["hygiene_index"])
        .groupBy(F.year("inspection_date").alias("year"))
        .agg(
            F.count("*").alias("inspections"),
            F.percentile_approx("hygiene_index", quantiles, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    exploded = yearly.select(
        "year", "inspections", pairs.alias("percent", "quantile_value")
    )
    return exploded.select("year", "percent", "inspections", "quantile_value")


def rolling_coverage(inspections: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Compute trailing 12-month inspection and estimated establishment counts per area and month."""
    monthly = (
        assign_periods(inspections, area_col, "inspection_date", "M")
        .groupBy(area_col, "period")
        .agg(F.count("*").alias("inspections"), _establishment_sketch().alias("seen"))
    )
    year_window = trailing_months_window(area_col, 11)
    return monthly.select(
        area_col,
        "period",
        F.sum("inspections").over(year_window).alias("inspections"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(year_window)).alias(
            "establishments"
        ),
    )

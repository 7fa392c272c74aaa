"""Chart-ready views of an area summary.

Windows are partitioned by area, so each partition has at most one row per period.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kitchenscope.functions.dates import month_index
from kitchenscope.operators.ordered import top_n_per_group
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize


def distinct_areas(df: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Return the distinct non-null areas available for plotting."""
    return df.select(area_col).dropna().distinct()


def first_area(df: DataFrame, area_col: str = "zipcode") -> str | None:
    """Return the first area in code point order, or None if there are no areas."""
    return df.agg(F.min(area_col)).first()[0]


def get_area_series(
    summary: DataFrame,
    selected_area: str | None = None,
    measure_col: str = "mean_hygiene_index",
    area_col: str = "zipcode",
) -> DataFrame:
    """Return one area's time series, numbered by period.

    Defaults to the first area. Missing periods are not filled.
    """
    require_columns(summary, [area_col, "period", measure_col], "a time series")
    if selected_area is None:
        selected_area = first_area(summary, area_col)
    area_rows = summary.filter(F.col(area_col) == F.lit(selected_area))
    return _with_position(area_rows, area_col).select(
        area_col, "period", "position", measure_col
    )


def _with_position(summary: DataFrame, area_col: str) -> DataFrame:
    period_window = Window.partitionBy(area_col).orderBy("period")
    return summary.withColumn(
        "position", F.row_number().over(period_window).cast("long")
    )


def trailing_months_window(area_col: str, max_lag: int, min_lag: int = 0) -> WindowSpec:
    """Return a per-area window from `max_lag` to `min_lag` calendar months before each period."""
    month_window = Window.partitionBy(area_col).orderBy(month_index(F.col("period")))
    return month_window.rangeBetween(-max_lag, -min_lag)


def build_trend_series(monthly: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Return each area's monthly index with its trailing 12-month mean and prior-year value."""
    mean = F.col("mean_hygiene_index")
    inspections = F.col("inspections")
    year_window = trailing_months_window(area_col, 11)
    total_weight = F.sum(F.when(mean.isNotNull(), inspections)).over(year_window)
    return _with_position(monthly, area_col).select(
        area_col,
        "period",
        "position",
        inspections,
        mean,
        F.sum(inspections).over(year_window).alias("trailing_inspections"),
        (F.sum(mean * inspections).over(year_window) / total_weight).alias(
            "trailing_mean"
        ),
        F.max(mean)
        .over(trailing_months_window(area_col, 12, 12))
        .alias("year_ago_mean"),
    )


def latest_per_area(summary: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Return the latest row per area. A summary without a `period` column is returned unchanged."""
    if "period" not in summary.columns:
        return summary
    return top_n_per_group(summary, [area_col], [F.desc("period")], 1).drop("position")


def latest_with_staleness(summary: DataFrame, area_col: str = "zipcode") -> DataFrame:
    """Return the latest row per area, with its lag in months behind the latest period overall."""
    latest = materialize(latest_per_area(summary, area_col))
    month = month_index(F.col("period"))
    max_month = latest.agg(F.max(month)).scalar()
    return latest.withColumn("months_behind", (max_month - month).cast("long"))

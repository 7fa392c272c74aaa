"""Jobs downstream of the history table: summary, model, map and time series."""

from pyspark.sql import DataFrame

from kitchenscope.errors import InputError
from kitchenscope.models.dummies import hc3_coefficients
from kitchenscope.models.fixed_effects import fit_within
from kitchenscope.models.instrumented import InstrumentedModel, fit_instrumented
from kitchenscope.models.panel import HYGIENE_TREND_MODEL, PanelSpec
from kitchenscope.models.saved import save_model
from kitchenscope.operators.centroid import compute_land_centroid
from kitchenscope.operators.maps import build_choropleth
from kitchenscope.operators.series import get_area_series
from kitchenscope.operators.summaries import summarize_by_area
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.geojson import write_features
from kitchenscope.sources.scratch import scratch_scope

COVARIANCE_TYPES = ("clustered", "HC3")


def write_summary(
    scored_df: DataFrame,
    path: str,
    area: str = "zipcode",
    date: str = "inspection_date",
    frequency: str = "M",
) -> DataFrame:
    """Write the seven measures per area and period."""
    with scratch_scope(scored_df.sparkSession):
        return write_parquet(summarize_by_area(scored_df, area, date, frequency), path)


def write_model(
    df: DataFrame,
    output_dir: str,
    panel: PanelSpec = HYGIENE_TREND_MODEL,
    errors: str = "clustered",
    save_effects: bool = False,
) -> DataFrame:
    """Fit the panel model and write `coefficients` and `fit_statistics`; return the coefficients.

    With `errors="HC3"`, the coefficients include an intercept and each entity's fixed effect. A
    failed fit raises `ModelError` and never falls back to the other covariance type. With
    `save_effects`, the model is saved to `output_dir` for use by `predict`.
    """
    if errors not in COVARIANCE_TYPES:
        raise InputError(
            f"unknown kind of errors {errors!r}; use one of {', '.join(COVARIANCE_TYPES)}"
        )
    with scratch_scope(df.sparkSession):
        fit = fit_within(df, panel)
        coefficients_df = (
            fit.coefficients() if errors == "clustered" else hc3_coefficients(df, fit)
        )
        if save_effects:
            save_model(fit, output_dir)
        write_parquet(fit.statistics(errors), f"{output_dir}/fit_statistics")
        return write_parquet(coefficients_df, f"{output_dir}/coefficients")


def write_instrumented_model(
    df: DataFrame, output_dir: str, model: InstrumentedModel
) -> DataFrame:
    """Fit an instrumental-variable model and write its `coefficients`."""
    with scratch_scope(df.sparkSession):
        return write_parquet(fit_instrumented(df, model), f"{output_dir}/coefficients")


def write_map(
    boundaries_df: DataFrame,
    summary_df: DataFrame,
    output_dir: str,
    measure: str = "mean_hygiene_index",
    boundary_zip: str | None = None,
    summary_zip: str = "zipcode",
) -> DataFrame:
    """Write the choropleth table, including geometry, to `zip_hygiene`."""
    with scratch_scope(summary_df.sparkSession):
        map_df = build_choropleth(
            boundaries_df, summary_df, measure, boundary_zip, summary_zip
        )
        return write_parquet(map_df, f"{output_dir}/zip_hygiene")


def write_web_map(map_df: DataFrame, output_dir: str) -> None:
    """Write the GeoJSON `features` and the `center` point for a web map. Tiles are not included."""
    with scratch_scope(map_df.sparkSession):
        write_features(map_df, f"{output_dir}/features")
        write_parquet(compute_land_centroid(map_df), f"{output_dir}/center")


def write_series(
    summary_df: DataFrame,
    output_dir: str,
    zipcode: str | None = None,
    measure: str = "mean_hygiene_index",
) -> DataFrame:
    """Write the time series for one ZIP (the first by default) to `time_series/zipcode=<ZIP>`."""
    series_df = get_area_series(summary_df, zipcode, measure).sortWithinPartitions(
        "zipcode", "period"
    )
    return write_parquet(
        series_df, f"{output_dir}/time_series", partition_by=["zipcode"]
    )

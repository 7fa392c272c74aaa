"""Area-level summaries, time series and rankings, and the jobs that produce them."""

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.operators.rankings import (
    rank_zips_by_scenario,
    build_watch_list,
    worst_zips_by_year,
)
from kitchenscope.operators.series import (
    distinct_areas,
    first_area,
    latest_with_staleness,
    build_trend_series,
)
from kitchenscope.operators.sketches import (
    approximate_area_summary,
    rolling_coverage,
    yearly_index_percentiles,
)
from kitchenscope.operators.summaries import (
    summarize_by_area,
    build_city_trend,
    summarize_by_frequency,
)
from kitchenscope.plans.analysis import analyze
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.plans.end_to_end import run_pipeline
from kitchenscope.plans.outputs import write_series, write_summary
from kitchenscope.queries.inputs import (
    load_cleaned_rows,
    inspections,
    load_latest_summary,
    load_monthly_summary,
    load_scored_inspections,
    table_path,
)
from kitchenscope.sources.scratch import create_scratch_dir


def zip_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hygiene, inspection activity and closures by ZIP and month."""
    scored_df = load_scored_inspections(spark, data_dir, "action", "zipcode")
    return write_summary(scored_df, f"{create_scratch_dir(spark)}/summary.parquet")


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, summary, model, map and time series, and report on each output."""
    boundary_source = BoundarySource(table_path(data_dir, "zip_areas"))
    return analyze(
        load_cleaned_rows(spark, data_dir), create_scratch_dir(spark), boundary_source
    )


def feed_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recorded feed pages through the CSV, cleaning, spatial join, history and summary steps."""
    feed_path = table_path(data_dir, "feed_pages")
    boundary_source = BoundarySource(table_path(data_dir, "zip_areas"))
    summary_df, _ = run_pipeline(
        spark, feed_path, create_scratch_dir(spark), boundary_source
    )
    return summary_df


def summary_all_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ZIP summary by hour, day, week, month, quarter and year."""
    return summarize_by_frequency(
        load_scored_inspections(spark, data_dir, "action", "zipcode")
    )


def cuisine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics by cuisine and year."""
    scored_df = load_scored_inspections(
        spark, data_dir, "action", "cuisine_description"
    )
    return summarize_by_area(scored_df, "cuisine_description", frequency="Y")


def citywide_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly metrics and the critical share, per borough and citywide."""
    return build_city_trend(load_scored_inspections(spark, data_dir, "action", "boro"))


def distinct_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ZIPs in the summary, for which a time series is available."""
    return distinct_areas(inspections(spark, data_dir, "zipcode"))


def zip_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean hygiene index for the first ZIP."""
    scored_df = load_scored_inspections(spark, data_dir, "action", "zipcode")
    zipcode = first_area(scored_df)
    summary_df = summarize_by_area(scored_df.filter(scored_df.zipcode == zipcode))
    return write_series(summary_df, f"{create_scratch_dir(spark)}/plots", zipcode)


def all_zip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ZIP's monthly time series with a 12-month trend and the prior-year value."""
    return build_trend_series(load_monthly_summary(spark, data_dir))


def latest_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest summary row for each ZIP, with its staleness."""
    return latest_with_staleness(load_latest_summary(spark, data_dir))


def worst_zips_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ZIPs with the worst mean hygiene index in each year."""
    return worst_zips_by_year(load_scored_inspections(spark, data_dir, "zipcode"))


def worst_establishments_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ZIP's ten worst establishments by latest inspection, with their track record."""
    return build_watch_list(
        load_scored_inspections(spark, data_dir, "grade", "action", "zipcode")
    )


def index_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ZIP rankings under alternative hygiene index weights."""
    return rank_zips_by_scenario(inspections(spark, data_dir, "score", "zipcode"))


def approx_zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly ZIP summary with approximate medians and establishment counts."""
    return approximate_area_summary(
        load_scored_inspections(spark, data_dir, "action", "zipcode")
    )


def approx_index_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate citywide hygiene index percentiles per year, for thresholds and legends."""
    return yearly_index_percentiles(load_scored_inspections(spark, data_dir))


def approx_rolling_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct establishment count per ZIP over a rolling 12-month window."""
    return rolling_coverage(inspections(spark, data_dir, "zipcode"))

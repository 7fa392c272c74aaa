"""Main job: write the history, summary, model, map and time series from the cleaned table."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.errors import KitchenscopeError
from kitchenscope.operators.history import validate_cleaned_schema
from kitchenscope.operators.scoring import DEFAULT_WEIGHTS, Weights
from kitchenscope.operators.series import first_area
from kitchenscope.plans.boundaries import BoundarySource, load_if_present
from kitchenscope.plans.history import write_history
from kitchenscope.plans.outputs import (
    write_map,
    write_model,
    write_series,
    write_summary,
    write_web_map,
)
from kitchenscope.sources.files import (
    exists,
    is_parquet,
    create_small_dataframe,
    write_output,
    write_parquet,
)

log = logging.getLogger(__name__)

HISTORY = "establishment_history"
SUMMARY = "neighborhood_aggregates"

# Tables written by each optional step, relative to the output directory.
_TABLES = {
    "model": ("models/coefficients", "models/fit_statistics"),
    "map": ("maps/zip_hygiene", "maps/features", "maps/center"),
    "time_series": ("plots/time_series",),
}

_REPORT_SCHEMA = "output string, status string, row_count bigint, value_sum double"


class _StepResult(NamedTuple):
    output: str
    status: str
    row_count: int | None = None
    value_sum: float | None = None


def analyze(
    cleaned_df: DataFrame,
    output_dir: str,
    boundaries: BoundarySource | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write all outputs to `output_dir`, then write and return the `report` table.

    Each step reads the table written by its upstream step. The history and summary must succeed;
    a failure in the model, map or time series is reported without stopping the job.
    """
    validate_cleaned_schema(cleaned_df)
    spark = cleaned_df.sparkSession
    history_df = write_history(cleaned_df, f"{output_dir}/{HISTORY}.parquet", weights)
    summary_df = write_summary(history_df, f"{output_dir}/{SUMMARY}.parquet")

    def run_model_step() -> DataFrame:
        return write_model(history_df, f"{output_dir}/models")

    def run_map_step() -> DataFrame | None:
        boundaries_df = load_if_present(
            spark, boundaries, f"{output_dir}/maps/boundary_files"
        )
        if boundaries_df is None:
            log.info("skipping the map: boundaries were not given or not found")
            return None
        map_df = write_map(boundaries_df, summary_df, f"{output_dir}/maps")
        write_web_map(map_df, f"{output_dir}/maps")
        return map_df

    def run_series_step() -> DataFrame | None:
        zipcode = first_area(summary_df)
        if zipcode is None:
            log.info("skipping the time series: the summary is empty")
            return None
        return write_series(summary_df, f"{output_dir}/plots", zipcode)

    steps = [
        partial(_collect_output_metrics, HISTORY, history_df, "hygiene_index"),
        partial(_collect_output_metrics, SUMMARY, summary_df, "mean_hygiene_index"),
        partial(_try_run_step, "model", run_model_step, "estimate"),
        partial(_try_run_step, "map", run_map_step, "mean_hygiene_index"),
        partial(_try_run_step, "time_series", run_series_step, "mean_hygiene_index"),
    ]
    # Run concurrently: the steps are independent, and most are too small to saturate a cluster.
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    results = [future.result() for future in futures]
    for result in results:
        if result.status != "ok":
            _write_empty_results(spark, output_dir, result.output)
    return write_parquet(
        create_small_dataframe(spark, results, _REPORT_SCHEMA), f"{output_dir}/report"
    )


def _collect_output_metrics(output: str, stored: DataFrame, value: str) -> _StepResult:
    row_count, value_sum = stored.agg(F.count("*"), F.sum(value)).first()
    log.info("wrote %d rows of %s", row_count, output)
    return _StepResult(output, "ok", row_count, value_sum)


def _try_run_step(
    output: str, step: Callable[[], DataFrame | None], value: str
) -> _StepResult:
    try:
        output_df = step()
    except (KitchenscopeError, PySparkException, Py4JJavaError) as error:
        log.error("the %s failed: %s", output, error)
        return _StepResult(output, "failed")
    return (
        _StepResult(output, "skipped")
        if output_df is None
        else _collect_output_metrics(output, output_df, value)
    )


def _write_empty_results(spark: SparkSession, output_dir: str, output: str) -> None:
    """Truncate a failed or skipped step's outputs so stale data is not mistaken for this run's."""
    for path in (f"{output_dir}/{table}" for table in _TABLES[output]):
        if exists(spark, f"{path}/part-*.txt"):
            write_output(create_small_dataframe(spark, [], "line string"), path, "text")
        elif is_parquet(spark, path):
            schema_ddl = spark.read.parquet(path).schema.toDDL()
            write_parquet(create_small_dataframe(spark, [], schema_ddl), path)

"""Build choropleth map data and report ZIP coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.functions.text import normalize_zip
from kitchenscope.operators.boundaries import prepare_boundaries
from kitchenscope.operators.series import latest_per_area
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize

COLOR_CLASSES = 6


def build_choropleth(
    boundaries: DataFrame,
    summary: DataFrame,
    measure: str = "mean_hygiene_index",
    boundary_zip: str | None = None,
    summary_zip: str = "zipcode",
) -> DataFrame:
    """Join each boundary to its ZIP's latest summary row and assign a `color_class` from 1 to 6.

    Classes are equal-width bins between the minimum and maximum values on the map. Boundaries
    without data are kept, with nulls.
    """
    require_columns(summary, [summary_zip, measure], "a map")
    columns = [name for name in summary.columns if name not in (summary_zip, "zipcode")]
    zipcode = normalize_zip(named(summary_zip)).alias("zipcode")
    latest = materialize(latest_per_area(summary.select(zipcode, *map(named, columns))))
    areas = prepare_boundaries(boundaries, boundary_zip).drop(*columns)
    joined = areas.join(latest, "zipcode", "left").select(
        *map(named, [*areas.columns, *columns])
    )

    value = named(measure).cast("double")
    low, high = joined.agg(F.min(value), F.max(value)).first()
    bin_index = (
        F.lit(0)
        if low == high
        else F.floor(COLOR_CLASSES * (value - low) / (high - low))
    )
    color_class = F.when(
        value.isNotNull(), F.least(bin_index + 1, F.lit(COLOR_CLASSES))
    )
    return joined.withColumn("color_class", color_class.cast("int"))


def compute_zip_coverage(boundaries: DataFrame, inspections: DataFrame) -> DataFrame:
    """Report map coverage for every ZIP that has boundaries or inspections.

    `coverage` is `mapped` (both), `no_data` (no inspections) or `no_boundary` (not on the map).
    """
    valid_boundaries = prepare_boundaries(boundaries).dropna(subset=["geometry"])
    zip_records = valid_boundaries.select(
        "zipcode", F.lit(True).alias("is_boundary")
    ).union(inspections.select("zipcode", F.lit(False)))
    n_boundaries = F.count_if("is_boundary")
    n_inspections = F.count_if(~F.col("is_boundary"))
    coverage = (
        F.when(n_boundaries == 0, "no_boundary")
        .when(n_inspections == 0, "no_data")
        .otherwise("mapped")
    )
    by_zip = zip_records.dropna(subset=["zipcode"]).groupBy("zipcode")
    return by_zip.agg(
        n_boundaries.alias("boundaries"),
        n_inspections.alias("inspections"),
        coverage.alias("coverage"),
    )

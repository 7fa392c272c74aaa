"""Join raw rows to boundaries, such as land parcels, and summarize by boundary attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import resolve_name_collisions, named
from kitchenscope.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from kitchenscope.operators.history import DERIVED_COLUMNS
from kitchenscope.operators.scoring import DEFAULT_WEIGHTS, INDEX_COLUMNS, Weights
from kitchenscope.operators.series import latest_per_area
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.operators.spatial import COORDINATES, assign_zips, index_boundaries
from kitchenscope.operators.summaries import (
    MEASURES,
    format_area_name,
    summarize_by_attribute_columns,
)
from kitchenscope.plans.analysis import HISTORY
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.plans.history import write_history
from kitchenscope.schemas import require_columns
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.geojson import write_features
from kitchenscope.sources.scratch import materialize, scratch_scope


def summarize_by_attributes(
    raw_df: DataFrame,
    boundaries: BoundarySource,
    output_dir: str,
    attributes: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write the spatially joined rows, their history and the monthly summary by each attribute.

    Returns the summary. Also writes the boundaries to `features` as GeoJSON, each joined to the
    latest summary for the first attribute, and the per-file report to `boundary_files`. An
    attribute missing from every boundary produces no rows.
    """
    if not attributes:
        raise InputError("name at least one attribute of the boundaries")
    spark = raw_df.sparkSession
    cleaned_df = clean(raw_df, rules)
    require_columns(cleaned_df, COORDINATES, "a summary by boundary attributes")
    with scratch_scope(spark):
        boundaries_df = boundaries.load(spark, f"{output_dir}/boundary_files")
        reserved_names = {
            *cleaned_df.columns,
            *DERIVED_COLUMNS,
            *INDEX_COLUMNS,
            *MEASURES,
            "period",
        }
        column_mapping = resolve_name_collisions(
            [*boundaries_df.columns, *attributes],
            reserved_names - {"zipcode"},
            "boundary_",
        )
        null_string = F.lit(None).cast("string")
        select_exprs = [
            named(name) if name in boundaries_df.columns else null_string
            for name in column_mapping
        ]
        boundaries_df = boundaries_df.select(*select_exprs).toDF(
            *column_mapping.values()
        )
        attribute_columns = {name: column_mapping[name] for name in attributes}

        joined_df = assign_zips(
            cleaned_df, index_boundaries(boundaries_df), whole_rows=True
        )
        joined_df = write_parquet(joined_df, f"{output_dir}/cleaned.parquet")
        history_path = f"{output_dir}/{HISTORY}.parquet"
        history_df = write_history(
            joined_df, history_path, weights, carry=list(attribute_columns.values())
        )
        summary_df = write_parquet(
            summarize_by_attribute_columns(history_df, attribute_columns),
            f"{output_dir}/summary.parquet",
        )

        first_attribute_df = summary_df.filter(F.col("attribute") == attributes[0])
        latest_df = latest_per_area(
            first_attribute_df.drop("attribute"), "area"
        ).withColumnRenamed("area", "_area")
        boundaries_df = boundaries_df.withColumn(
            "_area", format_area_name(boundaries_df, attribute_columns[attributes[0]])
        )
        features_df = broadcast_or_salted_join(
            boundaries_df, materialize(latest_df), ["_area"], "left"
        ).drop("_area")
        write_features(features_df, f"{output_dir}/features")
    return summary_df

"""Queries for boundaries, spatial joins and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.geometry import vertex_count
from kitchenscope.functions.projections import UNITS, LambertConic
from kitchenscope.operators.boundaries import explode_vertices
from kitchenscope.operators.centroid import compute_land_centroid
from kitchenscope.operators.history import aggregate_inspections
from kitchenscope.operators.maps import build_choropleth, compute_zip_coverage
from kitchenscope.operators.scoring import add_hygiene_index
from kitchenscope.operators.spatial import (
    COORDINATES,
    assign_zips,
    compare_zips,
    index_boundaries,
    locate_inspections,
)
from kitchenscope.operators.summaries import summarize_by_area
from kitchenscope.plans.attributes import summarize_by_attributes
from kitchenscope.plans.boundaries import (
    BoundarySource,
    import_boundaries,
    scan_boundary_files,
)
from kitchenscope.plans.cleaning import write_cleaned
from kitchenscope.plans.outputs import write_map, write_summary
from kitchenscope.queries.inputs import (
    load_cleaned_rows,
    inspections,
    load_latest_summary,
    read_table,
    table_path,
)
from kitchenscope.schemas import FINDING_COLUMNS
from kitchenscope.sources.files import write_parquet
from kitchenscope.sources.geojson import (
    build_file_report,
    read_features,
    scan_features,
    write_features,
)
from kitchenscope.sources.scratch import create_scratch_dir

# The projection of the `plane_areas` table.
STATE_PLANE = LambertConic(
    parallels=(40 + 40 / 60, 41 + 2 / 60),
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74,
    false_easting=300_000,
    unit=UNITS["us-ft"],
)

SPATIAL_JOIN_COLUMNS = (
    "row_seq",
    "boundary_id",
    *FINDING_COLUMNS,
    *COORDINATES,
    "neighborhood",
)

_BOUNDARY_COLUMNS = ("boundary_id", "zipcode", "geometry")
_VERTEX_POSITION_COLUMNS = ("polygon_no", "ring_no", "vertex_no")


def clean_with_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows and join each to every ZIP boundary that contains its coordinates."""
    boundary_source = BoundarySource(table_path(data_dir, "zip_areas"))
    path = f"{create_scratch_dir(spark)}/cleaned.parquet"
    cleaned_df = write_cleaned(read_table(spark, data_dir), path, boundary_source).table
    return cleaned_df.select(*SPATIAL_JOIN_COLUMNS)


def boundary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every boundary vertex from the GeoJSON files in its source coordinates."""
    scratch_dir = create_scratch_dir(spark)
    boundaries_df = scan_boundary_files(
        read_table(spark, data_dir, "boundary_files"), f"{scratch_dir}/files"
    )
    vertices_df = explode_vertices(
        write_parquet(boundaries_df, f"{scratch_dir}/boundaries").select(
            *_BOUNDARY_COLUMNS
        )
    )
    return vertices_df.select(
        "boundary_id.*", *_VERTEX_POSITION_COLUMNS, "zipcode", "x", "y"
    )


def boundary_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which GeoJSON files are unreadable or hold no area, and how many features each loses."""
    return build_file_report(
        scan_features(read_table(spark, data_dir, "boundary_files"))
    )


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every State Plane boundary vertex to longitude and latitude."""
    boundary_source = BoundarySource(table_path(data_dir, "plane_areas"), STATE_PLANE)
    vertices_df = explode_vertices(
        import_boundaries(spark, boundary_source, create_scratch_dir(spark))
    )
    lon_lat_cols = F.col("x").alias("longitude"), F.col("y").alias("latitude")
    return vertices_df.select(
        "boundary_id", *_VERTEX_POSITION_COLUMNS, "zipcode", *lon_lat_cols
    )


def reproject_any_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every parcel vertex from its file's declared CRS to longitude and latitude."""
    vertices_df = explode_vertices(
        _get_parcel_source(data_dir).load(spark).select(*_BOUNDARY_COLUMNS)
    )
    lon_lat_cols = F.col("x").alias("longitude"), F.col("y").alias("latitude")
    return vertices_df.select(
        "boundary_id.*", *_VERTEX_POSITION_COLUMNS, "zipcode", *lon_lat_cols
    )


def _get_parcel_source(data_dir: str) -> BoundarySource:
    return BoundarySource(table_path(data_dir, "parcel_files"), skip_unknown_crs=True)


def projected_zip_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ZIPs to rows using boundaries supplied in State Plane feet."""
    boundaries_df = BoundarySource(
        table_path(data_dir, "plane_areas"), STATE_PLANE
    ).load(spark)
    joined_df = assign_zips(
        load_cleaned_rows(spark, data_dir), index_boundaries(boundaries_df)
    )
    return joined_df.select("row_seq", "boundary_id", "camis", "zipcode")


def zip_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported ZIPs with boundary ZIPs and count the rows the spatial join reassigns."""
    spatial_index = index_boundaries(read_table(spark, data_dir, "zip_areas"))
    return compare_zips(load_cleaned_rows(spark, data_dir), spatial_index)


def neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics by named neighborhood and quarter."""
    cleaned_df = load_cleaned_rows(spark, data_dir)
    spatial_index = index_boundaries(read_table(spark, data_dir, "zip_areas"))
    located_df = locate_inspections(
        cleaned_df, spatial_index, "neighborhood", ["score", "action"]
    )
    return summarize_by_area(
        add_hygiene_index(located_df), "neighborhood", frequency="Q"
    )


def spatial_zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly summary using ZIPs assigned from the GeoJSON boundaries."""
    boundary_source = BoundarySource(table_path(data_dir, "boundary_files"))
    scratch_dir = create_scratch_dir(spark)
    boundaries_df = boundary_source.load(spark, f"{scratch_dir}/boundary_files")
    spatial_index = index_boundaries(boundaries_df.select(*_BOUNDARY_COLUMNS))
    joined_df = assign_zips(load_cleaned_rows(spark, data_dir), spatial_index)
    scored_df = add_hygiene_index(
        aggregate_inspections(joined_df, ["score", "action", "zipcode"])
    )
    return write_summary(scored_df, f"{scratch_dir}/summary.parquet")


def boundary_attribute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summaries by the containing parcel's neighborhood, land use and floors."""
    raw_df = read_table(spark, data_dir)
    attributes = ["neighborhood", "land_use", "floors"]
    return summarize_by_attributes(
        raw_df, _get_parcel_source(data_dir), create_scratch_dir(spark), attributes
    )


def boundary_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map center as the centroid of the land covered by the boundaries."""
    return compute_land_centroid(read_table(spark, data_dir, "zip_areas"))


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every boundary with its ZIP's latest summary row and a color class."""
    boundaries_df = read_table(spark, data_dir, "zip_areas")
    summary_df = load_latest_summary(spark, data_dir)
    choropleth_df = write_map(
        boundaries_df, summary_df, f"{create_scratch_dir(spark)}/maps"
    )
    return choropleth_df.select("boundary_id", *summary_df.columns, "color_class")


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ZIPs are mapped, which have no data, and how many inspections the map omits."""
    boundaries_df = read_table(spark, data_dir, "zip_areas")
    return compute_zip_coverage(boundaries_df, inspections(spark, data_dir, "zipcode"))


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the choropleth as newline-delimited GeoJSON and read back each feature's main fields."""
    boundaries_df = read_table(spark, data_dir, "zip_areas").select(*_BOUNDARY_COLUMNS)
    choropleth_df = build_choropleth(
        boundaries_df, load_latest_summary(spark, data_dir)
    )
    path = f"{create_scratch_dir(spark)}/features"
    write_features(choropleth_df, path)
    properties_schema = choropleth_df.select(
        "boundary_id", "zipcode", "mean_hygiene_index"
    ).schema
    vertex_count_col = vertex_count(F.col("geometry")).alias("vertex_count")
    features_df = read_features(spark, path, properties_schema)
    return features_df.select(
        *properties_schema.names, "geometry_type", vertex_count_col, "feature"
    )

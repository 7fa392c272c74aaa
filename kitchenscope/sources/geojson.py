"""GeoJSON readers and writers. Input rows have a `file_id` and a FeatureCollection in `content`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kitchenscope.functions.columns import resolve_name_collisions, named
from kitchenscope.functions.geometry import map_vertices, point
from kitchenscope.functions.text import normalize_zip
from kitchenscope.sources.files import write_output

# Property names that boundary files use for the ZIP code, in order of preference.
ZIP_ATTRIBUTES = ("ZIPCODE", "ZIP", "zip", "zipcode")

# Column names reserved by the jobs; a colliding property is renamed to `boundary_<name>`.
_RESERVED_COLUMNS = (
    "boundary_id",
    "crs",
    "geometry",
    "row_no",
    "row_seq",
    *ZIP_ATTRIBUTES,
)

# Features and coordinates are first read as JSON strings because their schemas vary within a file.
_FEATURE_COLLECTION_SCHEMA = "struct<type:string, crs:string, features:array<string>>"
_CRS_SCHEMA = "struct<type:string, properties:struct<name:string, code:string>>"
_GEOMETRY_SCHEMA = "struct<type:string, coordinates:string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_polygons(geometry: Column) -> Column:
    """Parse a Polygon or MultiPolygon into the library's nested arrays; null for other types."""
    coordinates_json = F.when(
        geometry["type"] == "MultiPolygon", geometry["coordinates"]
    ).when(
        geometry["type"] == "Polygon",
        F.concat(F.lit("["), geometry["coordinates"], F.lit("]")),
    )
    positions = F.from_json(coordinates_json, "array<array<array<array<double>>>>")
    return map_vertices(
        positions, lambda position: point(F.get(position, 0), F.get(position, 1))
    )


def _parse_crs_name(crs_json: Column) -> Column:
    """Extract the CRS name from a `crs` member, returning unrecognized formats unchanged."""
    crs = F.from_json(crs_json, _CRS_SCHEMA)
    crs_type = F.lower(crs["type"])
    props = crs["properties"]
    code = F.concat(F.lit("EPSG:"), props["code"])
    return F.coalesce(
        F.when(crs_type == "name", props["name"]).when(crs_type == "epsg", code),
        crs_json,
    )


def scan_features(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per feature; a file with none gets a row with null `feature_no`.

    `readable` is false if the file is not a valid FeatureCollection; `geometry` is null for
    non-polygon features; `crs` is the coordinate system that the file declares, if any.
    `properties` holds all values as strings, and `quoted` lists the keys with JSON string values.
    """
    # `from_json` ignores trailing content, so wrap the document in an object whose final
    # sentinel field is parsed only if there is none.
    wrapped = F.concat(F.lit('{"document":'), "content", F.lit(',"whole":true}'))
    parsed = F.from_json(
        wrapped,
        f"document {_FEATURE_COLLECTION_SCHEMA}, whole boolean",
        _STRICT_JSON_OPTIONS,
    )
    document = F.col("parsed.document")
    is_collection = F.col("parsed.whole") & (document["type"] == "FeatureCollection")
    features = F.when(is_collection, document["features"])
    file_columns = [name for name in files_df.columns if name != "content"]
    features_df = files_df.withColumn("parsed", parsed).select(
        *file_columns,
        features.isNotNull().alias("readable"),
        _parse_crs_name(document["crs"]).alias("crs"),
        features.alias("features"),
    )
    exploded = F.posexplode_outer("features").alias("feature_no", "feature")
    features_df = features_df.select(*features_df.columns[:-1], exploded)
    # Map keys, unlike field names, are case-sensitive (ZIP vs zip); a variant renders 418.0 as 418.
    feature = F.from_json(
        "feature", f"properties map<string,variant>, geometry {_GEOMETRY_SCHEMA}"
    )
    properties = F.transform_values(
        "feature.properties", lambda _, value: value.cast("string")
    )
    string_props = F.map_filter(
        "feature.properties", lambda _, v: F.schema_of_variant(v) == "STRING"
    )
    feature_columns = {
        "properties": properties,
        "quoted": F.map_keys(string_props),
        "geometry": _parse_polygons(F.col("feature.geometry")),
    }
    return (
        features_df.withColumn("feature", feature)
        .withColumns(feature_columns)
        .drop("feature")
    )


def features_to_boundaries(
    features_df: DataFrame, zip_property: str | None = None
) -> DataFrame:
    """Convert materialized features to a boundary table with one column per property.

    `boundary_id` is a struct of `file_id` and `feature_no`. A property is numeric or boolean if
    it has that type in every feature, and a string otherwise.
    """
    polygons_df = features_df.filter(F.col("geometry").isNotNull())
    props = F.col("properties")
    zip_keys = [zip_property] if zip_property else ZIP_ATTRIBUTES
    dtypes = _infer_property_types(polygons_df)
    aliases = resolve_name_collisions(dtypes, _RESERVED_COLUMNS, "boundary_")
    return polygons_df.select(
        F.struct("file_id", "feature_no").alias("boundary_id"),
        normalize_zip(F.coalesce(*[props[name] for name in zip_keys])).alias("zipcode"),
        *[
            props[name].cast(dtype).alias(aliases[name])
            for name, dtype in dtypes.items()
        ],
        "crs",
        "geometry",
    )


def _infer_property_types(polygons_df: DataFrame) -> dict[str, str]:
    """Infer the Spark SQL type of each property, keyed by property name."""
    properties_df = polygons_df.select("quoted", F.explode("properties"))
    value = F.col("value")
    value_type = (
        F.when(F.array_contains("quoted", F.col("key")), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.try_cast("double").isNotNull(), "double")
        .when(value.isNotNull(), "string")
    )
    observed_types = F.array_join(F.sort_array(F.collect_set(value_type)), " ")
    common_type = F.when(
        observed_types.isin("boolean", "bigint", "double"), observed_types
    )
    common_type = common_type.when(
        observed_types == "bigint double", "double"
    ).otherwise("string")
    return dict(sorted(properties_df.groupBy("key").agg(common_type).collect()))


def build_file_report(
    features_df: DataFrame, has_unknown_crs: Column | None = None
) -> DataFrame:
    """Report each file's `status` and its counts of kept and skipped features.

    The status is ok, unreadable, no_geometry or, where `has_unknown_crs` is true, unknown_crs.
    """
    unknown_crs = F.lit(False) if has_unknown_crs is None else has_unknown_crs
    kept_count = F.count_if(F.col("geometry").isNotNull() & ~unknown_crs)
    status = F.when(~F.bool_and("readable"), "unreadable").when(
        F.bool_or(unknown_crs), "unknown_crs"
    )
    return features_df.groupBy("file_id", "file_name").agg(
        status.when(kept_count == 0, "no_geometry").otherwise("ok").alias("status"),
        kept_count.alias("kept_features"),
        (F.count("feature_no") - kept_count).alias("skipped_features"),
    )


def write_features(df: DataFrame, path: str) -> None:
    """Write one GeoJSON Feature per line, with every column except `geometry` as a flat property.

    Structs, such as a scanned feature's ID, are flattened to slash-separated values.
    """
    positions = map_vertices(
        F.col("geometry"), lambda vertex: F.array(vertex.x, vertex.y)
    )

    def to_geojson(geom_type: str, coordinates: Column) -> Column:
        return F.to_json(
            F.struct(F.lit(geom_type).alias("type"), coordinates.alias("coordinates"))
        )

    num_polygons = F.array_size("geometry")
    geometry = (
        F.when(num_polygons == 1, to_geojson("Polygon", positions[0]))
        .when(num_polygons > 1, to_geojson("MultiPolygon", positions))
        .otherwise("null")
    )
    attributes = F.struct(
        *[_flatten_field(field) for field in df.schema if field.name != "geometry"]
    )
    properties = F.to_json(attributes, {"ignoreNullFields": "false"})
    line = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}', properties, geometry
    )
    write_output(df.select(line), path, "text")


def _flatten_field(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, StructType):
        value = F.concat_ws(
            "/", *[value[name].cast("string") for name in field.dataType.names]
        )
    return value.alias(field.name)


def read_features(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read one feature per line into properties, `geometry_type`, `geometry` and the raw line."""
    schema = (
        f"properties struct<{properties_schema.toDDL()}>, geometry {_GEOMETRY_SCHEMA}"
    )
    lines_df = spark.read.text(path).withColumn("parsed", F.from_json("value", schema))
    return lines_df.select(
        "parsed.properties.*",
        F.col("parsed.geometry.type").alias("geometry_type"),
        _parse_polygons(F.col("parsed.geometry")).alias("geometry"),
        F.col("value").alias("feature"),
    )

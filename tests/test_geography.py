"""Test boundaries, projections, spatial joins and maps. Geometries and malformed files are synthetic."""

import json
import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.projections import (
    LambertConic,
    TransverseMercator,
    parse_projection,
)
from kitchenscope.operators.boundaries import prepare_boundaries, reproject
from kitchenscope.operators.centroid import compute_land_centroid
from kitchenscope.operators.maps import build_choropleth
from kitchenscope.operators.spatial import assign_zips, index_boundaries
from kitchenscope.plans.boundaries import BoundarySource, import_boundaries
from kitchenscope.queries import geography
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.geojson import ZIP_ATTRIBUTES
from tests.helpers import (
    BOUNDARY_SCHEMA,
    create_arrow_table,
    assert_same_rows,
    boundary,
    create_boundary_df,
    make_box_ring,
    evaluate_column_function,
    load_table,
    ring,
    collect_dicts,
    run_sql,
    summarize_spatial_join_with_sql,
    collect_sorted_tuples,
)

POINT_SCHEMA = "row_seq int, longitude double, latitude double, zipcode string"
CLARKE_1866 = (6378206.4, 294.978698214)


def pad_zipcode(zipcode):
    return None if zipcode is None else str(zipcode)[:5].rjust(5, "0")


def iter_vertices(geometry):
    for polygon_no, polygon in enumerate(geometry or []):
        for ring_no, vertices in enumerate(polygon):
            for vertex_no, vertex in enumerate(vertices):
                yield {
                    "polygon_no": polygon_no,
                    "ring_no": ring_no,
                    "vertex_no": vertex_no,
                }, vertex


def test_spatial_join_handles_edges_holes_and_overlaps(spark, either_size):
    boundaries = create_boundary_df(
        spark,
        boundary(1, "1", [make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 2, 2)]),
        boundary(
            2, "2", [make_box_ring(3, 3, 6, 6)[::-1]], [make_box_ring(8, 8, 9, 9)]
        ),
        boundary(3, None, [ring((-3, 0), (-2, -1), (-1, 0), (-2, 1))]),
        boundary(4, "4"),
    )
    cases = {
        (0.5, 0.5): [(1, "00001")],
        (0.5, 1): [(1, "00001")],
        (3.5, 3.5): [(1, "00001"), (2, "00002")],
        (4, 3.5): [(2, "00002")],
        (8.5, 8.5): [(2, "00002")],
        (-2, 0): [(3, "own")],
    }
    unmatched = [
        (1.5, 1.5),
        (0, 2),
        (0, 0),
        (1, 1.5),
        (2, 4),
        (7, 7),
        (-2.5, 0.5),
        (-2.9, 0.9),
    ]
    unmatched += [(-4, 0), (-2.5, 1), (None, 1), (math.nan, 1), (1e308, -1e308)]
    cases |= dict.fromkeys(unmatched, [(None, "own")])
    points = create_small_dataframe(
        spark, [(n, *point, "own") for n, point in enumerate(cases)], POINT_SCHEMA
    )
    joined = assign_zips(points, index_boundaries(boundaries))
    expected = [
        (n, *match) for n, matches in enumerate(cases.values()) for match in matches
    ]
    assert (
        collect_sorted_tuples(joined, "row_seq", "boundary_id", "zipcode") == expected
    )


def test_spatial_join_adapts_to_input_schemas(spark):
    boundaries = create_boundary_df(
        spark,
        *[boundary(1, "501", [make_box_ring(0, 0, 2, 2)], neighborhood="Quay")] * 2,
    )
    grid = index_boundaries(
        boundaries.drop("boundary_id").withColumnRenamed("zipcode", "ZIP")
    )
    points = create_small_dataframe(
        spark,
        [("1", "1", "own")],
        "latitude string, longitude string, neighborhood string",
    )
    actual = collect_sorted_tuples(
        assign_zips(points, grid), "zipcode", "neighborhood", "boundary_neighborhood"
    )
    assert actual == [("00501", "own", "Quay")] * 2
    assert assign_zips(points.drop("latitude"), grid).columns == [
        "longitude",
        "neighborhood",
    ]
    with pytest.raises(InputError, match="geometry"):
        prepare_boundaries(boundaries.drop("geometry"))


def test_empty_boundary_table_preserves_original_zip(spark):
    points = create_small_dataframe(spark, [(1, 0.0, 0.0, "own")], POINT_SCHEMA)
    joined = assign_zips(points, index_boundaries(create_boundary_df(spark)))
    assert collect_sorted_tuples(joined, "boundary_id", "zipcode") == [(None, "own")]


def test_spatial_index_size_is_bounded_with_skewed_boundary_sizes(spark):
    tiny_boundaries = [
        boundary(n, "1", [make_box_ring(n, 0, n + 1e-6, 1e-6)]) for n in range(200)
    ]
    grid = index_boundaries(
        create_boundary_df(
            spark, *tiny_boundaries, boundary(-1, "2", [make_box_ring(0, 0, 9e3, 9e3)])
        )
    )
    assert grid.cells.agg(F.sum(F.size("_edges"))).first()[0] <= 9 * 4 * 201


def reference_features(files):
    """Yield (file ID, feature index, ZIP, geometry) for each GeoJSON Polygon or MultiPolygon."""
    for file in sorted(files, key=lambda file: file["file_id"]):
        try:
            features = json.loads(file["content"])["features"]
        except json.JSONDecodeError:
            continue
        for feature_no, feature in enumerate(features):
            raw_geometry, properties = (
                feature.get("geometry") or {},
                feature.get("properties") or {},
            )
            if raw_geometry.get("type") in ("Polygon", "MultiPolygon"):
                coordinates = raw_geometry["coordinates"]
                polygons = (
                    [coordinates] if raw_geometry["type"] == "Polygon" else coordinates
                )
                geometry = [
                    [[{"x": x, "y": y} for x, y, *_ in r] for r in rs]
                    for rs in polygons
                ]
                zipcodes = [
                    properties[n]
                    for n in ZIP_ATTRIBUTES
                    if properties.get(n) is not None
                ]
                yield file["file_id"], feature_no, pad_zipcode(
                    next(iter(zipcodes), None)
                ), geometry


def test_boundary_scan_and_file_report_match_reference(spark, small_data):
    files = load_table(small_data, "boundary_files")
    features = list(reference_features(files))
    expected = [
        {
            "file_id": file_id,
            "feature_no": feature_no,
            **vertex_key,
            "zipcode": zipcode,
            **vertex,
        }
        for file_id, feature_no, zipcode, geometry in features
        for vertex_key, vertex in iter_vertices(geometry)
    ]
    assert_same_rows(geography.boundary_scan(spark, small_data), expected, tolerance=0)
    report = collect_dicts(geography.boundary_file_report(spark, small_data))
    assert len(report) == len(files)
    assert sum(file["kept_features"] for file in report) == len(features)
    assert {file["status"] for file in report} == {"ok", "unreadable", "no_geometry"}


def test_spatial_zip_summary_matches_sql_reference(spark, any_data):
    features = reference_features(load_table(any_data, "boundary_files"))
    boundaries = [
        boundary(n, zipcode, *geometry)
        for n, (_, _, zipcode, geometry) in enumerate(features)
    ]
    expected = summarize_spatial_join_with_sql(
        any_data, zip_areas=create_arrow_table(boundaries, BOUNDARY_SCHEMA)
    )
    assert_same_rows(geography.spatial_zip_summary(spark, any_data), expected)


def test_import_boundaries_handles_geojson_edge_cases(spark, tmp_path):
    triangle = {
        "type": "Polygon",
        "coordinates": [[[0, 0, 9], [1, 0.0], [0, 1e0], [0, 0]]],
    }
    properties = [
        {"zip": "7", "ZIP": 418.0},
        {"ZIPCODE": None, "zipcode": "418.0"},
        {"Zip": 1},
        None,
    ]
    features = [None, {"geometry": {"type": "Point", "coordinates": [1, 2]}}, {}]
    features += [{"properties": props, "geometry": triangle} for props in properties]
    geojson = json.dumps({"features": features, "type": "FeatureCollection"})
    contents = [
        geojson,
        geojson[:-1],
        geojson + "}",
        geojson + " x",
        geojson.replace('"', "'"),
        "",
        "[]",
    ]
    contents += [geojson.replace("FeatureCollection", "Feature")]
    contents += ['{"type": "FeatureCollection", "features": []}']
    (tmp_path / "in").mkdir()
    for file_no, content in enumerate(contents):
        (tmp_path / "in" / f"{file_no}.geojson").write_text(content)

    boundaries = import_boundaries(
        spark, BoundarySource(f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    actual = collect_sorted_tuples(boundaries, "boundary_id.*", "zipcode")
    assert actual == [(0, 3, "00418"), (0, 4, "418.0"), (0, 5, None), (0, 6, None)]
    assert collect_dicts(boundaries)[0]["geometry"] == [[ring((0, 0), (1, 0), (0, 1))]]
    report = [
        row[2:]
        for row in collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/files"))
    ]
    assert report == [("ok", 4, 3), *[("unreadable", 0, 0)] * 7, ("no_geometry", 0, 0)]


def project_to_state_plane(longitude, latitude):
    """Apply the forward Lambert conic projection (Snyder's equations 14-15 and 15-7 to 15-10)."""
    flattening = 1 / 298.257222101
    e = math.sqrt(flattening * (2 - flattening))

    def m(degrees):
        angle = math.radians(degrees)
        return math.cos(angle) / math.sqrt(1 - (e * math.sin(angle)) ** 2)

    def t(degrees):
        e_sin = e * math.sin(math.radians(degrees))
        return math.tan(math.radians(45 - degrees / 2)) / (
            (1 - e_sin) / (1 + e_sin)
        ) ** (e / 2)

    south, north = 40 + 40 / 60, 41 + 2 / 60
    n = math.log(m(south) / m(north)) / math.log(t(south) / t(north))
    radius = 6378137 * m(south) / (n * t(south) ** n)
    rho = radius * t(latitude) ** n
    theta = n * math.radians(longitude + 74)
    metres = 300000 + rho * math.sin(theta), radius * t(
        40 + 10 / 60
    ) ** n - rho * math.cos(theta)
    return [length * 3937 / 1200 for length in metres]


def test_reprojected_vertices_round_trip(spark, any_data):
    actual = collect_dicts(geography.reproject_boundaries(spark, any_data))
    for row in actual:
        row["x"], row["y"] = project_to_state_plane(
            row.pop("longitude"), row.pop("latitude")
        )
    expected = [
        {
            "boundary_id": area["boundary_id"],
            **vertex_key,
            "zipcode": pad_zipcode(area["zip"]),
            **vertex,
        }
        for area in load_table(any_data, "plane_areas")
        for vertex_key, vertex in iter_vertices(area["geometry"])
    ]
    assert_same_rows(actual, expected)


def test_spatial_join_with_projected_boundaries(spark, small_data):
    boundaries = BoundarySource(f"{small_data}/plane_areas.parquet", "EPSG:2263").load(
        spark
    )
    tables = {"zip_areas": boundaries.withColumn("neighborhood", F.lit("")).toArrow()}
    actual = geography.projected_zip_join(spark, small_data)
    expected = run_sql("clean_with_boundaries", small_data, tables)
    assert sum(row["boundary_id"] is not None for row in expected) > len(expected) / 2
    assert_same_rows(
        actual, [{name: row[name] for name in actual.columns} for row in expected]
    )


@pytest.mark.parametrize(
    ("projection", "position", "degrees"),
    [
        # The first two are the worked examples in Snyder's manual.
        (
            LambertConic(
                parallels=(33, 45),
                origin_latitude=23,
                origin_longitude=-96,
                ellipsoid=CLARKE_1866,
            ),
            (1894410.9, 1564649.5),
            (-75, 35),
        ),
        (
            TransverseMercator(
                origin_longitude=-75, scale=0.9996, ellipsoid=CLARKE_1866
            ),
            (127106.5, 4484124.4),
            (-73.5, 40.5),
        ),
        (
            LambertConic(
                parallels=(-33, -45), origin_latitude=-23, ellipsoid=CLARKE_1866
            ),
            (1894410.9, -1564649.5),
            (21, -35),
        ),
        ("urn:ogc:def:crs:EPSG::2263", (984250, 0), (-74, 40 + 10 / 60)),
        ("EPSG:32618", (500000, 4982950.4), (-75, 45)),
        ("epsg:32718", (500000, 5017049.6), (-75, -45)),
        ("EPSG:3857", (10018754.17, 5621521.49), (90, 45)),
        (
            "+proj=tmerc +lat_0=31 +lon_0=-110 +x_0=304.8 +units=ft",
            (1000, 0),
            (-110, 31),
        ),
        ("+proj=lcc +lat_1=18 +lat_0=18 +lon_0=-77 +y_0=150", (0, 150), (-77, 18)),
    ],
)
def test_inverse_projection_matches_known_coordinates(
    spark, projection, position, degrees
):
    if isinstance(projection, str):
        projection = parse_projection(projection)
    [actual] = evaluate_column_function(
        spark, projection.to_degrees, [position], "struct<x:double,y:double>"
    )
    assert tuple(actual) == pytest.approx(degrees, abs=1e-6)


@pytest.mark.parametrize(
    "name",
    [
        "EPSG:27700",
        "+proj=robin",
        "+proj=utm +zone=18 +datum=NAD27",
        "+proj=lcc",
        "feet",
    ],
)
def test_rejects_unsupported_crs(name):
    with pytest.raises(InputError, match="unsupported coordinate system"):
        parse_projection(name)


def test_declared_crs_takes_precedence_over_argument(spark):
    boundaries = create_boundary_df(
        spark, *[boundary(n, "1", [make_box_ring(0, 0, 5, 5)]) for n in (1, 2)]
    )
    declared_crs = F.when(F.col("boundary_id") == 1, "urn:ogc:def:crs:OGC:1.3:CRS84")
    reprojected = reproject(
        boundaries.withColumn("crs", declared_crs), "+proj=webmerc +lon_0=9"
    )
    assert collect_sorted_tuples(
        reprojected, "boundary_id", F.col("geometry")[0][0][0].x
    ) == [(1, 0), (2, 9)]


@pytest.mark.parametrize(
    ("shapes", "center"),
    [
        ([[make_box_ring(0, 0, 4, 2), make_box_ring(2.5, 0.5, 3.5, 1.5)]], (13 / 7, 1)),
        (
            [
                [make_box_ring(0, 0, 4, 2), make_box_ring(2.5, 0.5, 3.5, 1.5)],
                [make_box_ring(2.5, 0.5, 3.5, 1.5)],
            ],
            (2, 1),
        ),
        (
            [
                [make_box_ring(0, 0, 1, 1)],
                [make_box_ring(0, 0, 1, 1)],
                [make_box_ring(0, 0, 1, 1)[::-1]],
                [make_box_ring(4, 0, 5, 1)],
            ],
            (2.5, 0.5),
        ),
        (
            [
                [make_box_ring(0, 0, 3, 1)],
                [make_box_ring(2, 0, 4, 1)],
                [make_box_ring(2.5, 0.2, 2.8, 0.4)],
            ],
            (2, 0.5),
        ),
        ([], (None, None)),
    ],
)
def test_centroid_uses_union_of_polygons(spark, shapes, center):
    boundaries = [boundary(n, None, polygon) for n, polygon in enumerate(shapes)]
    actual = compute_land_centroid(
        create_boundary_df(spark, *boundaries, boundary(-1, "1"))
    ).first()
    assert tuple(actual) == pytest.approx((*center, len(shapes)), abs=1e-4)


def test_boundary_centroid_matches_rasterized_reference(spark, any_data):
    geometries = [
        area["geometry"]
        for area in load_table(any_data, "zip_areas")
        if area["geometry"]
    ]
    vertices = np.array(
        [
            [v["x"], v["y"]]
            for geometry in geometries
            for _, v in iter_vertices(geometry)
        ]
    )
    xs, ys = np.linspace(vertices.min(axis=0), vertices.max(axis=0), 3000).T
    land_mask = np.zeros((len(ys), len(xs)), bool)
    for geometry in geometries:
        inside = np.zeros(land_mask.shape, bool)
        for a, b in (
            edge for rings in geometry for coords in rings for edge in pairwise(coords)
        ):
            for scanline in range(*np.searchsorted(ys, sorted([a["y"], b["y"]]))):
                edge_fraction = (ys[scanline] - a["y"]) / (b["y"] - a["y"])
                inside[scanline] ^= xs < a["x"] + edge_fraction * (b["x"] - a["x"])
        land_mask |= inside
    centroid = np.average(xs, weights=land_mask.sum(axis=0)), np.average(
        ys, weights=land_mask.sum(axis=1)
    )
    actual = geography.boundary_centroid(spark, any_data).first()
    assert tuple(actual) == pytest.approx((*centroid, len(geometries)), abs=1e-5)


def test_choropleth_color_classes_without_period_column(spark):
    boundaries = create_boundary_df(
        spark, *[boundary(n, f"{n}") for n in range(6)], boundary(6, None)
    )
    boundaries = boundaries.withColumnRenamed("zipcode", "code")
    rows = [(0, 10), (1, 19), (2, 20), (3, 70), (4, None), (99, 500), (None, 1)]
    summary = create_small_dataframe(spark, rows, "area int, visits int")
    choropleth = build_choropleth(
        boundaries, summary, "visits", boundary_zip="code", summary_zip="area"
    )
    classes = [
        color
        for _, color in collect_sorted_tuples(choropleth, "boundary_id", "color_class")
    ]
    assert classes == [1, 1, 2, 6, None, None, None]
    single_value_choropleth = build_choropleth(
        boundaries, summary.filter("area = 3"), "visits", "code", "area"
    )
    assert collect_sorted_tuples(
        single_value_choropleth.dropna(subset=["color_class"]), "zipcode", "color_class"
    ) == [("00003", 1)]


def test_geojson_export_matches_choropleth_table(spark, any_data):
    geometries = {
        area["boundary_id"]: area["geometry"]
        for area in load_table(any_data, "zip_areas")
    }
    exported = []
    for row in collect_dicts(geography.geojson_export(spark, any_data)):
        feature, geometry = json.loads(row["feature"]), geometries[row["boundary_id"]]
        polygons = [
            [[[v["x"], v["y"]] for v in r] for r in rings] for rings in geometry or []
        ]
        geometry_type = [None, "Polygon", "MultiPolygon"][min(len(polygons), 2)]
        coordinates = polygons[0] if geometry_type == "Polygon" else polygons
        assert feature["type"] == "Feature"
        assert feature["geometry"] == (
            geometry_type and {"type": geometry_type, "coordinates": coordinates}
        )
        assert (row["geometry_type"], row["vertex_count"]) == (
            geometry_type,
            len([*iter_vertices(geometry)]),
        )
        assert all(row[name] == feature["properties"][name] for name in list(row)[:3])
        exported.append(feature["properties"])
    expected = run_sql("choropleth_table", any_data)
    for row in expected:
        row["period"] = row["period"] and row["period"].isoformat(
            timespec="milliseconds"
        )
    assert_same_rows(exported, expected)

"""Test GeoJSON CRS declarations and attributes using synthetic valid and malformed files."""

import json
from pathlib import Path

import pytest

from kitchenscope.cli import main
from kitchenscope.errors import InputError
from kitchenscope.plans.attributes import summarize_by_attributes
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.queries.geography import boundary_attribute_job, reproject_any_crs
from kitchenscope.schemas import RAW_ROWS_SCHEMA
from tests.helpers import (
    at,
    load_table,
    add_row_seq,
    create_raw_df,
    collect_dicts,
    save_table,
    collect_sorted_tuples,
)

FILE_SCHEMA = "file_id bigint, file_name string, content string"


def make_square_feature(x, y, size=2, **properties):
    corners = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return {
        "properties": properties,
        "geometry": {"type": "Polygon", "coordinates": [corners]},
    }


def make_feature_collection(*features, **members):
    return json.dumps({"type": "FeatureCollection", "features": features, **members})


def save_files_table(output_dir, contents):
    rows = [
        {"file_id": n, "file_name": "a.json", "content": c}
        for n, c in enumerate(contents)
    ]
    return save_table(output_dir, "files", rows, FILE_SCHEMA)


def collect_first_vertices(boundaries_df):
    vertices_df = boundaries_df.selectExpr(
        "boundary_id.file_id", "geometry[0][0][0] AS corner"
    )
    return [tuple(vertex) for _, vertex in collect_sorted_tuples(vertices_df)]


def test_reprojects_all_crs_declaration_formats_and_many_distinct_crs(
    spark, tmp_path, either_size
):
    reference_points = [
        (2263, (984250, 0), (-74, 40 + 10 / 60)),
        (32718, (500000, 5017049.6), (-75, -45)),
        (3857, (10018754.17, 5621521.49), (90, 45)),
        (4326, (3, 4), (3, 4)),
    ]
    cases = [
        (crs, point, lon_lat)
        for epsg_code, point, lon_lat in reference_points
        for crs in (
            f"EPSG:{epsg_code}",
            {"type": "EPSG", "properties": {"code": epsg_code}},
            {
                "type": "name",
                "properties": {"name": f"urn:ogc:def:crs:EPSG::{epsg_code}"},
            },
        )
    ]
    cases += [
        (f"+proj=tmerc +lat_0=9 +lon_0={n / 2}", (0, 0), (n / 2, 9)) for n in range(201)
    ]
    cases.append((None, (5, 6), (5, 6)))
    path = save_files_table(
        tmp_path,
        [
            make_feature_collection(make_square_feature(*point), crs=crs)
            for crs, point, _ in cases
        ],
    )
    expected = [pytest.approx(lon_lat, abs=1e-6) for _, _, lon_lat in cases]
    assert collect_first_vertices(BoundarySource(path).load(spark)) == expected


def test_unknown_crs_raises_or_is_reported_with_unreadable_files(
    spark, tmp_path, caplog
):
    unknown_crs = [
        "site grid",
        {},
        {"type": "link", "properties": {"href": "epsg/2263"}},
        "EPSG:0",
    ]
    unknown_crs.append("+proj=lcc +lat_1=10 +lat_2=-10")
    contents = [
        make_feature_collection(make_square_feature(0, 0), crs=crs)
        for crs in (None, *unknown_crs)
    ] + ["{"] * 30
    path = save_files_table(tmp_path, contents)
    report_path = f"{tmp_path}/report"
    with pytest.raises(InputError, match="unsupported coordinate system"):
        BoundarySource(path).load(spark)
    valid_df = BoundarySource(path, skip_unknown_crs=True).load(spark, report_path)
    assert collect_first_vertices(valid_df) == [(0, 0)]
    status_counts_df = spark.read.parquet(report_path).groupBy("status").count()
    assert collect_sorted_tuples(status_counts_df) == [
        ("ok", 1),
        ("unknown_crs", 5),
        ("unreadable", 30),
    ]
    assert "30 boundary files are unreadable" in caplog.text


PARCELS = make_feature_collection(
    make_square_feature(
        0, 0, ZIP=501, zip="9", neighborhood=None, floors=2.0, boro=3, score="own", id=1
    ),
    make_square_feature(
        1, 0, neighborhood="Quay", floors=7, landmark=True, frontage=1.5, period="old"
    ),
    make_square_feature(8, 8, Neighborhood="Hill", frontage=2),
)
VISITS = [
    {"camis": camis, "inspection_date": day, "longitude": x, "latitude": "1"}
    | {"violation_code": "02A", "boro": "North", "score": "5"}
    for camis, day, x in [
        ("1", "2024-01-05", "0.5"),
        ("2", "2024-01-06", "1.5"),
        ("2", "2024-02-01", "2.5"),
        ("3", "2024-01-07", "5"),
    ]
]


def test_cli_propagates_and_summarizes_by_boundary_property(spark, tmp_path):
    (tmp_path / "x.geojson").write_text(PARCELS)
    raw_path = save_table(tmp_path, "raw", add_row_seq(VISITS), RAW_ROWS_SCHEMA)
    for command in (
        f"clean --in {raw_path} --out {tmp_path}/cleaned --boundaries {tmp_path}/x.geojson",
        f"history --in {tmp_path}/cleaned --out {tmp_path}/history --carry neighborhood",
        f"summary --in {tmp_path}/history --out {tmp_path}/summary --area neighborhood",
    ):
        assert main(command.split()) == 0
    actual = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/summary"), "neighborhood", "period"
    )
    assert actual == [("Quay", at("2024-01-01")), ("Quay", at("2024-02-01"))]


def test_attribute_summary_handles_name_collisions_and_missing_properties(
    spark, tmp_path, either_size
):
    source = BoundarySource(save_files_table(tmp_path, [PARCELS]))
    output_dir = f"{tmp_path}/out"
    attributes = ["neighborhood", "floors", "boro", "land_use"]
    summary_df = summarize_by_attributes(
        create_raw_df(spark, VISITS), source, output_dir, attributes
    )
    january = at("2024-01-01")
    february = at("2024-02-01")
    # The inspection that falls in two parcels counts two violations, so it has the worst index.
    assert collect_sorted_tuples(
        summary_df, "attribute", "area", "period", "mean_hygiene_index"
    ) == [
        ("boro", "3", january, pytest.approx(50)),
        ("floors", "2", january, pytest.approx(50)),
        ("floors", "7", february, 0),
        ("neighborhood", "Quay", january, pytest.approx(100)),
        ("neighborhood", "Quay", february, 0),
    ]
    first_visit_df = spark.read.parquet(f"{output_dir}/cleaned.parquet").filter(
        "camis = '1'"
    )
    columns = (
        "zipcode",
        "boundary_ZIP",
        "boundary_zip_2",
        "boro",
        "boundary_boro",
        "boundary_score",
    )
    assert collect_sorted_tuples(first_visit_df, *columns) == [
        ("00501", 501, "9", "North", 3, "own")
    ]
    json_lines = "".join(
        file.read_text() for file in Path(output_dir, "features").glob("part-*")
    )
    features = [json.loads(line)["properties"] for line in json_lines.splitlines()]
    [quay_properties] = [
        properties for properties in features if properties["boundary_id"] == "0/1"
    ]
    expected = {
        "floors": 7,
        "landmark": True,
        "boundary_period": "old",
        "inspections": 1,
    }
    assert len(features) == 3 and quay_properties.items() >= expected.items()
    assert quay_properties["period"].startswith("2024-02-01")
    assert not any(isinstance(value, dict) for value in quay_properties.values())


def test_reprojects_and_summarizes_sample_parcels(spark, small_data):
    vertices = collect_dicts(reproject_any_crs(spark, small_data))
    assert all(
        abs(row["longitude"]) <= 180 and abs(row["latitude"]) <= 90 for row in vertices
    )
    files = load_table(small_data, "parcel_files")
    assert len({row["file_id"] for row in vertices}) > len(files) / 2
    summary_df = boundary_attribute_job(spark, small_data)
    assert len(collect_sorted_tuples(summary_df.select("attribute").distinct())) == 3

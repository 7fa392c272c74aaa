"""Tests for the number of table scans each job performs. All data is synthetic."""

import pytest

from kitchenscope.operators.cleaning import clean
from kitchenscope.operators.history import build_inspections
from kitchenscope.operators.spatial import index_boundaries
from kitchenscope.plans.history import score_history, write_history
from tests.helpers import (
    assert_same_rows,
    boundary,
    create_boundary_df,
    make_box_ring,
    create_raw_df,
    ring,
    work_done,
)

VISITS = [
    {
        "camis": str(n % 7),
        "inspection_date": f"2024-01-{n + 1:02d}",
        "score": str(n % 3),
    }
    for n in range(30)
]
UNSCORED_ROWS = [
    {"camis": "1", "inspection_date": "2024-02-01", "violation_code": "04L"}
]
NULL_KEY_ROWS = [
    {},
    {"camis": "1", "score": "99"},
    {"inspection_date": "2024-01-01", "score": "-5"},
]


def test_boundary_index_size_is_computed_without_rescan(spark):
    zigzag = ring((0, 0), *[(2 + y % 2, y) for y in range(100)], (0, 99))
    with work_done(spark) as metrics:
        grid = index_boundaries(
            create_boundary_df(spark, boundary(1, "10001", [zigzag]))
        )
    assert metrics["rows_read"] < grid.cells.count() < grid.size_in_bytes


def test_index_size_excludes_boundaries_without_id_or_geometry(spark):
    def get_index_size(*boundaries):
        return index_boundaries(create_boundary_df(spark, *boundaries)).size_in_bytes

    square = [make_box_ring(0, 0, 1, 1)]
    assert (
        get_index_size()
        == get_index_size(boundary(1, "10001"), boundary(None, "10001", square))
        == 0
    )
    assert (
        0
        < get_index_size(boundary(1, None, square))
        < get_index_size(*[boundary(1, None, square)] * 2)
    )


def test_write_history_needs_no_extra_scan_for_hygiene_index_range(spark, tmp_path):
    clean(create_raw_df(spark, VISITS)).write.parquet(f"{tmp_path}/cleaned")
    with work_done(spark) as metrics:
        write_history(spark.read.parquet(f"{tmp_path}/cleaned"), f"{tmp_path}/history")
    # Six scans: aggregation, median and ranges, hot key detection, sequencing, sort sampling, sort.
    assert metrics["rows_read"] == 6 * len(VISITS)


@pytest.mark.parametrize(
    "records",
    [[], NULL_KEY_ROWS, UNSCORED_ROWS, VISITS * 2 + UNSCORED_ROWS + NULL_KEY_ROWS],
)
def test_write_history_matches_score_history(spark, tmp_path, records, either_size):
    cleaned_df = clean(create_raw_df(spark, records))
    actual = write_history(cleaned_df, f"{tmp_path}/history")
    expected = score_history(build_inspections(cleaned_df))
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected, tolerance=0)

"""Tests that reports match hand-calculated results on a small set of synthetic inspections.

Every inspection has one violation and none is critical. The scores range from 0 to 100, so each
inspection's hygiene index equals its score.
"""

import pytest

from kitchenscope.queries import areas, findings, geography, history, refresh
from kitchenscope.schemas import PULLED_ROWS_SCHEMA, RAW_ROWS_SCHEMA
from tests.helpers import (
    BOUNDARY_SCHEMA,
    assert_same_rows,
    at,
    boundary,
    make_box_ring,
    add_row_seq,
    save_table,
)

FIELDS = "camis inspection_date score grade action zipcode violation_code longitude phone".split()
VISITS = [
    ("a", "1900-01-01", "0", None, None, "1", "01", None, None),
    ("a", "2023-01-10 12:00:00", "20", "A", "fine", "1", "02", "1", "555-010-0001"),
    ("a", "2023-01-20", "100", "C", "Closed", "1", "02", "3", None),
    ("a", "2023-01-20 18:00:00", "60", "P", "not closed", "1", "03", "5", None),
    ("a", "2023-07-01", "20", "A", "re-opened", "1", "02", "9", None),
    ("b", "2023-01-05", "30", "A", None, "2", "02", "3", "5550100001"),
    ("b", "2024-01-05", "50", "B", "re-closed", "2", "04", "5", None),
    ("c", "2023-07-02", "10", None, None, "3", "04", None, "0000000000"),
    ("c", "2023-07-04", "10", "B", None, "3", "04", None, "0000000000"),
    ("c", "2024-02-01", "40", "B", None, None, "04", "1", None),
]
ARCHIVE_SCHEMA = (
    "row_seq bigint, camis string, postal_code string, inspection_date string, action string, "
    "violation_description string, score string, grade string"
)


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Run a query on the synthetic tables and compare selected columns with the expected rows."""
    data_dir = tmp_path_factory.mktemp("worked")
    rows = [
        dict(zip(FIELDS, values)) | {"latitude": "1", "building": "7"}
        for values in VISITS
    ]
    save_table(data_dir, "inspection_rows", add_row_seq(rows), RAW_ROWS_SCHEMA)
    archive_defaults = {
        "camis": "b",
        "postal_code": "9",
        "violation_description": "Dust",
    }
    archive_rows = [
        archive_defaults | {"inspection_date": "1/5/2023", "score": "999"},
        archive_defaults | {"inspection_date": "12/31/2022", "score": "200"},
    ]
    save_table(data_dir, "archive_rows", add_row_seq(archive_rows), ARCHIVE_SCHEMA)
    first_pull = {"pulled_at": at("2025-01-02")}
    last_pull = {"pulled_at": at("2025-01-09")}
    refresh_rows = [
        rows[1] | first_pull | {"score": "77"},
        rows[1] | last_pull,
        rows[7] | last_pull | {"grade": "Z"},
    ]
    refresh_rows = add_row_seq([*refresh_rows, rows[0] | first_pull | {"camis": "d"}])
    save_table(
        data_dir, "refresh_rows", refresh_rows + refresh_rows[1:2], PULLED_ROWS_SCHEMA
    )
    boundaries = [
        boundary(1, "1", [make_box_ring(0, 0, 2, 2)]),
        boundary(2, "2", [make_box_ring(0, 0, 4, 2)], neighborhood="West"),
        boundary(3, "3", [make_box_ring(2, 0, 6, 2)], neighborhood="East"),
    ]
    save_table(data_dir, "zip_areas", boundaries, BOUNDARY_SCHEMA)

    def assert_query_result(query, columns, expected, condition="true"):
        actual_df = (
            query(spark, str(data_dir)).filter(condition).select(columns.split())
        )
        assert_same_rows(
            actual_df, [dict(zip(actual_df.columns, row)) for row in expected], 1e-6
        )

    return assert_query_result


def test_closure_episodes(check):
    expected = [
        ("a", at("2023-01-20"), 2, 100.0, at("2023-07-01"), 20.0, 162),
        ("b", at("2024-01-05"), 1, 50.0, None, None, None),
    ]
    check(history.closure_episodes, "*", expected)


def test_grades_in_force(check):
    q1_2023 = at("2023-01-01")
    q3_2023 = at("2023-07-01")
    q1_2024 = at("2024-01-01")
    expected = [
        ("00001", q1_2023, 0, 0, 1),
        ("00001", q3_2023, 1, 0, 0),
        ("00001", q1_2024, 1, 0, 0),
        ("00002", q1_2023, 1, 0, 0),
        ("00002", q3_2023, 1, 0, 0),
        ("00002", q1_2024, 0, 1, 0),
        ("00003", q3_2023, 0, 1, 0),
    ]
    check(findings.grades_in_force, "*", expected)


def test_grade_transitions(check):
    expected = [
        ("A", "B", 1, 1, 0.5, 365.0),
        ("A", "C", 1, 1, 0.5, 9.0),
        ("B", "B", 1, 1, 1.0, 212.0),
        ("C", "A", 1, 1, 1.0, 162.0),
    ]
    check(findings.grade_transitions, "*", expected)


def test_grade_risk_by_zip(check):
    expected = [
        ("00001", 3, 2, 0.0, 20.0, 1.0),
        ("00002", 2, 1, 0.0, 30.0, 1.0),
        ("00003", 1, 0, None, None, None),
    ]
    check(findings.grade_risk_by_zip, "*", expected)


def test_repeat_violations(check):
    expected = [
        ("01", 1, 1, 0, 0.0),
        ("02", 4, 3, 1, 1 / 3),
        ("03", 1, 1, 0, 0.0),
        ("04", 4, 2, 2, 1.0),
    ]
    check(findings.repeat_violations, "*", expected)


def test_reinspection_intervals(check):
    expected = [
        ("00001", "A", 1, 9.0, 9.0, 9),
        ("00001", "C", 1, 0.0, 0.0, 0),
        ("00001", "P", 1, 161.0, 161.0, 161),
        ("00002", "A", 1, 365.0, 365.0, 365),
        ("00003", None, 1, 2.0, 2.0, 2),
    ]
    check(history.reinspection_intervals, "*", expected)


def test_all_zip_series(check):
    expected = [
        ("00001", at("1900-01-01"), 1, 1, 0.0, 1, 0.0, None),
        ("00001", at("2023-01-01"), 2, 3, 60.0, 3, 60.0, None),
        ("00001", at("2023-07-01"), 3, 1, 20.0, 4, 50.0, None),
        ("00002", at("2023-01-01"), 1, 1, 30.0, 1, 30.0, None),
        ("00002", at("2024-01-01"), 2, 1, 50.0, 1, 50.0, 30.0),
        ("00003", at("2023-07-01"), 1, 2, 10.0, 2, 10.0, None),
    ]
    check(areas.all_zip_series, "*", expected)


def test_combined_history(check):
    """The feed overrides the archived score of 999; the new maximum of 200 halves every index."""
    expected = [
        ("archive", "00009", 1, None, 100.0),
        ("feed", "00002", 2, 5, 15.0),
        ("feed", "00002", 3, 365, 25.0),
    ]
    columns = "source zipcode inspection_number days_since_prev hygiene_index"
    check(history.combined_history, columns, expected, "camis = 'b'")


def test_index_weight_sensitivity(check):
    by_score = [("00001", 5, 40.0, 1), ("00002", 2, 40.0, 1), ("00003", 2, 10.0, 3)]
    expected = [
        (name, *row) for name in ("default", "equal", "score_only") for row in by_score
    ]
    expected += [
        ("critical_only", zipcode, count, 0.0, 1) for zipcode, count, _, _ in by_score
    ]
    check(areas.index_weight_sensitivity, "*", expected)


def test_refresh_change_report(check):
    expected = [
        ("a", at("2023-01-10 12:00"), "same", 1, 1, 0, 0, 20.0, 20.0, "A", "A"),
        ("c", at("2023-07-02"), "changed", 1, 1, 0, 0, 10.0, 10.0, None, "Z"),
        ("d", at("1900-01-01"), "new", None, 1, None, 0, None, 0.0, None, None),
    ]
    check(refresh.refresh_change_report, "*", expected)


def test_neighborhood_summary(check):
    """Overlaps resolve to the first named boundary; double counting would change every index."""
    expected = [
        ("East", at("2023-01-01"), 60.0, 60.0, 1, 1, 60.0, 0.0, 1.0),
        ("East", at("2024-01-01"), 50.0, 50.0, 1, 1, 50.0, 0.0, 1.0),
        ("West", at("2023-01-01"), 50.0, 30.0, 3, 2, 50.0, 0.0, 1 / 3),
        ("West", at("2024-01-01"), 40.0, 40.0, 1, 1, 40.0, 0.0, 0.0),
    ]
    check(geography.neighborhood_summary, "*", expected)


def test_linked_history(check):
    expected = [
        ("a", "a", 1, None),
        ("a", "b", 2, 44929),
        ("a", "a", 3, 5),
        ("a", "a", 4, 9),
        ("a", "a", 5, 0),
        ("a", "a", 6, 161),
        ("a", "b", 7, 188),
        ("c", "c", 1, None),
        ("c", "c", 2, 2),
        ("c", "c", 3, 212),
    ]
    check(
        history.linked_history,
        "group_camis camis inspection_number days_since_prev",
        expected,
    )

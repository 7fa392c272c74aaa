"""Test cleaning, history, the hygiene index and summaries against hand-computed results."""

import numpy as np
import pytest

from kitchenscope.errors import InputError
from kitchenscope.operators.cleaning import CleaningRules, clean
from kitchenscope.operators.history import build_history, aggregate_inspections
from kitchenscope.operators.scoring import (
    IndexScale,
    Weights,
    add_hygiene_index,
    fit_scale,
    compute_scaling_statistics,
)
from kitchenscope.operators.series import (
    get_area_series,
    distinct_areas,
    latest_per_area,
)
from kitchenscope.operators.summaries import summarize_by_area
from kitchenscope.plans.history import write_history
from kitchenscope.plans.outputs import write_summary
from kitchenscope.queries.inputs import load_cleaned_rows
from kitchenscope.sources.csv_files import read_csv
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import (
    at,
    load_table,
    create_raw_df,
    collect_dicts,
    collect_sorted_tuples,
)

WORKED_EXAMPLE = """\
 camis ,inspection_date,zipcode,score,grade,violation_code,violation_description,action
100,2023-01-10,10001,,,04K,Evidence of RODENTS,Violations cited
100,1/10/2023,10001,20, b ,10F,Non-critical surface,Violations cited
100,2023-03-11,10001,10,A,10B,Plumbing,Violations cited
100,2023-03-31,10001,0,A,,,No violations
200,2023-01-20,10001-1234,40,C,04M,Live roaches,Establishment Closed
200,2023-01-20,10001-1234,35,C,05A,Sewage backup,Establishment Closed
200,2023-01-20,10001-1234,45,C,04M,One roach,Establishment Closed
200,2023-02-19,10001-1234,abc,N/a,05F,No hot water,
300,2023-01-05,501,12,N/A,08A,Pest harborage,Establishment re-closed
300,not a date,501,7,A,10B,Plumbing,Violations cited
400,2023-02-01,,30,C,02B,Improper holding,Violations cited
"""

COMPONENT_SCHEMA = "score double, critical_violations bigint, violation_count bigint"


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-4) for row in rows]


@pytest.fixture(scope="module")
def worked_history(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("worked")
    (tmp_dir / "raw.csv").write_text(WORKED_EXAMPLE)
    return write_history(
        clean(read_csv(spark, f"{tmp_dir}/raw.csv")), f"{tmp_dir}/history"
    )


def test_history_matches_worked_example(worked_history):
    columns = [
        "camis",
        "inspection_number",
        "zipcode",
        "violation_count",
        "critical_violations",
    ]
    columns += ["score", "grade", "days_since_prev", "score_filled", "hygiene_index"]
    assert collect_sorted_tuples(worked_history, *columns) == approx_rows(
        [
            ("100", 1, "10001", 2, 2, 20, "B", None, 20, 76.6667),
            ("100", 2, "10001", 1, 0, 10, "A", 60, 10, 13.3333),
            ("100", 3, "10001", 0, 0, 0, "A", 20, 0, 0),
            ("200", 1, "10001", 3, 2, 40, "C", None, 40, 100),
            ("200", 2, "10001", 1, 1, None, "NOT APPLICABLE", 30, 16, 44.3333),
            ("300", 1, "00501", 1, 0, 12, None, None, 12, 15.3333),
            ("400", 1, None, 1, 1, 30, "C", None, 30, 58.3333),
        ]
    )


def test_summary_and_series_match_worked_example(worked_history, tmp_path):
    summary = write_summary(worked_history, str(tmp_path))
    monthly_rows = [
        (zipcode, period.month, *rest)
        for zipcode, period, *rest in collect_sorted_tuples(summary)
    ]
    assert monthly_rows == approx_rows(
        [
            ("00501", 1, 15.3333, 15.3333, 1, 1, 12, 0, 1),
            ("10001", 1, 88.3333, 88.3333, 2, 2, 30, 2, 0.5),
            ("10001", 2, 44.3333, 44.3333, 1, 1, None, 1, 0),
            ("10001", 3, 6.6667, 6.6667, 2, 1, 5, 0, 0),
        ]
    )
    latest = collect_sorted_tuples(latest_per_area(summary), "zipcode", "period")
    assert latest == [("00501", at("2023-01-01")), ("10001", at("2023-03-01"))]
    assert collect_sorted_tuples(distinct_areas(summary)) == [("00501",), ("10001",)]
    assert collect_sorted_tuples(get_area_series(summary), "zipcode", "position") == [
        ("00501", 1)
    ]
    series = get_area_series(summary, "10001", "inspections")
    assert collect_sorted_tuples(series, "position", "inspections") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_summary_supports_custom_area_date_and_frequency(worked_history):
    history = worked_history.selectExpr(
        "*", "cast(prev_inspection_date AS string) AS before"
    )
    summary = summarize_by_area(history, area="camis", date="before", frequency="Q")
    actual = collect_sorted_tuples(summary, "camis", "period", "inspections")
    assert actual == [("100", at("2023-01-01"), 2), ("200", at("2023-01-01"), 1)]


def test_history_files_are_ordered_by_id_and_date(
    spark, small_data, tmp_path, as_if_huge
):
    write_history(load_cleaned_rows(spark, small_data), f"{tmp_path}/history.parquet")
    keys = [
        (row["camis"], row["inspection_date"])
        for row in load_table(tmp_path, "history")
    ]
    assert keys and keys == sorted(keys)


def test_cleaning_adapts_to_input_schema(spark):
    schema = "`CAMIS` string, `postal_code ` string, `a.b` string, score double"
    cleaned = clean(create_small_dataframe(spark, [("7", "501", "NULL", 3.0)], schema))
    assert collect_dicts(cleaned) == [
        {
            "CAMIS_": "7",
            "postal_code": "501",
            "a.b": None,
            "score": 3.0,
            "RAW_score": 3.0,
            "camis": "",
            "violation_description": "",
            "is_critical_description": False,
            "zipcode": "00501",
        }
    ]


def test_null_markers_and_keywords_are_configurable(spark):
    raw = create_raw_df(
        spark, [{"camis": "?", "grade": "N/A", "violation_description": "Mould"}]
    )
    cleaned = clean(raw, CleaningRules(missing_markers=["?"], keywords=["mould"]))
    actual = collect_sorted_tuples(cleaned, "camis", "grade", "is_critical_description")
    assert actual == [(None, "NOT APPLICABLE", True)]


def test_history_reports_all_missing_columns(spark):
    cleaned = clean(create_raw_df(spark, [])).drop("score", "action")
    with pytest.raises(InputError, match="missing columns: permit, score, action"):
        build_history(cleaned, entity="permit")


def test_history_supports_custom_entity_and_date_columns(spark):
    dates = ["2023-01-01 23:00:00", "2023-01-02 01:00:00", "1/5/2023", "junk"]
    cleaned = clean(
        create_raw_df(spark, [{"dba": "Deli", "record_date": date} for date in dates])
    )
    history = build_history(cleaned.drop("zipcode"), entity="dba", date="record_date")
    actual = collect_sorted_tuples(
        history, "dba", "inspection_number", "days_since_prev", "zipcode"
    )
    assert actual == [
        ("Deli", 1, None, None),
        ("Deli", 2, 0, None),
        ("Deli", 3, 2, None),
    ]


def test_aggregation_falls_back_to_minimum_without_row_seq(spark):
    rows = [
        {"camis": "1", "inspection_date": "2023-01-01", "score": s}
        for s in ("9", None, "4")
    ]
    cleaned = clean(create_raw_df(spark, rows))
    assert aggregate_inspections(cleaned).first().score == 9
    assert aggregate_inspections(cleaned.drop("row_seq")).first().score == 4


@pytest.mark.parametrize(
    ("inspections", "indexes"),
    [
        ([], []),
        ([(5.0, 1, 2)], [0]),
        ([(None, 0, 1), (None, 3, 4)], [None, None]),
        ([(-4.0, 1, 1), (6.0, 1, 1), (None, 1, 1)], [0, 50, 100]),
        ([(1.0, None, 2), (1.0, 2, 2), (1.0, 4, 2)], [0, 50, 100]),
    ],
)
def test_hygiene_index_edge_cases(spark, inspections, indexes):
    scored = add_hygiene_index(
        create_small_dataframe(spark, inspections, COMPONENT_SCHEMA)
    )
    assert [
        index for (index,) in collect_sorted_tuples(scored, "hygiene_index")
    ] == pytest.approx(indexes)


def test_median_of_distinct_scores_matches_numpy(spark, either_size):
    scores = np.random.default_rng(5).normal(size=2000) ** 3
    df = create_small_dataframe(
        spark, [(score, 0, 0) for score in scores], COMPONENT_SCHEMA
    )
    assert fit_scale(df).median_score == pytest.approx(np.median(scores), 1e-12, 0)


def test_saved_scale_scores_new_rows_without_clipping(spark, tmp_path):
    fitted = fit_scale(
        create_small_dataframe(spark, [(0.0, 0, 0), (10.0, 5, 5)], COMPONENT_SCHEMA),
        Weights(2, 0, 0),
    )
    fitted.save(spark, f"{tmp_path}/scale.json")
    loaded = IndexScale.load(spark, f"{tmp_path}/scale.json")
    assert loaded == fitted
    scored = loaded.apply(
        create_small_dataframe(
            spark, [(-10.0, 9, 9), (None, 9, 9), (30.0, 0, 0)], COMPONENT_SCHEMA
        )
    )
    assert collect_sorted_tuples(scored, "hygiene_index") == approx_rows(
        [(-100,), (50,), (300,)]
    )


def test_scaling_statistics_include_all_components_for_empty_input(spark):
    statistics = compute_scaling_statistics(
        add_hygiene_index(create_small_dataframe(spark, [], COMPONENT_SCHEMA))
    )
    assert [row[1:] for row in collect_sorted_tuples(statistics)] == [
        (0, 0, None, None, None)
    ] * 4

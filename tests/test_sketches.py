"""Tests that approximate summaries stay within their error bounds of the exact values."""

import math

import pandas as pd
import pytest

from kitchenscope.operators.sketches import (
    PERCENTILES,
    approximate_area_summary,
    rolling_coverage,
)
from kitchenscope.queries import areas
from tests.helpers import assert_same_rows, collect_dicts, run_sql


def assert_near_rank(value, values, quantile, tolerance):
    sorted_values, size = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - tolerance) * size))
    max_rank = min(size, math.ceil((quantile + tolerance) * size) + 1)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= value
        <= sorted_values[max_rank - 1] + 1e-9
    )


@pytest.fixture
def history(any_data):
    pdf = pd.DataFrame(run_sql("scored_history", any_data))
    return pdf.assign(period=pdf["inspection_date"].dt.to_period("M").dt.to_timestamp())


def test_approximate_summary(spark, any_data, history):
    actual = collect_dicts(areas.approx_zip_summary(spark, any_data))
    expected = run_sql("zip_period_summary", any_data)
    groups = history.groupby(["zipcode", "period"])
    for row in [*actual, *expected]:
        group = groups.get_group((row["zipcode"], pd.Timestamp(row["period"])))
        assert_near_rank(
            row.pop("median_hygiene_index"), group["hygiene_index"], 0.5, 0.01
        )
        assert row.pop("unique_establishments") == group["camis"].nunique()
    assert_same_rows(actual, expected)


def test_yearly_percentiles(spark, any_data, history):
    hygiene_by_year = history.groupby(history["inspection_date"].dt.year)[
        "hygiene_index"
    ]
    actual = collect_dicts(areas.approx_index_quantiles(spark, any_data))
    assert len(actual) == len(hygiene_by_year) * len(PERCENTILES)
    for row in actual:
        values = hygiene_by_year.get_group(row["year"])
        assert row["inspections"] == len(values)
        assert_near_rank(row["quantile_value"], values, row["percent"] / 100, 0.005)


def test_rolling_coverage(spark, any_data, history):
    expected = []
    for zipcode, group in history.groupby("zipcode"):
        for period in group["period"].unique():
            window = group[
                group["period"].between(period - pd.DateOffset(months=11), period)
            ]
            counts = {
                "inspections": len(window),
                "establishments": window["camis"].nunique(),
            }
            expected.append(
                {"zipcode": zipcode, "period": period.to_pydatetime(), **counts}
            )
    assert_same_rows(areas.approx_rolling_establishments(spark, any_data), expected)


def test_accuracy_when_groups_far_exceed_sketch_size(spark):
    scored_df = spark.range(600_000).selectExpr(
        "'00001' AS zipcode",
        "cast(id % 200001 AS string) AS camis",
        "make_timestamp_ntz(2024, 1 + id div 200000, 1, 0, 0, 0) AS inspection_date",
        "(id * 7919 % 200000) / 2000 AS hygiene_index",
        "1 AS score",
        "0 AS critical_violations",
        "'' AS action",
    )
    for row in approximate_area_summary(scored_df).collect():
        assert row.median_hygiene_index == pytest.approx(50, abs=0.2)
        assert row.unique_establishments == pytest.approx(200_000, rel=0.04)
    counts = [row.establishments for row in rolling_coverage(scored_df).collect()]
    assert counts == pytest.approx([200_000] * 3, rel=0.04)

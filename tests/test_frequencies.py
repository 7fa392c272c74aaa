"""Test multi-frequency summaries against a pure Python reference, using synthetic rows."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median

import pytest

from kitchenscope.errors import InputError
from kitchenscope.operators.skew import HOT_KEY_SETTING
from kitchenscope.operators.summaries import (
    MEASURES,
    summarize_by_area,
    summarize_by_frequency,
)
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize
from tests.helpers import assert_same_rows, at, spark_settings, work_done

SCORED_SCHEMA = (
    "zipcode string, inspection_date timestamp_ntz, camis string, hygiene_index double, "
    "score double, critical_violations bigint, action string"
)

EDGE_CASE_ROWS = [
    (None, at("2021-01-01"), "1", 5.0, 1.0, 0, "Closed"),
    ("10001", None, "1", 5.0, 1.0, 0, "not closed"),
    ("10001", None, None, 6.0, None, 1, ""),
    ("", at("1900-01-01"), None, None, None, None, None),
    ("10001", at("2020-12-31T23:59:59"), "1", 1.0, 1.0, 0, None),
    ("10001", at("2021-01-03T23:59:59"), "1", 2.0, 1.0, 0, None),
] * 2


def inspections(count):
    """Generate inspections spanning two year boundaries, skewed toward one ZIP and one month."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["10001"] * 6 + ["10002", "10003"]),
            at("2020-12-01")
            + timedelta(hours=rng.randrange(rng.choice([900, 10_000]))),
            str(rng.randrange(count // 8)),
            rng.choice([None, 50.0, rng.random() * 100]),
            rng.choice([None, 7.0, 12.0]),
            rng.randrange(3),
            rng.choice([None, "Re-CLOSED", "Violations were cited"]),
        )
        for _ in range(count)
    ]


def get_period_starts(timestamp):
    if timestamp is None:
        return dict.fromkeys("hDWMQY")
    hour = timestamp.replace(minute=0, second=0)
    day = hour.replace(hour=0)
    month = day.replace(day=1)
    quarter = month.replace(month=(month.month - 1) // 3 * 3 + 1)
    starts = (
        hour,
        day,
        day - timedelta(day.weekday()),
        month,
        quarter,
        month.replace(month=1),
    )
    return dict(zip("hDWMQY", starts, strict=True))


def expected_summary(rows, frequencies="hDWMQY", area_col="zipcode"):
    groups = defaultdict(list)
    for zipcode, timestamp, *values in rows:
        for frequency, period in get_period_starts(timestamp).items():
            if zipcode is not None and frequency in frequencies:
                groups[frequency, zipcode, period].append(values)
    columns = "frequency", area_col, "period", *MEASURES
    return [
        dict(zip(columns, (*key, *measures(group)))) for key, group in groups.items()
    ]


def measures(group):
    ids, indexes, scores, critical_counts, actions = (
        [value for value in column if value is not None] for column in zip(*group)
    )
    return (
        fmean(indexes) if indexes else None,
        median(indexes) if indexes else None,
        len(group),
        len(set(ids)),
        fmean(scores) if scores else None,
        fmean(critical_counts) if critical_counts else None,
        sum("closed" in action.lower() for action in actions) / len(group),
    )


# Hot keys at each threshold: none, some years, some years and months, and nearly all groups.
@pytest.mark.parametrize("limit", [10_000, 300, 100, 1])
def test_results_are_independent_of_hot_key_threshold(spark, limit):
    rows = inspections(800) + EDGE_CASE_ROWS
    with spark_settings(spark, {HOT_KEY_SETTING: limit}):
        summary = summarize_by_frequency(
            create_small_dataframe(spark, rows, SCORED_SCHEMA)
        )
        assert_same_rows(summary, expected_summary(rows))


@pytest.mark.parametrize("frequencies", ["W", "YhY"])
def test_supports_custom_frequencies_and_area_column(spark, frequencies):
    rows = inspections(80) + EDGE_CASE_ROWS
    scored = create_small_dataframe(spark, rows, SCORED_SCHEMA).withColumnRenamed(
        "zipcode", "size"
    )
    summary = summarize_by_frequency(scored, list(frequencies), "size")
    assert_same_rows(summary, expected_summary(rows, frequencies, "size"))


def test_empty_input_returns_empty_summary(spark):
    scored = create_small_dataframe(spark, [], SCORED_SCHEMA)
    summary = summarize_by_frequency(scored)
    assert summary.dtypes == [
        ("frequency", "string"),
        *summarize_by_area(scored).dtypes,
    ]
    assert summary.collect() == []


def test_rejects_unknown_frequency(spark):
    with pytest.raises(InputError, match="unknown frequency 'min'"):
        summarize_by_frequency(
            create_small_dataframe(spark, [], SCORED_SCHEMA), ["M", "min"]
        )


def test_six_frequencies_shuffle_fewer_bytes_than_daily_summary(spark):
    scored = materialize(
        create_small_dataframe(spark, inspections(10_000), SCORED_SCHEMA)
    )
    with work_done(spark) as daily_metrics:
        summarize_by_area(scored, frequency="D").collect()
    with work_done(spark) as multi_frequency_metrics:
        summarize_by_frequency(scored).collect()
    assert multi_frequency_metrics["bytes_shuffled"] < daily_metrics["bytes_shuffled"]

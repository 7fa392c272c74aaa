"""Test column expressions on hand-picked values. Malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.dates import (
    FREQUENCIES,
    days_between,
    parse_date,
    period_start,
)
from kitchenscope.functions.distributions import (
    normal_tail,
    student_t_critical_value,
    student_t_p_value,
)
from kitchenscope.functions.text import (
    CRITICAL_KEYWORDS,
    is_closure,
    contains_any_keyword,
    normalize_grade,
    normalize_zip,
    parse_number,
)
from tests.helpers import at, evaluate_column_function


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_parse_date_accepts_supported_formats(spark):
    cases = {
        "2023-01-05T00:00:00.000": at("2023-01-05"),
        "2023-01-05": at("2023-01-05"),
        "2023-01-05 14:30:00": at("2023-01-05 14:30"),
        "2023-01-05 14:30:00.250": at("2023-01-05 14:30:00.250"),
        "01/15/2023": at("2023-01-15"),
        "1/5/2023": at("2023-01-05"),
        "1900-01-01": at("1900-01-01"),
        "2023-03-12T02:30:00": at("2023-03-12 02:30"),
    }
    assert_column_results(spark, parse_date, cases)


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "44197",
        "2021-06",
        "2023-02-30",
        "13/45/2021",
        "0000-01-01",
        "2023-1-5",
    ]
    texts += [
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05 24:00:00",
        "2023-01-05T10:00",
        "1/5/23",
    ]
    assert_column_results(spark, parse_date, dict.fromkeys(texts))


def test_custom_date_formats_ignore_time_zone(spark):
    cases = {
        "12.03.2023 02:30": at("2023-03-12 02:30"),
        "1/5/2023": at("2023-01-05"),
        "?": None,
    }
    assert_column_results(
        spark, lambda col: parse_date(col, ["dd.MM.yyyy HH:mm"]), cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        " 12 ": 12,
        "+12": 12,
        "12.5": 12.5,
        "12e0": 12,
        "-1": -1,
        ".5": 0.5,
        "7.": 7,
    }
    invalid = [
        None,
        "",
        ".",
        "12d",
        "7f",
        "inf",
        "NaN",
        "1e999",
        "1,5",
        "0x10",
        "1 2",
        "pending",
    ]
    assert_column_results(spark, parse_number, cases | dict.fromkeys(invalid))


def test_normalize_grade(spark):
    cases = {
        " b ": "B",
        "A\t": "A",
        "c\xa0": "C",
        " n/a": "NOT APPLICABLE",
        " ": "",
        None: None,
    }
    assert_column_results(
        spark,
        normalize_grade,
        cases | {"Not Yet Graded": "NOT YET GRADED", "N/AB": "N/AB"},
    )


def test_normalize_zip_truncates_and_pads_without_validating(spark):
    cases = {
        "501": "00501",
        "10001-1234": "10001",
        "21301.0": "21301",
        " 21301": " 2130",
    }
    assert_column_results(spark, normalize_zip, cases | {"TBD": "00TBD", None: None})
    assert_column_results(spark, normalize_zip, {418: "00418"}, "int")


def test_keywords_match_inside_words_and_at_the_end_of_long_texts(spark):
    critical = [
        "Evidence of RODENTS",
        "Non-critical surface",
        "enclosure",
        "é " * 40_000 + "Risk",
    ]
    non_critical = ["One roach", "no  hot water", "", None]
    cases = dict.fromkeys(critical, True) | dict.fromkeys(non_critical, False)
    assert_column_results(
        spark, lambda col: contains_any_keyword(col, CRITICAL_KEYWORDS), cases
    )


def test_keyword_matching_is_literal_and_case_insensitive(spark):
    cases = {"a.c": True, "abc": False, "café": True}
    assert_column_results(
        spark, lambda col: contains_any_keyword(col, ["A.C", "CAFÉ"]), cases
    )
    assert_column_results(
        spark, lambda col: contains_any_keyword(col, []), {"risk": False}
    )


def test_is_closure(spark):
    cases = {
        "Premises CLOSED": True,
        "re-closed": True,
        "not closed": True,
        "re-opened": False,
    }
    assert_column_results(spark, is_closure, cases | {None: False})


def test_period_start_for_each_frequency(spark):
    def build_period_starts(col):
        return F.array(*[period_start(col, frequency) for frequency in FREQUENCIES])

    timestamps = [at("2023-03-12 02:30"), at("2021-01-02 23:59:59")]
    actual = evaluate_column_function(
        spark, build_period_starts, timestamps, "timestamp_ntz"
    )
    assert actual == [
        [
            at(f"2023-{day}")
            for day in ("03-12 02:00", "03-12", "03-06", "03-01", "01-01", "01-01")
        ],
        [
            at("2021-01-02 23:00"),
            at("2021-01-02"),
            at("2020-12-28"),
            *[at("2021-01-01")] * 3,
        ],
    ]


def test_period_start_rejects_unknown_frequency(spark):
    with pytest.raises(InputError, match="unknown frequency 'm'"):
        period_start(F.col("moment"), "m")


def test_days_between_counts_full_wall_clock_days_across_dst(spark):
    start = F.lit("2023-03-11 23:00:00").cast("timestamp_ntz")
    cases = {
        at("2023-03-12 01:00"): 0,
        at("2023-03-12 22:59"): 0,
        at("2023-03-12 23:00"): 1,
    }
    assert_column_results(
        spark,
        lambda end: days_between(start, end),
        cases | {None: None},
        "timestamp_ntz",
    )


def test_normal_tail_matches_erfc(spark):
    values = [0.0, 1e-9, 1e-4, 2e-4, -0.01, *[step / 7 for step in range(1, 50)], 1e200]
    expected = [math.erfc(abs(value) / math.sqrt(2)) for value in values]
    assert evaluate_column_function(
        spark, normal_tail, values, "double"
    ) == pytest.approx(expected, 1e-11, 0)


@pytest.mark.parametrize("statistic", [0, 0.01, 0.7, -2.5, 40, 3000])
def test_student_t_p_value_matches_closed_forms(statistic):
    abs_t = abs(statistic)
    assert student_t_p_value(statistic, 1) == pytest.approx(
        1 - 2 * math.atan(abs_t) / math.pi, 1e-10
    )
    assert student_t_p_value(statistic, 2) == pytest.approx(
        1 - abs_t / math.sqrt(2 + abs_t**2), 1e-8
    )
    assert student_t_p_value(statistic, 10**13) == pytest.approx(
        math.erfc(abs_t / math.sqrt(2)), 1e-10
    )


def test_student_t_critical_values_match_published_table():
    expected = {1: 12.7062047362, 2: 4.3026527297, 5: 2.5705818356, 30: 2.0422724563}
    assert {dof: student_t_critical_value(dof) for dof in expected} == pytest.approx(
        expected, 1e-9
    )

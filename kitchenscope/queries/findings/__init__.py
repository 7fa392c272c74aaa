"""Queries on violations, the keyword-based critical flag and letter grades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kitchenscope.functions.text import CRITICAL_KEYWORDS
from kitchenscope.operators.grades import (
    compute_grade_transitions,
    compute_grade_reliability,
    count_grades_at_quarter_end,
    summarize_risk_by_grade,
)
from kitchenscope.operators.violations import (
    flag_agreement,
    keyword_contributions,
    top_violations,
    violation_persistence,
)
from kitchenscope.queries.inputs import (
    load_cleaned_rows,
    inspections,
    load_scored_inspections,
)


def keyword_hits(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = CRITICAL_KEYWORDS
) -> DataFrame:
    """Report each keyword's contribution to the critical flag, for tuning the keyword list."""
    return keyword_contributions(load_cleaned_rows(spark, data_dir), keywords)


def critical_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keyword flag with the official label for each violation code."""
    return flag_agreement(load_cleaned_rows(spark, data_dir))


def top_violations_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent violations in each ZIP."""
    return top_violations(load_cleaned_rows(spark, data_dir))


def repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which violations recur at the establishment's next inspection."""
    return violation_persistence(load_cleaned_rows(spark, data_dir))


def grade_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hygiene index, critical violations and closures by official grade."""
    return summarize_risk_by_grade(
        load_scored_inspections(spark, data_dir, "grade", "action")
    )


def grade_risk_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per ZIP, A grades with critical violations and how well grades track the index."""
    return compute_grade_reliability(
        load_scored_inspections(spark, data_dir, "grade", "zipcode")
    )


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize establishments' transitions between letter grades."""
    return compute_grade_transitions(inspections(spark, data_dir, "grade"))


def grades_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments by ZIP and letter grade as of each quarter end."""
    return count_grades_at_quarter_end(inspections(spark, data_dir, "grade", "zipcode"))

"""Establishment metrics: inspection gaps, closures and current status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.dates import days_between, is_placeholder_date
from kitchenscope.functions.text import is_closure, is_letter_grade
from kitchenscope.operators.history import add_sequence
from kitchenscope.operators.ordered import (
    last_preceding,
    add_inspection_measures,
    sum_preceding,
)
from kitchenscope.operators.quantiles import exact_quantiles
from kitchenscope.sources.scratch import materialize


def get_reinspections(inspections: DataFrame, *lag_columns: str) -> DataFrame:
    """Return inspections whose previous inspection has a non-placeholder date.

    Adds the sequence columns, including the gap in days, and `prev_<name>` for each lag column.
    """
    sequenced = add_sequence(inspections, previous=lag_columns)
    return sequenced.filter(~is_placeholder_date(F.col("prev_inspection_date")))


def compute_first_differences(scored: DataFrame) -> DataFrame:
    """Return one first-difference model row per three consecutive non-placeholder inspections.

    `hygiene_index`, `prev_hygiene_index` and `days_since_prev` hold their change from the second
    inspection to the third. `earliest_index` and `earlier_gap` predate the second one's result.
    """
    level_columns = ["hygiene_index", "prev_hygiene_index", "days_since_prev"]
    pairs = get_reinspections(scored.dropna(subset=["hygiene_index"]), "hygiene_index")
    pairs = materialize(pairs.select("camis", "inspection_date", *level_columns))
    triples = add_inspection_measures(
        pairs, before=last_preceding(F.struct(*level_columns))
    )
    prev_row = F.col("before")
    return triples.filter(prev_row.isNotNull()).select(
        "camis",
        *[(F.col(name) - prev_row[name]).alias(name) for name in level_columns],
        prev_row["prev_hygiene_index"].alias("earliest_index"),
        prev_row["days_since_prev"].alias("earlier_gap"),
    )


def summarize_inspection_gaps(inspections: DataFrame) -> DataFrame:
    """Summarise the days between consecutive inspections by ZIP and previous grade."""
    gaps = materialize(
        get_reinspections(materialize(inspections), "grade")
        .dropna(subset=["zipcode"])
        .select(F.struct("zipcode", "prev_grade").alias("group"), "days_since_prev")
    )
    gap_stats = gaps.groupBy("group").agg(
        F.count("*").alias("intervals"),
        F.avg("days_since_prev").alias("mean_days"),
        F.max("days_since_prev").alias("max_days"),
    )
    medians = exact_quantiles(gaps, "group", "days_since_prev", {"median_days": 0.5})
    return gap_stats.join(medians, "group").select(
        "group.*", "intervals", "mean_days", "median_days", "max_days"
    )


def find_closure_streaks(scored: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive closures, with its reopening inspection, if any.

    The count of preceding non-closure inspections is the grouping key (gaps and islands): within
    an establishment, only a streak and its reopening share the same count.
    """
    is_closed = F.col("closed")
    inspections = scored.select(
        "camis",
        "inspection_date",
        "hygiene_index",
        is_closure(F.col("action")).alias("closed"),
    )

    def get_earliest(condition: Column, name: str) -> Column:
        return F.min_by(name, F.when(condition, F.col("inspection_date")))

    streaks = (
        add_inspection_measures(
            inspections, passed=sum_preceding((~is_closed).cast("int"))
        )
        .groupBy("camis", "passed")
        .agg(
            get_earliest(is_closed, "inspection_date").alias("closed_at"),
            F.count_if(is_closed).alias("closed_inspections"),
            get_earliest(is_closed, "hygiene_index").alias("index_at_closure"),
            get_earliest(~is_closed, "inspection_date").alias("reopened_at"),
            get_earliest(~is_closed, "hygiene_index").alias("index_at_reopening"),
        )
    )
    return (
        streaks.filter(F.col("closed_inspections") > 0)
        .withColumn(
            "days_closed", days_between(F.col("closed_at"), F.col("reopened_at"))
        )
        .drop("passed")
    )


def get_current_status(inspections: DataFrame) -> DataFrame:
    """Return each establishment's latest inspection, plus its latest letter grade and grade date."""
    date = F.col("inspection_date")
    graded_at = F.when(is_letter_grade(F.col("grade")), date)
    return inspections.groupBy("camis").agg(
        F.max(date).alias("last_inspection_date"),
        *[
            F.max_by(name, date).alias(name)
            for name in ("score", "critical_violations", "zipcode")
        ],
        F.max_by(is_closure(F.col("action")), date).alias("is_closed"),
        F.max_by("grade", graded_at).alias("letter_grade"),
        F.max(graded_at).alias("graded_at"),
    )

"""Measure how well posted grades reflect sanitation risk and how they change over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenscope.functions.dates import days_between, period_start
from kitchenscope.functions.text import LETTER_GRADES, is_letter_grade
from kitchenscope.operators.ordered import last_preceding, add_inspection_measures
from kitchenscope.operators.summaries import critical_share, summarize
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.scratch import materialize


def _filter_letter_grades(inspections: DataFrame) -> DataFrame:
    return inspections.filter(is_letter_grade(F.col("grade")))


def summarize_risk_by_grade(scored: DataFrame) -> DataFrame:
    """Summarise by grade, adding the critical share and 90th-percentile hygiene index."""
    return summarize(scored, ["grade"], [critical_share()], {"p90_hygiene_index": 0.9})


def compute_grade_reliability(
    scored: DataFrame, area_column: str = "zipcode"
) -> DataFrame:
    """Compute A-grade risk metrics and the correlation of grade with hygiene index per area."""
    index = F.col("hygiene_index")
    is_grade_a = F.col("grade") == "A"
    rank = F.when(
        index.isNotNull(), F.array_position(F.lit(list(LETTER_GRADES)), F.col("grade"))
    )
    both_vary = (F.min(rank) < F.max(rank)) & (F.min(index) < F.max(index))
    # `corr` raises on a constant column when ANSI mode is on.
    correlation = F.try_divide(
        F.covar_pop(rank, index), F.stddev_pop(rank) * F.stddev_pop(index)
    )
    has_critical = (F.col("critical_violations") > 0).cast("double")
    return (
        _filter_letter_grades(scored)
        .dropna(subset=[area_column])
        .groupBy(area_column)
        .agg(
            F.count("*").alias("graded_inspections"),
            F.count_if(is_grade_a).alias("a_inspections"),
            F.avg(F.when(is_grade_a, has_critical)).alias("a_critical_share"),
            F.avg(F.when(is_grade_a, index)).alias("a_mean_hygiene_index"),
            F.when(both_vary, correlation).alias("grade_index_correlation"),
        )
    )


def compute_grade_transitions(inspections: DataFrame) -> DataFrame:
    """Aggregate establishments' letter grade transitions, skipping ungraded inspections."""
    graded = materialize(
        _filter_letter_grades(inspections).select(*INSPECTION_KEY, "grade")
    )
    pairs = add_inspection_measures(
        graded, before=last_preceding(F.struct("grade", "inspection_date"))
    )
    gap_days = days_between(F.col("before.inspection_date"), F.col("inspection_date"))
    transitions = (
        pairs.dropna(subset=["before"])
        .groupBy(
            F.col("before.grade").alias("from_grade"), F.col("grade").alias("to_grade")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("camis").alias("establishments"),
            F.avg(gap_days).alias("mean_days"),
        )
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_grade")
    )
    return transitions.select(
        *transitions.columns[:-1], share.alias("share"), "mean_days"
    )


def count_grades_at_quarter_end(inspections: DataFrame) -> DataFrame:
    """Count the establishments holding each letter grade at quarter end, per ZIP.

    To avoid cross joining establishments with quarters, each grade change emits +1 for the new
    grade and -1 for the previous one. Running sums of these deltas give the counts.
    """
    columns = {f"grade_{letter.lower()}": letter for letter in LETTER_GRADES}
    delta_aggs = [
        F.sum(F.when(F.col("grade") == letter, F.col("change")).otherwise(0)).alias(
            name
        )
        for name, letter in columns.items()
    ]
    deltas = materialize(
        _compute_grade_deltas(inspections).groupBy("zipcode", "since").agg(*delta_aggs)
    )

    window = Window.partitionBy("zipcode").orderBy("since")
    running_counts = deltas.dropna(subset=["zipcode"]).withColumns(
        {
            "until": F.lead("since").over(window),
            **{c: F.sum(c).over(window) for c in columns},
        }
    )

    def is_effective(quarter: Column) -> Column:
        return (quarter >= F.col("since")) & (
            F.col("until").isNull() | (quarter < F.col("until"))
        )

    # The calendar has fewer than 40,000 quarters, so this set is small regardless of input size.
    quarters = deltas.agg(F.collect_set("since")).scalar()
    return (
        running_counts.filter(F.greatest(*columns) > 0)
        .withColumn("quarters", quarters)
        .select(
            "zipcode",
            F.explode(F.filter("quarters", is_effective)).alias("period"),
            *columns,
        )
    )


def _compute_grade_deltas(inspections: DataFrame) -> DataFrame:
    """Return rows of `zipcode`, `grade`, `change` (1 or -1) and the effective quarter, `since`."""
    latest_per_quarter = (
        _filter_letter_grades(inspections)
        .groupBy("camis", period_start(F.col("inspection_date"), "Q").alias("since"))
        .agg(F.max_by(F.struct("zipcode", "grade"), "inspection_date").alias("held"))
    )
    # With one row per establishment and quarter, window partitions stay small even for hot keys.
    previous = F.lag("held").over(Window.partitionBy("camis").orderBy("since"))
    deltas = F.array(
        F.col("held").withField("change", F.lit(1)),
        F.col("replaced").withField("change", F.lit(-1)),
    )
    return latest_per_quarter.withColumn("replaced", previous).select(
        "since", F.inline(F.array_compact(deltas))
    )

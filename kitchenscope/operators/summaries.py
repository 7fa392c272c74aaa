"""Hygiene, activity and closure aggregates by area and period, or by arbitrary grouping keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named, share
from kitchenscope.functions.dates import FREQUENCIES, period_start, column_as_timestamp
from kitchenscope.functions.text import is_closure
from kitchenscope.operators.quantiles import exact_quantiles
from kitchenscope.operators.skew import broadcast_or_salted_join, salt_buckets_per_key
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize, materialize_measuring

MEASURES = (
    "mean_hygiene_index",
    "median_hygiene_index",
    "inspections",
    "unique_establishments",
    "mean_score",
    "mean_critical_violations",
    "closure_share",
)

_MEASURED_COLUMNS = ("camis", "hygiene_index", "score", "critical_violations", "action")

# Inspections are exploded by frequency after the shuffle, so size tasks by the exploded row count.
_COPIES_PER_TASK = 150_000


def additive_measures() -> list[Column]:
    """Return aggregate expressions for the five measures that are simple counts and means."""
    return [
        F.avg("hygiene_index").alias("mean_hygiene_index"),
        F.count("*").alias("inspections"),
        F.avg("score").alias("mean_score"),
        F.avg("critical_violations").alias("mean_critical_violations"),
        share(is_closure(F.col("action"))).alias("closure_share"),
    ]


def critical_share() -> Column:
    """Return an aggregate for the share of inspections with at least one critical violation."""
    return share(F.col("critical_violations") > 0).alias("critical_share")


def summarize(
    scored_df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    quantiles: Mapping[str, float] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Compute the seven exact measures per group, plus `extra_aggs` and hygiene index `quantiles`.

    Null keys form their own groups. To avoid skew, the distinct count is distributed by
    establishment and the median by index value, so no task receives an entire group. Set
    `small_groups` if every group fits in one task; input already partitioned by a subset of the
    keys then needs no shuffle.
    """
    require_columns(scored_df, [*keys, *_MEASURED_COLUMNS], "a summary")
    distinct_count = (
        F.size(F.collect_set("camis")) if small_groups else F.count_distinct("camis")
    )
    aggs = [
        *additive_measures(),
        distinct_count.cast("long").alias("unique_establishments"),
        *extra_aggs,
    ]
    probabilities = {"median_hygiene_index": 0.5, **(quantiles or {})}
    if small_groups:
        summary_df = exact_quantiles(
            scored_df, keys, "hygiene_index", probabilities, beside=aggs
        )
    else:
        keyed_df = scored_df.withColumn("_group", F.struct(*keys))
        quantiles_df = exact_quantiles(
            keyed_df, "_group", "hygiene_index", probabilities
        )
        summary_df = (
            keyed_df.groupBy("_group").agg(*aggs).join(quantiles_df, "_group", "left")
        )
        summary_df = summary_df.select("_group.*", "*").drop("_group")
    extra_columns = [
        name for name in summary_df.columns if name not in (*keys, *MEASURES)
    ]
    return summary_df.select(*keys, *MEASURES, *extra_columns)


def assign_periods(
    scored_df: DataFrame, area: str, date: str, frequency: str
) -> DataFrame:
    """Add the period start as `period` and drop inspections with a null area or date."""
    require_columns(scored_df, [area, date], "a summary by area and period")
    period = period_start(column_as_timestamp(scored_df, date), frequency)
    return scored_df.withColumn("period", period).dropna(subset=[area, "period"])


def summarize_by_area(
    scored_df: DataFrame,
    area: str = "zipcode",
    date: str = "inspection_date",
    frequency: str = "M",
) -> DataFrame:
    """Aggregate inspections to one row per area and period. `area` can be any column."""
    return summarize(assign_periods(scored_df, area, date, frequency), [area, "period"])


def summarize_latest_month(scored_df: DataFrame, area: str = "zipcode") -> DataFrame:
    """Summarize the latest month of each area without aggregating earlier months."""
    monthly_df = assign_periods(scored_df, area, "inspection_date", "M")
    latest_df = materialize(
        monthly_df.groupBy(area).agg(F.max("period").alias("period"))
    )
    return summarize(
        broadcast_or_salted_join(monthly_df, latest_df, [area, "period"], "left_semi"),
        [area, "period"],
    )


def format_area_name(df: DataFrame, column: str) -> Column:
    """Cast a column to a string area name, stripping the trailing ".0" from doubles."""
    text = named(column).cast("string")
    return (
        F.regexp_replace(text, r"\.0$", "")
        if dict(df.dtypes)[column] == "double"
        else text
    )


def summarize_by_attribute_columns(
    scored_df: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Compute monthly summaries for several columns; `attributes` maps attribute name to column."""
    area_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            format_area_name(scored_df, column).alias("area"),
        )
        for name, column in attributes.items()
    ]
    exploded_df = scored_df.select(
        "inspection_date", *_MEASURED_COLUMNS, F.inline(F.array(*area_structs))
    )
    monthly_df = assign_periods(exploded_df, "area", "inspection_date", "M")
    return summarize(monthly_df, ["attribute", "area", "period"])


def summarize_by_frequency(
    scored_df: DataFrame,
    frequencies: Sequence[str] = tuple(FREQUENCIES),
    area: str = "zipcode",
) -> DataFrame:
    """Compute the area summary at several frequencies, identified by the `frequency` column.

    Inspections are shuffled once, by area and year, before being exploded by frequency. A year
    too large for one task is partitioned by month instead. Groups that then do not fit within one
    partition are aggregated across tasks. `scored_df` is read more than once and should be
    materialized.
    """
    periods = [
        F.struct(
            F.lit(frequency).alias("frequency"),
            period_start(F.col("inspection_date"), frequency).alias("period"),
        )
        for frequency in dict.fromkeys(frequencies)
    ]
    bucketed_df = _assign_month_buckets(scored_df, area)
    counts_df = bucketed_df.groupBy("_area", "_year", "_month").count()
    counts_df, metrics = materialize_measuring(counts_df, rows=F.sum("count"))
    year_salt_buckets = salt_buckets_per_key(counts_df, ["_area", "_year"], "count")
    month_salt_buckets = (
        None
        if year_salt_buckets is None
        else salt_buckets_per_key(counts_df, ["_area", "_month"], "count")
    )
    is_hot_year = F.lit(False) if year_salt_buckets is None else year_salt_buckets > 1
    is_hot_month = (
        F.lit(False)
        if month_salt_buckets is None
        else is_hot_year & (month_salt_buckets > 1)
    )
    is_large_group = is_hot_month | (is_hot_year & F.col("frequency").isin("Q", "Y"))

    parallelism = scored_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, (metrics["rows"] or 0) * len(periods) // _COPIES_PER_TASK
    )
    partitioned_df = (
        bucketed_df.filter(~is_hot_month).withColumn(
            "_block", F.when(is_hot_year, F.col("_month")).otherwise(F.col("_year"))
        )
        # Block sizes vary widely, so hash partitioning would put several large ones in one task.
        .repartitionByRange(num_partitions, "_area", "_block")
    )
    keys = ["period", "_area", "frequency"]
    small_groups_df = _explode_periods(partitioned_df, periods).filter(~is_large_group)
    summary_df = summarize(small_groups_df, [*keys, "_block"], small_groups=True).drop(
        "_block"
    )
    if year_salt_buckets is not None:
        large_groups_df = _explode_periods(
            bucketed_df.filter(is_hot_year), periods
        ).filter(is_large_group)
        summary_df = summary_df.unionByName(summarize(large_groups_df, keys))
    return summary_df.select(
        "frequency", F.col("_area").alias(area), "period", *MEASURES
    )


def _assign_month_buckets(scored_df: DataFrame, area: str) -> DataFrame:
    """Assign each inspection to its `_month`, and also the prior one if its week starts there."""
    require_columns(
        scored_df, [area, "inspection_date", *_MEASURED_COLUMNS], "a summary"
    )
    date = F.col("inspection_date")
    months = F.array(
        period_start(date, "M"), period_start(period_start(date, "W"), "M")
    )
    return (
        scored_df.select(F.col(area).alias("_area"), date, *_MEASURED_COLUMNS)
        .dropna(subset=["_area"])
        # `action` is a full sentence, but only the closure keyword is needed downstream.
        .withColumn("action", F.when(is_closure(F.col("action")), "closed"))
        .withColumn("_month", F.explode(F.array_distinct(months)))
        .withColumn("_year", period_start(F.col("_month"), "Y"))
    )


def _explode_periods(df: DataFrame, periods: Sequence[Column]) -> DataFrame:
    """Explode to one row per inspection and frequency. Weeks belong to their starting `_month`."""
    bucket_date = F.when(F.col("frequency") == "W", F.col("period")).otherwise(
        F.col("inspection_date")
    )
    exploded_df = df.select("*", F.inline(F.array(*periods)))
    return exploded_df.filter(
        period_start(bucket_date, "M").eqNullSafe(F.col("_month"))
    )


def build_city_trend(scored_df: DataFrame, area: str = "boro") -> DataFrame:
    """Compute monthly measures per area and citywide, identified by the `level` column."""
    levels = F.array(
        F.struct(F.lit(area).alias("level"), F.col(area).alias("name")),
        F.struct(F.lit("city").alias("level"), F.lit(None).alias("name")),
    )
    exploded_df = scored_df.select(
        "*", F.inline(levels).alias("level", "_area")
    ).withColumns(
        {area: F.col("_area"), "period": period_start(F.col("inspection_date"))}
    )
    return summarize(exploded_df, ["level", area, "period"], [critical_share()])

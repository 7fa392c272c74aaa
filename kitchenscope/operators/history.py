"""Aggregate violation rows into inspections and build each establishment's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import all_not_null
from kitchenscope.functions.dates import days_between, column_as_timestamp
from kitchenscope.operators.ordered import (
    WindowMeasure,
    last_preceding,
    add_window_measures,
    add_inspection_measures,
    sum_preceding,
)
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.schemas import INSPECTION_KEY, require_columns, get_ordering_columns
from kitchenscope.sources.scratch import materialize

# Inspection-level columns that the feed repeats on every violation row.
INSPECTION_VALUE_COLUMNS = ("score", "grade", "action", "zipcode")

# Columns computed for each inspection when building a history.
DERIVED_COLUMNS = (
    "violation_count",
    "critical_violations",
    "inspection_number",
    "prev_inspection_date",
    "days_since_prev",
)

# Very large inspections are split into blocks of at most 2^16 consecutive `row_seq` values.
_RUN_BITS = 16


def validate_cleaned_schema(
    cleaned: DataFrame, entity: str = "camis", date: str = "inspection_date"
) -> None:
    """Raise an error listing any missing columns required to build a history."""
    required = [entity, date, "score", "grade", "action", "is_critical_description"]
    require_columns(
        cleaned, [*required, _get_violation_column(cleaned)], "an establishment history"
    )


def aggregate_inspections(
    cleaned: DataFrame,
    value_columns: Sequence[str] = INSPECTION_VALUE_COLUMNS,
    keys: Sequence[str] = INSPECTION_KEY,
) -> DataFrame:
    """Return one row per inspection, with violation counts and each value column's first non-null.

    Rows with a null key are excluded. Violations are counted by code, or by description if the
    schema has no code column. Also supports streaming DataFrames.
    """
    order_by = get_ordering_columns(cleaned)
    inspections = cleaned.groupBy(*keys).agg(
        F.count(_get_violation_column(cleaned)).alias("violation_count"),
        F.count_if("is_critical_description").alias("critical_violations"),
        *[first_non_null(F.col(name), order_by).alias(name) for name in value_columns],
        # A direct filter on the keys would be pushed down below cleaning and parse each date twice.
        F.bool_and(all_not_null(keys)).alias("_keyed"),
    )
    return inspections.filter("_keyed").drop("_keyed")


def _get_violation_column(cleaned: DataFrame) -> str:
    return (
        "violation_code"
        if "violation_code" in cleaned.columns
        else "violation_description"
    )


def first_non_null(value: Column, order_by: Sequence[str]) -> Column:
    """Aggregate to the first non-null value by `order_by`, or the minimum if no order is given."""
    if not order_by:
        return F.min(value)
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return F.min_by(value, F.when(value.isNotNull(), sort_key))


def build_inspections(
    cleaned: DataFrame,
    entity: str = "camis",
    date: str = "inspection_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Validate the schema and aggregate to inspections, keeping `carry` columns such as `boro`."""
    validate_cleaned_schema(cleaned, entity, date)
    require_columns(cleaned, carry, "carrying values into a history")
    if "zipcode" not in cleaned.columns:
        cleaned = cleaned.withColumn("zipcode", F.lit(None).cast("string"))
    columns = [
        name
        for name in dict.fromkeys([*INSPECTION_VALUE_COLUMNS, *carry])
        if name != entity
    ]
    return aggregate_inspections(
        cleaned.withColumn(date, column_as_timestamp(cleaned, date)),
        columns,
        [entity, date],
    )


def build_history(
    cleaned: DataFrame,
    entity: str = "camis",
    date: str = "inspection_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per inspection, numbered per establishment, with days since the previous."""
    return add_sequence(
        materialize(build_inspections(cleaned, entity, date, carry)), entity, date
    )


def add_sequence(
    inspections: DataFrame,
    entity: str = "camis",
    date: str = "inspection_date",
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add the sequence columns and a lagged `prev_<name>` for each column in `previous`."""
    windowed = add_inspection_measures(
        inspections, entity, date, **_sequence_measures(date, previous)
    )
    return windowed.select(*inspections.columns, *_sequence_columns(date, previous))


def _sequence_measures(
    date: str, previous: Sequence[str] = ()
) -> dict[str, WindowMeasure]:
    return {
        "_earlier": sum_preceding(F.lit(1)),
        "_previous": last_preceding(F.struct(date, *previous)),
    }


def _sequence_columns(date: str, previous: Sequence[str] = ()) -> list[Column]:
    prev_row = F.col("_previous")
    return [
        (F.col("_earlier") + 1).alias("inspection_number"),
        prev_row[date].alias("prev_inspection_date"),
        days_between(prev_row[date], F.col(date)).alias("days_since_prev"),
        *[prev_row[name].alias(f"prev_{name}") for name in previous],
    ]


def sequence_violations(cleaned: DataFrame) -> DataFrame:
    """Number each establishment's violation rows by date (nulls last), then by `row_seq`.

    Rows with a null `camis` are kept, with null sequence columns.
    """
    date = F.col("inspection_date")
    is_undated = date.isNull().alias("_undated")
    rows = materialize(cleaned.select("row_seq", *INSPECTION_KEY))
    block_exprs = [
        F.struct(date, F.shiftright("row_seq", _RUN_BITS).alias("run")),
        date.cast("date"),
    ]
    windowed = add_window_measures(
        rows.filter(F.col("camis").isNotNull()).select("*", is_undated),
        ["camis"],
        ["_undated", "inspection_date", "row_seq"],
        block_exprs,
        **_sequence_measures("inspection_date"),
    )
    numbered = windowed.select(*rows.columns, *_sequence_columns("inspection_date"))
    return numbered.unionByName(
        rows.filter(F.col("camis").isNull()), allowMissingColumns=True
    )


def compute_history_upserts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the history rows to upsert for the new or revised inspections in `updates`.

    The result includes later inspections of the same establishments, whose sequence number and
    gap may have changed. Other establishments are not recomputed.
    """
    earliest_updates = updates.groupBy("camis").agg(
        F.min("inspection_date").alias("_since")
    )
    existing = broadcast_or_salted_join(
        history.select(*updates.columns), earliest_updates, ["camis"]
    )
    unchanged = existing.join(updates, list(INSPECTION_KEY), "left_anti")
    affected = updates.withColumn("_since", F.col("inspection_date")).unionByName(
        unchanged
    )
    resequenced = add_sequence(materialize(affected))
    return resequenced.filter(F.col("inspection_date") >= F.col("_since")).drop(
        "_since"
    )

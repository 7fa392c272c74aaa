"""Window calculations that stay parallel on skewed data.

A standard window sends all rows of a key to one task. `add_window_measures` avoids this for hot
keys by splitting them into blocks of consecutive rows. It applies the window within each block,
aggregates each block to one row, applies the same window to those rows, and combines the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kitchenscope.operators.skew import salt_buckets_per_key


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over `value` that can be computed per block and then combined."""

    value: Column
    over: Callable[[str, WindowSpec], Column]
    per_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowMeasure:
    """Build a measure that sums `value` over the key's preceding rows, or 0 if there are none."""
    return _sum_up_to(-1, value)


def sum_over_key(value: Column) -> WindowMeasure:
    """Build a measure that sums `value` over all of the key's rows."""
    total = _sum_up_to(Window.unboundedFollowing, value)
    return WindowMeasure(
        value,
        total.over,
        total.per_block,
        lambda local, cross_block: F.coalesce(cross_block, local),
    )


def last_preceding(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null `value` in the key's preceding rows.

    Wrap `value` in a struct for a plain lag that does not skip nulls.
    """
    return _nearest_non_null("lag", F.max_by, value)


def first_following(value: Column) -> WindowMeasure:
    """Build a measure for the first non-null `value` in the key's following rows.

    Wrap `value` in a struct for a plain lead that does not skip nulls.
    """
    return _nearest_non_null("lead", F.min_by, value)


def _sum_up_to(frame_end: int, value: Column) -> WindowMeasure:
    def sum_over_window(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    return WindowMeasure(
        value,
        sum_over_window,
        per_block=lambda col, _: F.sum(col),
        combine=lambda local, cross_block: local + F.coalesce(cross_block, F.lit(0)),
    )


def _nearest_non_null(
    offset_fn: str, agg_fn: Callable[[Column, Column], Column], value: Column
) -> WindowMeasure:
    return WindowMeasure(
        value,
        over=lambda name, window: F.expr(f"{offset_fn}({name}) IGNORE NULLS").over(
            window
        ),
        per_block=lambda col, sort_key: agg_fn(col, F.when(col.isNotNull(), sort_key)),
        combine=F.coalesce,
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_exprs: Sequence[Column],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    Keys must be non-null, and `order_by` must be unique within each key. `block_exprs` are
    monotonically non-decreasing expressions over the ordering columns, listed from fine to coarse.
    Leave it empty if every key is known to have few rows. Otherwise `df` is read more than once
    and should be materialised.
    """
    salt_buckets = salt_buckets_per_key(df, keys) if block_exprs else None
    with_values = df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    if salt_buckets is None:
        return _apply_single_window(with_values, keys, order_by, measures)
    return _apply_blocked_window(
        with_values, keys, order_by, measures, block_exprs, salt_buckets > 1
    )


def _apply_single_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: measure.over(name, window) for name, measure in measures.items()}
    )


def _apply_blocked_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    block_exprs: Sequence[Column],
    is_hot_key: Column,
) -> DataFrame:
    if not block_exprs:
        return _apply_single_window(df, keys, order_by, measures)
    block_column = f"_block_{len(block_exprs)}"
    block_keys = [*keys, block_column]
    df = df.withColumn(
        block_column, F.when(is_hot_key, F.struct(block_exprs[0].alias("label")))
    )

    sort_key = F.struct(*order_by)
    aggs = [
        measure.per_block(F.col(name), sort_key).alias(name)
        for name, measure in measures.items()
    ]
    block_summaries = (
        df.filter(is_hot_key)
        .groupBy(*block_keys)
        .agg(F.min(sort_key).alias("_start"), *aggs)
        .select(*block_keys, "_start.*", *measures)
    )
    cross_block = _apply_blocked_window(
        block_summaries, keys, order_by, measures, block_exprs[1:], F.lit(True)
    )

    # The join keys match the window's partition keys, so the large side is shuffled only once.
    joined = _apply_single_window(df, block_keys, order_by, measures).join(
        cross_block.select(*block_keys, F.struct(*measures).alias("_across")),
        block_keys,
        "left",
    )
    combined = {
        name: measure.combine(F.col(name), F.col("_across")[name])
        for name, measure in measures.items()
    }
    return joined.withColumns(combined).drop(block_column, "_across")


def add_inspection_measures(
    inspections: DataFrame,
    entity: str = "camis",
    date: str = "inspection_date",
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures per establishment in date order, splitting hot keys into daily blocks."""
    return add_window_measures(
        inspections, [entity], [date], [F.col(date).cast("date")], **measures
    )


def numeric_block_keys(value: Column) -> list[Column]:
    """Return block expressions for a double sort key: its nearest float, then a log-scale bin."""
    return [
        value.cast("float"),
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1024),
    ]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `position`.

    Spark also applies this limit before the shuffle, so even a large group shuffles few rows.
    """
    ranked = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    position = F.col("position")
    return ranked.filter(position <= n).withColumn("position", position.cast("long"))

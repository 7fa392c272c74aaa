"""The hygiene index: score, critical violations and violation count on a 0 to 100 scale.

Higher is worse. Fitting reduces the inspections to nine statistics. Given those, the index is
computed row by row, so applying a scale needs no shuffle and supports streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.columns import number
from kitchenscope.operators.quantiles import (
    exact_median,
    exact_quantiles,
    median_bounds,
)
from kitchenscope.schemas import require_columns
from kitchenscope.sources.files import read_json, create_small_dataframe, write_json
from kitchenscope.sources.scratch import materialize

COMPONENTS = ("score", "critical_violations", "violation_count")
INDEX_COLUMNS = ("score_filled", "hygiene_index_raw", "hygiene_index")

# Added to every range, so that a constant column scales to 0 instead of dividing by zero.
RANGE_PADDING = 1e-9


@dataclass(frozen=True)
class Weights:
    """Relative weights of the index components. They need not sum to 1."""

    score: float = 0.4
    critical_violations: float = 0.5
    violation_count: float = 0.1


DEFAULT_WEIGHTS = Weights()


@dataclass(frozen=True)
class IndexScale:
    """Weights and fitted statistics for the index. A statistic is None if it had no input values."""

    weights: Weights
    median_score: float | None
    ranges: dict[str, list[float | None]]

    def _scaled(self, name: str, value: Column) -> Column:
        low, high = self.ranges[name]
        return (
            number(None)
            if low is None
            else (value - low) / (high - low + RANGE_PADDING)
        )

    def _filled(self, component: str) -> Column:
        return F.coalesce(
            component, number(self.median_score if component == "score" else 0)
        )

    def raw_index(self) -> Column:
        """Return the weighted sum of the min-max scaled components."""
        score, critical, count = (
            self._scaled(name, self._filled(name)) * getattr(self.weights, name)
            for name in COMPONENTS
        )
        return score + critical + count

    def raw_range(self) -> Column:
        """Return an aggregate expression for the minimum and maximum raw index."""
        return _min_max(self.raw_index())

    def with_raw_range(self, raw_range: list[float | None]) -> IndexScale:
        """Return a copy of this partially fitted scale, completed with `raw_range`."""
        return replace(self, ranges={**self.ranges, "hygiene_index_raw": raw_range})

    def index(self) -> Column:
        """Rescale the raw index to 0-100. Values outside the fitted ranges are not clipped."""
        return self._scaled("hygiene_index_raw", self.raw_index()) * 100

    def apply(self, inspections: DataFrame) -> DataFrame:
        """Add `score_filled`, `hygiene_index_raw` and `hygiene_index`."""
        columns = (self._filled("score"), self.raw_index(), self.index())
        return inspections.withColumns(dict(zip(INDEX_COLUMNS, columns, strict=True)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scale as a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IndexScale | None:
        """Load the scale saved at `path`, or return None if it does not exist."""
        saved = read_json(spark, path)
        return saved and cls(
            Weights(**saved["weights"]), saved["median_score"], saved["ranges"]
        )


def fit_scales(
    inspections: DataFrame,
    weight_sets: Sequence[Weights],
    times: str | None = None,
    as_draft: bool = False,
) -> list[IndexScale]:
    """Fit one scale per set of weights, sharing two passes over a materialized DataFrame.

    For pre-aggregated input, `times` names the column holding each row's inspection count.
    `as_draft` skips the second pass, for callers that compute `raw_range` in a pass of their own.
    """
    require_columns(inspections, COMPONENTS, "the hygiene index")
    bounds, *component_ranges = inspections.agg(
        median_bounds("score"), *[_min_max(F.col(name)) for name in COMPONENTS]
    ).first()
    median = exact_median(inspections, "score", bounds, times)
    ranges = dict(zip(COMPONENTS, component_ranges, strict=True))
    partial_scales = [IndexScale(weights, median, ranges) for weights in weight_sets]
    if as_draft:
        return partial_scales
    raw_ranges = inspections.agg(
        *[scale.raw_range() for scale in partial_scales]
    ).first()
    return [
        scale.with_raw_range(raw_range)
        for scale, raw_range in zip(partial_scales, raw_ranges, strict=True)
    ]


def _min_max(value: Column) -> Column:
    return F.array(F.min(value), F.max(value)).cast("array<double>")


def fit_scale(
    inspections: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    times: str | None = None,
    as_draft: bool = False,
) -> IndexScale:
    """Fit a single scale to materialized inspections, which may be pre-aggregated."""
    return fit_scales(inspections, [weights], times, as_draft)[0]


def add_hygiene_index(
    inspections: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Fit and apply a scale. The inspections are materialized, so the result is cheap to reuse."""
    materialized = materialize(inspections)
    return fit_scale(materialized, weights).apply(materialized)


def compute_scaling_statistics(scored: DataFrame) -> DataFrame:
    """Compute the counts, min, max and exact median of each component and the raw index."""
    names = [*COMPONENTS, "hygiene_index_raw"]
    unpivoted = scored.unpivot([], names, "component", "value")
    stats = unpivoted.groupBy("component").agg(
        F.count("value").alias("present"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = exact_quantiles(unpivoted, "component", "value", {"median_value": 0.5})
    components = create_small_dataframe(
        scored.sparkSession, zip(names), "component string"
    )
    return (
        components.join(stats.join(medians, "component", "left"), "component", "left")
        .fillna(0, ["present", "missing"])
        .select(
            "component", "present", "missing", "min_value", "median_value", "max_value"
        )
    )

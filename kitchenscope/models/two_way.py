"""Two-way fixed-effects regression (entity and calendar month) on an unbalanced panel.

Eliminating the entity effects leaves one equation per month (Wansbeek and Kapteyn, 1989). Each
variable's month effects are subtracted, then the standard within estimator is applied. Four-digit
years span fewer than 120,000 months, which bounds the system size regardless of the row count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import ModelError
from kitchenscope.functions.columns import named
from kitchenscope.functions.dates import month_index, column_as_timestamp
from kitchenscope.models.fixed_effects import WithinFit, fit_within
from kitchenscope.models.matrix_sums import sum_matrices
from kitchenscope.models.panel import PanelSpec, filter_complete_cases
from kitchenscope.schemas import require_columns
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize

# Up to this many months, one scan builds a dense system; above it, each iteration scans the data.
MAX_DENSE_MONTHS = 1_000
MAX_ITERATIONS = 5_000

# Tolerances relative to each variable's L2 norm: one for solver convergence, and one for
# treating a regressor as absorbed by the fixed effects.
_CONVERGENCE_TOLERANCE = 1e-13
_ABSORPTION_TOLERANCE = 1e-9


def fit_two_way(
    df: DataFrame,
    panel: PanelSpec,
    max_dense_months: int = MAX_DENSE_MONTHS,
    max_iterations: int = MAX_ITERATIONS,
) -> WithinFit:
    """Fit on complete cases with a valid timestamp. Raises `ModelError` on non-convergence."""
    require_columns(df, [panel.time], "a model with month effects")
    month = month_index(column_as_timestamp(df, panel.time)).alias("_month")
    complete_df = filter_complete_cases(df, panel).select(
        panel.entity, *map(named, panel.variables), month
    )
    complete_df = materialize(complete_df).filter(F.col("_month").isNotNull())

    sums_of_squares = [F.sum(named(name) ** 2) for name in panel.variables]
    month_stats = np.array(
        sorted(
            complete_df.groupBy("_month").agg(F.count("*"), *sums_of_squares).collect()
        )
    )
    if not len(month_stats):
        raise ModelError("the panel has no complete cases with a readable time")
    month_ids = month_stats[:, 0]
    month_counts = month_stats[:, 1:2]
    norms = np.sqrt(month_stats[:, 2:].sum(axis=0))

    entity_months_df = materialize(_aggregate_entity_months(complete_df, panel))
    apply_operator = _build_month_operator(entity_months_df, month_ids, month_counts)
    if len(month_ids) <= max_dense_months:
        apply_operator = apply_operator(np.eye(len(month_ids))).dot
    rhs = _sum_demeaned_by_month(entity_months_df, month_ids, len(norms))
    effects = _solve_conjugate_gradient(
        apply_operator,
        rhs,
        month_counts,
        _CONVERGENCE_TOLERANCE * norms,
        max_iterations,
    )

    effect_rows = zip(month_ids.astype(int).tolist(), effects.tolist(), strict=True)
    effects_df = create_small_dataframe(
        df.sparkSession, effect_rows, "_month int, _effects array<double>"
    )
    adjusted_df = complete_df.join(F.broadcast(effects_df), "_month").withColumns(
        {
            name: named(name) - F.col("_effects")[i]
            for i, name in enumerate(panel.variables)
        }
    )
    fit = fit_within(adjusted_df, panel)
    is_absorbed = np.sqrt(np.diag(fit.products)) <= _ABSORPTION_TOLERANCE * norms
    absorbed = [name for i, name in enumerate(panel.regressors, 1) if is_absorbed[i]]
    if absorbed:
        raise ModelError(
            f"singular design: entity and month effects absorb {', '.join(absorbed)}"
        )
    return fit


def _aggregate_entity_months(complete_df: DataFrame, panel: PanelSpec) -> DataFrame:
    """Return one row per entity with an array of its monthly row counts and variable sums."""
    sums = F.array(*[F.sum(named(name)) for name in panel.variables])
    month_stats = F.struct(
        F.col("_month").alias("month"), F.count("*").alias("rows"), sums.alias("sums")
    )
    monthly_df = complete_df.groupBy(panel.entity, "_month").agg(
        month_stats.alias("visit")
    )
    return (
        monthly_df.groupBy(panel.entity)
        .agg(F.collect_list("visit").alias("visits"))
        .select("visits")
    )


def _sum_demeaned_by_month(
    entity_months_df: DataFrame, month_ids: np.ndarray, n_variables: int
) -> np.ndarray:
    """Sum each variable's entity-demeaned values by month."""

    def sum_demeaned(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["visits"].value_lengths().to_numpy()
        months, row_counts, sums = batch["visits"].flatten().flatten()
        row_counts = row_counts.to_numpy()[:, None]
        sums = sums.flatten().to_numpy().reshape(-1, n_variables)
        offsets = np.cumsum(lengths) - lengths
        means = np.add.reduceat(sums, offsets) / np.add.reduceat(row_counts, offsets)
        demeaned = sums - row_counts * means.repeat(lengths, axis=0)
        total = np.zeros((len(month_ids), n_variables))
        np.add.at(total, np.searchsorted(month_ids, months), demeaned)
        return total

    return sum_matrices(entity_months_df, sum_demeaned, (len(month_ids), n_variables))


def _build_month_operator(
    entity_months_df: DataFrame, month_ids: np.ndarray, month_counts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the linear operator mapping month effects to their `_sum_demeaned_by_month` result."""

    def apply_operator(effects: np.ndarray) -> np.ndarray:
        def sum_entity_means(batch: pa.RecordBatch) -> np.ndarray:
            entity_idx = np.arange(len(batch)).repeat(batch["visits"].value_lengths())
            months, row_counts, _ = batch["visits"].flatten().flatten()
            month_idx, column_idx = np.unique(
                np.searchsorted(month_ids, months), return_inverse=True
            )
            counts = np.zeros((len(batch), len(month_idx)))
            counts[entity_idx, column_idx] = row_counts
            total = np.zeros(effects.shape)
            total[month_idx] = counts.T @ (
                counts @ effects[month_idx] / counts.sum(axis=1, keepdims=True)
            )
            return total

        return month_counts * effects - sum_matrices(
            entity_months_df, sum_entity_means, effects.shape
        )

    return apply_operator


def _solve_conjugate_gradient(
    apply_operator: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Solve for all columns of `rhs` at once by conjugate gradient, preconditioned by `diagonal`."""
    solution = np.zeros(rhs.shape)
    residual = rhs.copy()
    direction = residual / diagonal
    error = (residual * direction).sum(axis=0)
    for _ in range(max_iterations):
        is_unconverged = error > tolerance**2
        if not is_unconverged.any():
            return solution
        operator_product = apply_operator(direction)
        step = (
            is_unconverged
            * error
            / np.where(is_unconverged, (direction * operator_product).sum(axis=0), 1)
        )
        solution += step * direction
        residual -= step * operator_product
        error, prev_error = (residual**2 / diagonal).sum(axis=0), np.where(
            is_unconverged, error, 1
        )
        direction = (
            residual / diagonal + is_unconverged * error / prev_error * direction
        )
    raise ModelError(
        f"the month effects did not converge in {max_iterations} iterations"
    )

"""Entity fixed-effects regression with standard errors clustered by entity.

A single aggregation computes each entity's means and centred cross-products. Slopes, residual sums
and the sandwich covariance of Arellano (1987) are all derived from that table, so the input is
scanned once with no joins, and only matrices sized by the regressor count reach the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import ModelError
from kitchenscope.functions.columns import ZERO_TOLERANCE, sum_columns, named
from kitchenscope.functions.distributions import (
    student_t_critical_value,
    student_t_p_value,
)
from kitchenscope.models.panel import PanelSpec, filter_complete_cases
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize

# Slopes are not identified if the regressors' correlation matrix is this close to singular.
SINGULARITY_TOLERANCE = 1e-12

COEFFICIENTS_SCHEMA = (
    "term string, estimate double, std_error double, statistic double, p_value double, "
    "ci_low double, ci_high double"
)
FIT_STATISTICS_SCHEMA = (
    "cov_type string, n_obs bigint, n_entities bigint, df_resid bigint, residual_ss double, "
    "r2_within double, r2_with_effects double"
)


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the indices on and above the diagonal of a square matrix, in row-major order."""
    return list(combinations_with_replacement(range(size), 2))


def symmetric(upper: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from values in `upper_triangle_indices` order."""
    size = math.isqrt(2 * len(upper))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper
    return matrix + np.triu(matrix, 1).T


def dot(weights: Sequence[float], columns: Sequence[Column]) -> Column:
    """Return the dot product of constant weights and columns."""
    return sum_columns(
        column * float(weight) for weight, column in zip(weights, columns, strict=True)
    )


def entity_mean_col(variable_index: int) -> Column:
    """Return a variable's entity mean column. Index 0 is the outcome; the regressors follow."""
    return F.col(f"_mean_{variable_index}")


def cross_product_name(i: int, j: int) -> str:
    """Return the column name for an entity's centred cross-product of variables `i` and `j`."""
    return f"_cross_{min(i, j)}_{max(i, j)}"


def cross_product_col(i: int, j: int) -> Column:
    """Return the column holding an entity's sum of products of demeaned variables `i` and `j`."""
    return F.col(cross_product_name(i, j))


def compute_entity_moments(
    complete_df: DataFrame, panel: PanelSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each entity's row count (`_rows`), means and centred cross-products.

    `covar_pop` merges centred sums, which avoids precision loss on large values. Cross-products
    are exactly zero for a variable that is constant within an entity.
    """
    columns = [named(name) for name in panel.variables]
    varies = [F.min(column) < F.max(column) for column in columns]
    means = [
        F.when(varies[i], F.avg(column)).otherwise(F.min(column)).alias(f"_mean_{i}")
        for i, column in enumerate(columns)
    ]
    cross_products = [
        F.when(
            varies[i] & varies[j], F.covar_pop(columns[i], columns[j]) * F.count("*")
        )
        .otherwise(0.0)
        .alias(cross_product_name(i, j))
        for i, j in upper_triangle_indices(len(columns))
    ]
    return complete_df.groupBy(*group_cols, panel.entity).agg(
        F.count("*").alias("_rows"), *means, *cross_products
    )


def is_singular(cross_products: np.ndarray) -> bool:
    """Check whether a cross-product matrix is singular, using a scale-invariant test."""
    norms = np.sqrt(np.diag(cross_products))
    if not norms.all():
        return True
    return (
        np.linalg.eigvalsh(cross_products / np.outer(norms, norms))[0]
        <= SINGULARITY_TOLERANCE
    )


@dataclass(frozen=True)
class WithinFit:
    """A fitted within estimator, holding the materialized entity moments and their totals."""

    panel: PanelSpec
    entities: DataFrame
    products: np.ndarray
    n_obs: int
    n_entities: int
    outcome_mean: float

    @property
    def bread(self) -> np.ndarray:
        """The inverse of the regressors' cross-product matrix."""
        return np.linalg.inv(self.products[1:, 1:])

    @property
    def slopes(self) -> np.ndarray:
        """The estimated coefficient of each regressor."""
        return np.linalg.solve(self.products[1:, 1:], self.products[1:, 0])

    @property
    def df_resid(self) -> int:
        """The residual degrees of freedom, after the entity effects and slopes."""
        return self.n_obs - self.n_entities - len(self.panel.regressors)

    def unexplained(self, columns: Sequence[Column]) -> Column:
        """Return the outcome minus slopes times regressors, given columns in `panel.variables` order."""
        return columns[0] - dot(self.slopes, columns[1:])

    def effect(self) -> Column:
        """Return the entity fixed effect (intercept) as a column expression over `entities`."""
        return self.unexplained(
            [entity_mean_col(i) for i in range(len(self.panel.variables))]
        )

    def sandwich(self, meat: Sequence[float]) -> np.ndarray:
        """Compute the slopes' sandwich covariance from the upper triangle of the score covariance."""
        return self.bread @ symmetric(meat) @ self.bread

    def require_freedom(self) -> None:
        """Raise `ModelError` if no residual degrees of freedom remain to estimate standard errors."""
        if self.df_resid < 1:
            raise ModelError(
                f"{self.n_obs} rows leave no degrees of freedom after {self.n_entities} entity "
                f"effects and {len(self.panel.regressors)} slopes"
            )

    def clustered_covariance(self, small_sample: bool = True) -> np.ndarray:
        """Compute the cluster-robust covariance of the slopes, clustered by entity."""
        self.require_freedom()
        n_regressors = len(self.panel.regressors)
        scores = [
            self.unexplained(
                [cross_product_col(i, j) for j in range(n_regressors + 1)]
            ).alias(f"_score_{i}")
            for i in range(1, n_regressors + 1)
        ]
        scores_df = self.entities.select(*scores)
        meat = scores_df.agg(
            *[
                F.sum(scores_df[i] * scores_df[j])
                for i, j in upper_triangle_indices(n_regressors)
            ]
        ).first()
        correction = self.n_obs / (self.n_obs - n_regressors) if small_sample else 1
        return correction * self.sandwich(meat)

    def coefficients(self, small_sample: bool = True) -> DataFrame:
        """Return each regressor's slope, clustered standard error, t statistic, p-value and 95% CI."""
        std_errors = np.sqrt(
            np.diag(self.clustered_covariance(small_sample)).clip(0)
        ).tolist()
        t_critical = student_t_critical_value(self.df_resid)
        rows = []
        for term, slope, std_error in zip(
            self.panel.regressors, self.slopes, std_errors, strict=True
        ):
            statistic = p_value = None
            if std_error:
                statistic = slope / std_error
                raw_p_value = student_t_p_value(statistic, self.df_resid)
                p_value = raw_p_value if raw_p_value >= ZERO_TOLERANCE else 0.0
            interval = (slope - t_critical * std_error, slope + t_critical * std_error)
            rows.append((term, slope, std_error, statistic, p_value, *interval))
        return create_small_dataframe(
            self.entities.sparkSession, rows, COEFFICIENTS_SCHEMA
        )

    def statistics(self, cov_type: str = "clustered") -> DataFrame:
        """Return one row with the sample sizes, residual sum of squares and R-squared values."""
        within_ss = float(self.products[0, 0])
        residual_ss = max(within_ss - float(self.slopes @ self.products[1:, 0]), 0.0)
        between_ss = F.sum(
            F.col("_rows") * (entity_mean_col(0) - self.outcome_mean) ** 2
        )
        means_differ = F.min(entity_mean_col(0)) < F.max(entity_mean_col(0))
        total_ss = (
            within_ss
            + self.entities.agg(
                F.when(means_differ, between_ss).otherwise(0.0)
            ).first()[0]
        )
        r2_values = [
            1 - residual_ss / ss if ss else None for ss in (within_ss, total_ss)
        ]
        row = (
            cov_type,
            self.n_obs,
            self.n_entities,
            self.df_resid,
            residual_ss,
            *r2_values,
        )
        return create_small_dataframe(
            self.entities.sparkSession, [row], FIT_STATISTICS_SCHEMA
        )


def fit_within(df: DataFrame, panel: PanelSpec) -> WithinFit:
    """Fit the within estimator on complete cases. Raises `ModelError` if slopes are not identified."""
    moments_df = materialize(
        compute_entity_moments(filter_complete_cases(df, panel), panel)
    )
    n_entities, n_obs, outcome_sum, *upper = moments_df.agg(
        F.count("*"),
        F.sum("_rows"),
        F.sum(F.col("_rows") * entity_mean_col(0)),
        *[
            F.sum(cross_product_col(i, j))
            for i, j in upper_triangle_indices(len(panel.variables))
        ],
    ).first()
    if not n_entities:
        raise ModelError("the panel has no complete cases")
    cross_products = symmetric(upper)
    if not np.isfinite(cross_products).all():
        raise ModelError("the panel's values are too large to be squared")
    absorbed = [
        name for i, name in enumerate(panel.regressors, 1) if cross_products[i, i] == 0
    ]
    if absorbed:
        raise ModelError(
            f"singular design: constant within every entity: {', '.join(absorbed)}"
        )
    if is_singular(cross_products[1:, 1:]):
        raise ModelError(
            "singular design: the regressors are collinear within entities"
        )
    return WithinFit(
        panel, moments_df, cross_products, n_obs, n_entities, outcome_sum / n_obs
    )

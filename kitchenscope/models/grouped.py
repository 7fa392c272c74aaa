"""Per-group fixed-effects regressions, solved in Spark to scale to any number of groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns
from kitchenscope.models.fixed_effects import (
    SINGULARITY_TOLERANCE,
    cross_product_name,
    cross_product_col,
    compute_entity_moments,
    upper_triangle_indices,
)
from kitchenscope.models.panel import PanelSpec, filter_complete_cases
from kitchenscope.operators.skew import salted_join
from kitchenscope.schemas import require_columns
from kitchenscope.sources.scratch import materialize


def fit_by_group(df: DataFrame, panel: PanelSpec, group_col: str) -> DataFrame:
    """Estimate slopes and clustered standard errors per group; null if a group cannot be fitted."""
    require_columns(df, [group_col], "a fit per group")
    complete_df = filter_complete_cases(df, panel).dropna(subset=[group_col])
    moments_df = materialize(compute_entity_moments(complete_df, panel, [group_col]))
    n_regressors = len(panel.regressors)
    fits_df = materialize(_solve_groups(moments_df, group_col, n_regressors))

    slopes = F.col("slopes")
    bread = F.col("bread")
    term_indices = range(n_regressors)
    scores = [
        cross_product_col(i + 1, 0)
        - sum_columns(cross_product_col(i + 1, j + 1) * slopes[j] for j in term_indices)
        for i in term_indices
    ]
    influences = [
        sum_columns(bread[i][j] * scores[j] for j in term_indices) for i in term_indices
    ]
    variances_df = (
        salted_join(moments_df, fits_df.filter("is_fitted"), [group_col])
        .groupBy(group_col)
        .agg(
            F.array(*[F.sum(influence**2) for influence in influences]).alias(
                "variances"
            )
        )
    )
    position = F.col("position")
    correction = F.try_divide("n_obs", F.col("n_obs") - n_regressors)
    return (
        fits_df.join(variances_df, group_col, "left")
        .select(
            "*", F.posexplode(F.lit(list(panel.regressors))).alias("position", "term")
        )
        .select(
            group_col,
            "term",
            "n_obs",
            "n_entities",
            F.when(F.col("is_fitted"), slopes[position]).alias("estimate"),
            F.sqrt(correction * F.col("variances")[position]).alias("std_error"),
        )
    )


def _solve_groups(
    moments_df: DataFrame, group_col: str, n_regressors: int
) -> DataFrame:
    """Compute `slopes` and `bread` for each group using the sweep operator of Goodnight (1979).

    Sweeping every regressor leaves the slopes in the outcome's row and the negated inverse in the
    regressors' block. The determinant is the product of the pivots.
    """
    upper_indices = upper_triangle_indices(n_regressors + 1)
    regressor_indices = range(1, n_regressors + 1)
    totals_df = moments_df.groupBy(group_col).agg(
        F.sum("_rows").alias("n_obs"),
        F.count("*").alias("n_entities"),
        F.array(
            *[F.sum(cross_product_col(i, i)) for i in range(n_regressors + 1)]
        ).alias("diagonal"),
        F.lit(1.0).alias("relative_determinant"),
        *[
            F.sum(cross_product_col(i, j)).alias(cross_product_name(i, j))
            for i, j in upper_indices
        ],
    )
    for p in regressor_indices:
        pivot = cross_product_col(p, p)
        swept_cols = {
            cross_product_name(i, j): cross_product_col(i, j)
            - F.try_divide(cross_product_col(i, p) * cross_product_col(p, j), pivot)
            for i, j in upper_indices
        }
        swept_cols |= {
            cross_product_name(i, p): F.try_divide(cross_product_col(i, p), pivot)
            for i in range(n_regressors + 1)
        }
        swept_cols[cross_product_name(p, p)] = F.try_divide(F.lit(-1.0), pivot)
        relative_pivot = F.greatest(
            F.try_divide(pivot, F.col("diagonal")[p]), F.lit(0.0)
        )
        swept_cols["relative_determinant"] = (
            F.col("relative_determinant") * relative_pivot
        )
        totals_df = totals_df.withColumns(swept_cols)
    has_residual_dof = F.col("n_obs") - F.col("n_entities") > n_regressors
    inverse = [
        F.array(*[-cross_product_col(i, j) for j in regressor_indices])
        for i in regressor_indices
    ]
    return totals_df.select(
        group_col,
        "n_obs",
        "n_entities",
        (
            has_residual_dof & (F.col("relative_determinant") > SINGULARITY_TOLERANCE)
        ).alias("is_fitted"),
        F.array(*[cross_product_col(0, i) for i in regressor_indices]).alias("slopes"),
        F.array(*inverse).alias("bread"),
    )

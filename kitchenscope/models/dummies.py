"""Least squares dummy variable (LSDV) regression with an intercept and HC3 standard errors.

The dummy matrix is never built. By Frisch-Waugh-Lovell the slopes equal those of the within fit,
and the leverages and variances of MacKinnon and White (1985) reduce to per-entity sums.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns, snap_to_zero, named, number
from kitchenscope.functions.distributions import NORMAL_CRITICAL, normal_tail
from kitchenscope.models.fixed_effects import (
    WithinFit,
    dot,
    entity_mean_col,
    upper_triangle_indices,
)
from kitchenscope.models.panel import PanelSpec, filter_complete_cases
from kitchenscope.operators.skew import broadcast_or_salted_join
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize

CONSTANT = "const"
DUMMY_PREFIX = "ent_"

# Rows with leverage this close to 1 are fitted exactly and carry no information on error variance.
_LEVERAGE_TOLERANCE = 1e-10


def _dummy_term(panel: PanelSpec) -> Column:
    return F.concat(F.lit(DUMMY_PREFIX), named(panel.entity).cast("string"))


def build_sparse_design_matrix(
    df: DataFrame, panel: PanelSpec, row_id: str
) -> DataFrame:
    """Return the design matrix as (`row_id`, `term`, `value`) rows.

    The entity with the smallest id is the reference level and has no dummy.
    """
    cases = filter_complete_cases(df, panel)
    reference = cases.agg(F.min(panel.entity)).first()[0]

    def make_entry(term: Column, value: Column) -> Column:
        return F.struct(term.alias("term"), value.alias("value"))

    entries = F.array(
        make_entry(F.lit(CONSTANT), F.lit(1.0)),
        *[make_entry(F.lit(name), named(name)) for name in panel.regressors],
        make_entry(
            F.when(named(panel.entity) != F.lit(reference), _dummy_term(panel)),
            F.lit(1.0),
        ),
    )
    return cases.select(row_id, F.inline(entries)).dropna(subset=["term"])


def hc3_covariance(df: DataFrame, fit: WithinFit) -> np.ndarray:
    """Return the HC3 covariance of the slopes, assuming independent, heteroskedastic errors."""
    meat = (
        _compute_hc3_sums(df, fit).agg(*_meat_sums(len(fit.panel.regressors))).first()
    )
    return fit.sandwich(meat)


def compare_covariances(df: DataFrame, fit: WithinFit) -> DataFrame:
    """Return the clustered and HC3 covariances of the slopes, one row per matrix entry."""
    clustered = fit.clustered_covariance()
    hc3 = hc3_covariance(df, fit)
    terms = fit.panel.regressors
    rows = [
        (terms[i], terms[j], clustered[i, j], hc3[i, j])
        for i, j in np.ndindex(hc3.shape)
    ]
    schema = "term string, other_term string, clustered double, hc3 double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def hc3_coefficients(df: DataFrame, fit: WithinFit) -> DataFrame:
    """Return the intercept, slopes and entity offsets from the reference level, with z-tests.

    Singleton entities are fitted exactly, so terms that depend on one have only a point estimate.
    """
    n_regressors = len(fit.panel.regressors)
    entities = materialize(_compute_hc3_sums(df, fit))
    reference, *meat = entities.agg(
        F.min_by("own", fit.panel.entity), *_meat_sums(n_regressors)
    ).first()
    covariance = fit.sandwich(meat)

    ref_means = np.array(reference["means"])
    ref_score_cov = np.array(reference["pull"])
    intercept_variance = None
    if reference["noise"] is not None:
        intercept_variance = reference["noise"] + ref_means @ (
            covariance @ ref_means - 2 * fit.bread @ ref_score_cov
        )
    common_terms = [
        (CONSTANT, reference["effect"], intercept_variance),
        *zip(fit.panel.regressors, fit.slopes, np.diag(covariance), strict=True),
    ]

    entity_stats = F.col("own")
    mean_diff = [
        entity_stats["means"][i] - float(ref_means[i]) for i in range(n_regressors)
    ]
    cov_diff = [
        entity_stats["pull"][i] - float(ref_score_cov[i]) for i in range(n_regressors)
    ]
    slope_contribution = _bilinear_form(
        mean_diff, covariance, mean_diff
    ) - 2 * _bilinear_form(mean_diff, fit.bread, cov_diff)
    offsets = entities.filter(entity_stats["term"] != reference["term"]).select(
        entity_stats["term"],
        entity_stats["effect"] - reference["effect"],
        entity_stats["noise"] + number(reference["noise"]) + slope_contribution,
    )
    terms = create_small_dataframe(
        df.sparkSession, common_terms, "term string, estimate double, variance double"
    )
    return _add_z_statistics(terms.union(offsets))


def _meat_sums(n_regressors: int) -> list[Column]:
    return [
        F.sum(F.col("meat")[i])
        for i in range(len(upper_triangle_indices(n_regressors)))
    ]


def _bilinear_form(
    left: Sequence[Column], matrix: np.ndarray, right: Sequence[Column]
) -> Column:
    return sum_columns(
        column * dot(row, right) for column, row in zip(left, matrix, strict=True)
    )


def _compute_hc3_sums(df: DataFrame, fit: WithinFit) -> DataFrame:
    """Compute per-entity sums, weighting each row by (residual / (1 - leverage))^2.

    `noise` is the variance of the entity's mean outcome, `pull` is the covariance of that mean with
    the slope scores, and `meat` is the entity's contribution to the covariance of the scores.
    """
    panel, n_rows = fit.panel, F.col("_rows")
    means = [entity_mean_col(i) for i in range(len(panel.variables))]
    cases = broadcast_or_salted_join(
        filter_complete_cases(df, panel).select(
            panel.entity, *map(named, panel.variables)
        ),
        fit.entities.select(panel.entity, n_rows, *means),
        [panel.entity],
    )
    demeaned = [
        named(name) - mean for name, mean in zip(panel.variables, means, strict=True)
    ]
    x = demeaned[1:]
    one_minus_leverage = 1 - 1 / n_rows - _bilinear_form(x, fit.bread, x)
    adjusted_residual = F.when(
        one_minus_leverage > _LEVERAGE_TOLERANCE,
        fit.unexplained(demeaned) / one_minus_leverage,
    ).otherwise(0.0)
    weight = F.col("_weight")
    entity_stats = F.struct(
        _dummy_term(panel).alias("term"),
        F.first(fit.effect()).alias("effect"),
        F.array(*map(F.first, means[1:])).alias("means"),
        F.sum(F.when(n_rows > 1, weight / n_rows / n_rows)).alias("noise"),
        F.array(*[F.sum(weight * column / n_rows) for column in x]).alias("pull"),
    )
    meat = F.array(
        *[F.sum(weight * x[i] * x[j]) for i, j in upper_triangle_indices(len(x))]
    )
    weighted = cases.withColumn("_weight", adjusted_residual**2)
    return weighted.groupBy(panel.entity).agg(
        entity_stats.alias("own"), meat.alias("meat")
    )


def _add_z_statistics(terms: DataFrame) -> DataFrame:
    estimate = F.col("estimate")
    variance = F.col("variance")
    std_error = F.col("std_error")
    return (
        terms.withColumn(
            "std_error", F.when(variance < 0, 0.0).otherwise(F.sqrt(variance))
        )
        .select(
            "term",
            estimate,
            std_error,
            F.try_divide(estimate, std_error).alias("statistic"),
        )
        .withColumns(
            {
                "p_value": snap_to_zero(normal_tail(F.col("statistic"))),
                "ci_low": estimate - NORMAL_CRITICAL * std_error,
                "ci_high": estimate + NORMAL_CRITICAL * std_error,
            }
        )
    )

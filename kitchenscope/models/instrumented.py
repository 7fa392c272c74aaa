"""Instrumental-variable (IV) regression with standard errors clustered by entity.

An endogenous regressor biases least squares: for example, the time to the next inspection depends
on a bad result. Instruments are correlated with the regressors but not with the error term. A
single aggregation computes each entity's moments, and all estimates are derived from that table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError, ModelError
from kitchenscope.models.fixed_effects import (
    SINGULARITY_TOLERANCE,
    cross_product_col,
    dot,
    compute_entity_moments,
    is_singular,
    entity_mean_col,
    symmetric,
    upper_triangle_indices,
)
from kitchenscope.models.panel import PanelSpec, filter_complete_cases
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize_measuring

_RESULT_SCHEMA = (
    "term string, estimate double, std_error double, first_stage_r2 double, n_obs bigint, "
    "n_entities bigint"
)


@dataclass(frozen=True)
class InstrumentedModel:
    """An exactly identified IV model with an intercept. A regressor may be its own instrument."""

    outcome: str
    regressors: Sequence[str]
    instruments: Sequence[str]
    entity: str = "camis"

    def __post_init__(self) -> None:
        if len(self.instruments) != len(self.regressors):
            raise InputError("the model needs as many instruments as regressors")


def fit_instrumented(df: DataFrame, model: InstrumentedModel) -> DataFrame:
    """Return each term's IV estimate, clustered standard error and first-stage R-squared.

    Raises `ModelError` if there are too few complete cases or the model is not identified.
    """
    column_names = list(dict.fromkeys([*model.regressors, *model.instruments]))
    panel = PanelSpec(model.outcome, column_names, model.entity)
    n_regressors = len(model.regressors)
    x_idx = [panel.variables.index(name) for name in model.regressors]
    z_idx = [panel.variables.index(name) for name in model.instruments]
    row_count = F.col("_rows")
    variable_indices = range(len(panel.variables))
    moments_df, totals = materialize_measuring(
        compute_entity_moments(filter_complete_cases(df, panel), panel),
        n_entities=F.count("*"),
        n_obs=F.sum(row_count),
        means=F.array(
            *[
                F.sum(row_count * entity_mean_col(i)) / F.sum(row_count)
                for i in variable_indices
            ]
        ),
    )
    n_obs = totals["n_obs"] or 0
    if n_obs <= n_regressors + 1:
        raise ModelError(
            f"{n_obs} observations are too few for {n_regressors + 1} terms and their errors"
        )

    # Mean-centring keeps the matrices well conditioned; the intercept is recovered at the end.
    means = np.array(totals["means"])
    centred_means = [entity_mean_col(i) - float(means[i]) for i in variable_indices]

    def centred_cross_product(i: int, j: int) -> Column:
        return cross_product_col(i, j) + row_count * centred_means[i] * centred_means[j]

    sums_df = moments_df.agg(
        *[
            F.sum(centred_cross_product(*pair))
            for pair in upper_triangle_indices(len(variable_indices))
        ]
    )
    cross_products = symmetric(sums_df.first())
    ztx = cross_products[np.ix_(z_idx, x_idx)]
    ztz = cross_products[np.ix_(z_idx, z_idx)]
    scales = np.sqrt(
        np.outer(cross_products[z_idx, z_idx], cross_products[x_idx, x_idx])
    )
    if (
        is_singular(ztz)
        or not scales.all()
        or np.linalg.norm(ztx / scales, -2) <= SINGULARITY_TOLERANCE
    ):
        raise ModelError(
            "singular design: the instruments do not determine the regressors"
        )
    slopes = np.linalg.solve(ztx, cross_products[z_idx, 0])

    residual_weights = [1.0, *-slopes]
    scores = [
        row_count * dot(residual_weights, [centred_means[i] for i in (0, *x_idx)])
    ]
    scores += [
        dot(residual_weights, [centred_cross_product(j, i) for i in (0, *x_idx)])
        for j in z_idx
    ]
    meat = moments_df.agg(
        *[
            F.sum(scores[i] * scores[j])
            for i, j in upper_triangle_indices(n_regressors + 1)
        ]
    ).first()
    bread = np.zeros((n_regressors + 1, n_regressors + 1))
    bread[1:, 1:] = np.linalg.inv(ztx)
    bread[0] = 1 / n_obs, *(-means[x_idx] @ bread[1:, 1:])
    covariance = n_obs / (n_obs - n_regressors - 1) * bread @ symmetric(meat) @ bread.T

    first_stage_r2 = (ztx * np.linalg.solve(ztz, ztx)).sum(axis=0) / cross_products[
        x_idx, x_idx
    ]
    terms = zip(
        ["const", *model.regressors],
        [means[0] - means[x_idx] @ slopes, *slopes],
        np.sqrt(np.diag(covariance).clip(0)),
        [None, *first_stage_r2],
    )
    result_rows = [(*term, n_obs, totals["n_entities"]) for term in terms]
    return create_small_dataframe(df.sparkSession, result_rows, _RESULT_SCHEMA)

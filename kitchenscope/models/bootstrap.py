"""Entity-level bootstrap standard errors, as a check on the clustered standard errors.

Each replicate weights every entity by a Poisson(1) count (Hanley and MacGibbon, 2006). Its normal
equations are then a weighted sum of the entity moments, so all replicates are computed in one pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.models.fixed_effects import (
    WithinFit,
    cross_product_col,
    is_singular,
    symmetric,
    upper_triangle_indices,
)
from kitchenscope.models.matrix_sums import sum_matrices
from kitchenscope.sources.files import create_small_dataframe

_RESULT_SCHEMA = "term string, estimate double, n_entities bigint, replicates bigint, bootstrap_std_error double"

# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = np.cumsum(np.cumprod([np.exp(-1), *(1 / np.arange(1, 18))]))


def draw_poisson_counts(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Draw one row of Poisson(1) counts per 64-bit seed using SplitMix64."""
    increments = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.view(np.uint64)[:, None] + increments
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, (state ^ state >> 31) / 2.0**64).astype(float)


def bootstrap_standard_errors(
    fit: WithinFit, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Return the bootstrap standard error of each slope, skipping singular replicates.

    An entity's weights depend only on its id and the seed, not on partitioning or task retries.
    """
    fit.require_freedom()
    indices = upper_triangle_indices(len(fit.panel.variables))

    def sum_weighted_moments(batch: pa.RecordBatch) -> np.ndarray:
        seeds, *moments = (column.to_numpy() for column in batch.columns)
        return draw_poisson_counts(seeds, replicates).T @ np.column_stack(moments)

    entity_seed = F.xxhash64(F.lit(seed), fit.panel.entity)
    entities = fit.entities.select(
        entity_seed, *[cross_product_col(*pair) for pair in indices]
    )
    resampled = map(
        symmetric,
        sum_matrices(entities, sum_weighted_moments, (replicates, len(indices))),
    )
    slopes = [
        np.linalg.solve(cross_products[1:, 1:], cross_products[1:, 0])
        for cross_products in resampled
        if not is_singular(cross_products[1:, 1:])
    ]
    std_errors = (
        np.std(slopes, axis=0, ddof=1) if len(slopes) > 1 else [None] * len(fit.slopes)
    )
    rows = [
        (term, slope, fit.n_entities, len(slopes), std_error)
        for term, slope, std_error in zip(
            fit.panel.regressors, fit.slopes, std_errors, strict=True
        )
    ]
    return create_small_dataframe(entities.sparkSession, rows, _RESULT_SCHEMA)

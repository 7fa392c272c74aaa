"""Two-sided p-values and critical values for regression tables."""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns

# Significance level (alpha) for confidence intervals.
SIGNIFICANCE = 0.05

NORMAL_CRITICAL = NormalDist().inv_cdf(1 - SIGNIFICANCE / 2)


def normal_tail(statistic: Column) -> Column:
    """Compute the two-sided normal p-value, P(|Z| > |statistic|), as a column expression.

    Spark has no error function, so this uses the corrected trapezoidal rule of Matta and Reichel
    (1971), which is accurate to double precision with a step of 1/2.
    """
    x, step = F.abs(statistic) / math.sqrt(2), 0.5
    squared_nodes = [(k * step) ** 2 for k in range(1, 13)]
    series_sum = 0.5 / (x * x) + sum_columns(
        math.exp(-node_sq) / (x * x + node_sq) for node_sq in squared_nodes
    )
    p_value = 2 * step / math.pi * x * F.exp(-x * x) * series_sum - 2 / F.expm1(
        2 * math.pi / step * x
    )
    return F.when(x < 1e-4, 1 - 2 * x / math.sqrt(math.pi)).otherwise(p_value)


def student_t_p_value(statistic: float, dof: int) -> float:
    """Compute P(|T| > |statistic|) for Student's t by double-exponential quadrature of its density.

    Normalising by the same integral from zero avoids the gamma functions, which lose precision
    when the degrees of freedom (`dof`) reach the billions.
    """
    grid = np.linspace(-4.5, 4.5, 1201)
    offsets = np.exp(np.pi / 2 * np.sinh(grid))

    def integrate_tail(lower_bound: float) -> float:
        density = np.exp(-(dof + 1) / 2 * np.log1p((lower_bound + offsets) ** 2 / dof))
        return float(np.sum(density * offsets * np.cosh(grid)))

    return integrate_tail(abs(statistic)) / integrate_tail(0.0)


def student_t_critical_value(dof: int) -> float:
    """Find the Student's t critical value for a 95% confidence interval by bisection."""
    low, high = NORMAL_CRITICAL, 1 / SIGNIFICANCE
    while high - low > 1e-13:
        mid = (low + high) / 2
        if student_t_p_value(mid, dof) > SIGNIFICANCE:
            low = mid
        else:
            high = mid
    return high

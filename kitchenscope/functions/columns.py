"""Helpers for column names and nullable doubles."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this threshold are floating-point noise and are reported as zero.
ZERO_TOLERANCE = 1e-9


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_name_collisions(
    names: Iterable[str], reserved: Iterable[str], prefix: str
) -> dict[str, str]:
    """Map each name to a case-insensitively unique column name that is not in `reserved`.

    Names are preserved where possible, with lowercase names taking priority. A colliding name
    gets `prefix`, plus a numeric suffix if it still collides.
    """
    used = {name.lower() for name in reserved}
    resolved = dict.fromkeys(names)
    for name in sorted(resolved, key=lambda name: (name != name.lower(), name)):
        if name.lower() not in used:
            resolved[name] = name
            used.add(name.lower())
    for name in [name for name, alias in resolved.items() if alias is None]:
        candidates = chain(
            [f"{prefix}{name}"], (f"{prefix}{name}_{n}" for n in count(2))
        )
        resolved[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(resolved[name].lower())
    return resolved


def number(value: float | None) -> Column:
    """Create a nullable double literal."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below `ZERO_TOLERANCE` with zero."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return reduce(operator.and_, [named(name).isNotNull() for name in column_names])


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows matching `condition`, which must never be null."""
    return F.avg(condition.cast("double"))

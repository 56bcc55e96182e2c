"""Aggregate expressions for means, variances and correlations.

All support partial aggregation before the shuffle. They use Spark's central moments rather than
sums of squares, so they remain numerically stable for values far from zero.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    greatest,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from fevertrace.functions.numeric import clamp
from fevertrace.functions.parsing import finite_or_null

# Any finite double scaled by this power of two can be squared without overflow.
OVERFLOW_SCALE_FACTOR = 2.0**-600


def varies(x: Column) -> Column:
    """Return whether the group has at least two distinct values."""
    return F.min(x) < F.max(x)


def mean(x: Column, weight: Column | None = None) -> Column:
    """Compute the mean, clamped to ``[min, max]`` so that it is exact for a constant series.

    Floating-point error in the mean would otherwise make a constant series appear to vary.
    """
    average = avg(x) if weight is None else weighted_mean(x, weight)
    return least(greatest(average, F.min(x)), F.max(x))


def variance(x: Column) -> Column:
    """Compute the population variance; exactly 0 with fewer than two distinct values."""
    return when(varies(x), var_pop(x)).otherwise(0.0)


def overflow_safe_statistic(statistic: Callable[[Column], Column], x: Column) -> Column:
    """Compute a mean or standard deviation, falling back to scaled-down values on overflow."""
    return coalesce(
        finite_or_null(statistic(x)),
        statistic(x * OVERFLOW_SCALE_FACTOR) / OVERFLOW_SCALE_FACTOR,
    )


def pearson_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two columns. Any nulls must be in the same rows.

    Returns null if either column has fewer than two distinct values, where ``corr`` raises an
    error or returns floating-point noise.
    """
    return correlation_from_moments(covar_pop(x, y), variance(x), variance(y))


def correlation_from_moments(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute the correlation from a covariance and two variances; null if undefined."""
    r = try_divide(covariance, finite_or_null(sqrt(variance_x) * sqrt(variance_y)))
    return clamp(finite_or_null(r), -1.0, 1.0)


def weighted_mean(x: Column, weight: Column) -> Column:
    """Compute the frequency-weighted mean. Values must be non-null."""
    return try_divide(F.sum(weight * x), F.sum(weight))


def weighted_covariance(x: Column, y: Column, weight: Column) -> Column:
    """Compute the frequency-weighted population covariance. Pairs must be non-null.

    Spark has no weighted moments, but ``cov(w * x, y) - mean_w(x) * cov(w, y)`` equals the weighted
    covariance times the mean weight, and can be computed in a single pass.
    """
    correction = weighted_mean(x, weight) * covar_pop(weight, y)
    return try_divide(covar_pop(weight * x, y) - correction, avg(weight))


def weighted_variance(x: Column, weight: Column) -> Column:
    """Compute the weighted population variance; exactly 0 with fewer than two distinct values."""
    return when(varies(x), weighted_covariance(x, x, weight)).otherwise(0.0)

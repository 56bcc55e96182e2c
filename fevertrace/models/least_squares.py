"""Least-squares regression from moments, computed in one pass for any number of rows or groups."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    try_divide,
    when,
    zeroifnull,
)

from fevertrace.functions.moments import variance, weighted_mean

# Two predictors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_two_predictor_ols(df: DataFrame, y: Column, u: Column, v: Column) -> DataFrame:
    """Regress ``y`` on the predictors ``u`` and ``v``, using the ``n`` rows with no missing values."""
    complete_df = df.select(y.alias("y"), u.alias("u"), v.alias("v")).dropna()
    moments_df = complete_df.agg(
        count("*").alias("n"),
        *[avg(name).alias(f"mean_{name}") for name in "yuv"],
        *[variance(col(name)).alias(f"cov_{name}{name}") for name in "yuv"],
        *[covar_pop(a, b).alias(f"cov_{a}{b}") for a, b in ("uv", "uy", "vy")],
    )
    explained_variance = col("slope_u") * col("cov_uy") + col("slope_v") * col("cov_vy")
    r_squared = try_divide(explained_variance, "cov_yy").alias("r_squared")
    return solve_two_predictor_ols(moments_df).select(
        "n", "intercept", "slope_u", "slope_v", r_squared
    )


def solve_two_predictor_ols(moments_df: DataFrame) -> DataFrame:
    """Add ``intercept, slope_u, slope_v`` to each row; all are null if there is no unique solution.

    Requires the columns ``mean_y, mean_u, mean_v`` and ``cov_uu, cov_vv, cov_uv, cov_uy, cov_vy``.
    """
    uu, vv, uv, uy, vy = (col(f"cov_{pair}") for pair in ("uu", "vv", "uv", "uy", "vy"))
    determinant = uu * vv - uv * uv
    is_full_rank = (
        (uu > 0) & (vv > 0) & (determinant > COLLINEARITY_TOLERANCE * uu * vv)
    )
    slopes = {
        "slope_u": when(is_full_rank, (uy * vv - vy * uv) / determinant),
        "slope_v": when(is_full_rank, (vy * uu - uy * uv) / determinant),
    }
    mean_linear_term = col("slope_u") * col("mean_u") + col("slope_v") * col("mean_v")
    return moments_df.withColumns(slopes).withColumn(
        "intercept", col("mean_y") - mean_linear_term
    )


def fit_ridge(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    weight: Column,
    penalty: float,
) -> dict[str, float]:
    """Fit a ridge regression without an intercept, minimising weighted mean squared error plus
    ``penalty`` times the squared L2 norm of the coefficients. Empty input gives all zeros.
    """
    terms = [*map(col, feature_cols), target]
    cross_moments = [
        zeroifnull(weighted_mean(a * b, weight)) for a in terms[:-1] for b in terms
    ]
    normal_eqs = np.reshape(
        df.agg(array(*cross_moments)).first()[0], (len(feature_cols), len(terms))
    )
    solution = np.linalg.solve(
        normal_eqs[:, :-1] + penalty * np.eye(len(feature_cols)), normal_eqs[:, -1]
    )
    return dict(zip(feature_cols, solution.tolist(), strict=True))

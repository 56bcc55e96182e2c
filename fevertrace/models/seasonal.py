"""Imputation of missing dates from an annual sinusoid fitted to each series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    date_add,
    explode,
    lit,
    sequence,
    sin,
    unix_date,
)

from fevertrace.models.least_squares import solve_two_predictor_ols
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.series import days_until_next_row

DAYS_PER_YEAR = 365.25


def impute_from_seasonal_curve(
    df: DataFrame, value_col: str, by: Sequence[str], date_col: str, min_days: int = 30
) -> DataFrame:
    """Return one row per missing date within a series, with ``fitted`` and the series' ``n_train``.

    The curve ``a + b*sin(x) + c*cos(x)`` is fitted to all rows of each series with at least
    ``min_days`` distinct dates. Fitting daily means weighted by row count gives the same curve
    while limiting each series to one row per date.
    """
    daily_df = (
        drop_incomplete_rows(df, *by, date_col, value_col)
        .groupBy(*by, date_col)
        .agg(count("*").alias("n"), avg(value_col).alias("y"))
        .withColumns(
            {
                "u": sin(_day_of_year_angle(date_col)),
                "v": cos(_day_of_year_angle(date_col)),
            }
        )
    )
    series_window = (
        Window.partitionBy(*by)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def weighted_mean(term: Column) -> Column:
        return F.sum(col("n") * term).over(series_window) / col("n_train")

    def deviation(name: str) -> Column:
        return col(name) - col(f"mean_{name}")

    counts = {
        "n_days": count("*").over(series_window),
        "n_train": F.sum("n").over(series_window),
    }
    covariances = {
        f"cov_{a}{b}": weighted_mean(deviation(a) * deviation(b))
        for a, b in ("uu", "vv", "uv", "uy", "vy")
    }
    before_gaps_df = (
        daily_df.withColumns({"span": days_until_next_row(by, date_col)} | counts)
        .withColumns({f"mean_{name}": weighted_mean(col(name)) for name in "yuv"})
        .withColumns(covariances)
        .where((col("n_days") >= min_days) & (col("span") > 1))
    )
    seasonal_term = col("slope_u") * sin(_day_of_year_angle(date_col)) + col(
        "slope_v"
    ) * cos(_day_of_year_angle(date_col))
    return (
        solve_two_predictor_ols(before_gaps_df)
        .withColumn("offset", explode(sequence(lit(1), col("span") - 1)))
        .withColumn(date_col, date_add(date_col, "offset"))
        .select(
            *by, date_col, (col("intercept") + seasonal_term).alias("fitted"), "n_train"
        )
    )


def _day_of_year_angle(date_col: str) -> Column:
    """Convert a date to its annual phase in radians. The origin does not affect the fitted curve."""
    return unix_date(date_col) * (2 * math.pi / DAYS_PER_YEAR)

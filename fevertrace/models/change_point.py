"""Single change point detection for a shift in the mean of a time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from fevertrace.functions import moments
from fevertrace.operators.missing import drop_incomplete_rows

# Splits whose errors are within this relative tolerance are treated as ties.
TIE_TOLERANCE = 1e-9


def find_change_points(
    df: DataFrame, value_col: str, by: Sequence[str], date_col: str
) -> DataFrame:
    """Find the ``change_date`` that best splits each series into two constant-mean segments.

    Ties go to the earliest date. Also returns the row count and mean of each segment, with the
    change date in the second. A series needs two distinct dates and two distinct values. All
    splits are scored at once using running sums over daily aggregates.
    """
    daily_df = (
        drop_incomplete_rows(df, *by, date_col, value_col)
        .groupBy(*by, date_col)
        .agg(
            count("*").alias("n"),
            moments.mean(col(value_col)).alias("level"),
            moments.variance(col(value_col)).alias("spread"),
        )
    )
    series_window = Window.partitionBy(*by).orderBy(date_col)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n")
    daily_mean = col("level")
    deviation = col("deviation")

    means_differ = F.min(daily_mean).over(full_window) < F.max(daily_mean).over(
        full_window
    )
    centred_df = daily_df.withColumns(
        {
            "deviation": daily_mean
            - F.sum(n * daily_mean).over(full_window) / F.sum(n).over(full_window),
            "n_all": F.sum(n).over(full_window),
            "varies": means_differ | (F.max("spread").over(full_window) > 0),
        }
    ).where("varies")

    # A split's explained sum of squares is s^2/n1 + s^2/n2, where s sums one segment's deviations.
    total_ss = F.sum(n * (col("spread") + deviation * deviation)).over(full_window)
    n_before = F.sum(n).over(preceding_window)
    cusum = F.sum(n * deviation).over(preceding_window)
    explained_ss = cusum**2 * (1 / n_before + 1 / (col("n_all") - n_before))
    is_best = col("error") <= F.min("error").over(full_window) * (1 + TIE_TOLERANCE)
    scored_df = (
        centred_df.withColumn("error", F.abs(total_ss - explained_ss))
        .withColumn("best_day", when(is_best, col(date_col)))
        .withColumn("change_date", F.min("best_day").over(full_window))
        .where(isnotnull("change_date"))
    )

    def row_count_if(condition: Column) -> Column:
        return when(condition, n)

    is_before = col(date_col) < col("change_date")
    is_after = col(date_col) >= col("change_date")
    return scored_df.groupBy(*by, "change_date").agg(
        F.sum(row_count_if(is_before)).alias("n_before"),
        F.sum(row_count_if(is_after)).alias("n_after"),
        moments.weighted_mean(daily_mean, row_count_if(is_before)).alias("mean_before"),
        moments.weighted_mean(daily_mean, row_count_if(is_after)).alias("mean_after"),
    )

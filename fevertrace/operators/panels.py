"""Aggregate raw or pre-aggregated tables to a common grain for one-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    when,
)

from fevertrace.functions.moments import mean
from fevertrace.operators.missing import drop_incomplete_rows

# Columns added by pre-aggregation: the row count, and the prefixes for sums and grouping flags.
N_ROWS = "_n_rows"
TOTAL = "_total_"
IS_BY = "_is_by_"


def aggregate_by_grains(
    df: DataFrame, grains: Sequence[Sequence[str]], numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and each numeric column's mean and sum at several grains in one pass.

    The grains must not share a key. In the rows of other grains a key is null and its flag false,
    so ``count_per_key`` and ``mean_per_key`` give the same result on the output as on the raw rows.
    """
    keys = [key for grain in grains for key in grain]
    # Group rows with null values separately, so a row count is also the number of values summed.
    null_flags = {f"_lacks_{name}": isnull(name) for name in numeric_cols}
    grouping_sets = [[*grain, *null_flags] for grain in grains]
    return (
        df.withColumns(null_flags)
        .groupingSets(grouping_sets, *keys, *null_flags)
        .agg(
            count("*").alias(N_ROWS),
            *[(grouping(key) == 0).alias(IS_BY + key) for key in keys],
            *[mean(col(name)).alias(name) for name in numeric_cols],
            *[F.sum(name).alias(TOTAL + name) for name in numeric_cols],
        )
        .drop(*null_flags)
    )


def count_per_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key. Keys containing a null are dropped, as they never match in a join."""
    n_rows = F.sum(N_ROWS) if N_ROWS in df.columns else count("*")
    return drop_incomplete_rows(df, *keys).groupBy(*keys).agg(n_rows.alias(output_col))


def mean_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the unweighted mean per non-null key; null if all of the key's values are null."""
    average = (
        _mean_from_aggregates(value_col)
        if N_ROWS in df.columns
        else mean(col(value_col))
    )
    return drop_incomplete_rows(df, *keys).groupBy(*keys).agg(average.alias(output_col))


def _mean_from_aggregates(value_col: str) -> Column:
    """Compute the mean of the raw rows from pre-aggregated sums and counts.

    The result is clamped so that identical values average to exactly that value.
    """
    average = F.sum(TOTAL + value_col) / F.sum(when(isnotnull(value_col), col(N_ROWS)))
    return least(greatest(average, F.min(value_col)), F.max(value_col))

"""Pearson and rank correlations: between columns, per group, and pooled from group summaries."""

from collections.abc import Callable, Sequence
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    date_add,
    date_from_unix_date,
    explode,
    first,
    floor,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from fevertrace.functions import moments
from fevertrace.functions.generators import explode_records
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.ranking import cumulative_counts, sort_key
from fevertrace.sources.folders import materialise

NullStrategy = Literal["zero", "skip"]
MOMENT_COLUMNS = ("mean_x", "mean_y", "var_x", "var_y", "cov")


def correlate(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), nulls: NullStrategy = "zero"
) -> DataFrame:
    """Compute ``n_pairs`` and Pearson's ``r`` for two columns, overall or per group."""
    return pairwise_correlations(df, [x, y], by, nulls).drop("col_a", "col_b")


def pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    nulls: NullStrategy = "zero",
) -> DataFrame:
    """Compute one row of ``col_a, col_b, n_pairs, r`` per group and column pair, in one pass.

    With ``nulls="zero"`` a null is treated as 0, as in ``DataFrame.corr``. With ``"skip"`` each
    pair uses only the rows where both values are non-null, as in SQL. ``r`` is null if either
    column has fewer than two distinct values.
    """
    return correlations_from_moments(
        _aggregate_column_pairs(df, columns, by, nulls, _covariance_aggregates)
    )


def pairwise_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    nulls: NullStrategy = "zero",
) -> DataFrame:
    """Like ``pairwise_correlations``, but return mergeable ``MOMENT_COLUMNS`` instead of ``r``."""
    return _aggregate_column_pairs(df, columns, by, nulls, _moment_aggregates)


def _aggregate_column_pairs(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    nulls: NullStrategy,
    build_aggregates: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    if nulls not in ("zero", "skip"):
        raise ValueError(f"nulls must be 'zero' or 'skip', not {nulls!r}")
    numeric_cols = {name: col(name).cast("double") for name in columns}
    if nulls == "zero":
        numeric_cols = {
            name: zeroifnull(column) for name, column in numeric_cols.items()
        }

    def summarise_pair(name_a: str, name_b: str) -> dict[str, object]:
        x, y = col(name_a), col(name_b)
        if nulls == "skip":
            x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
        return {"col_a": name_a, "col_b": name_b} | build_aggregates(x, y)

    pairs = explode_records(
        summarise_pair(*names) for names in combinations(columns, 2)
    )
    return df.withColumns(numeric_cols).groupBy(*by).agg(pairs)


def _covariance_aggregates(x: Column, y: Column) -> dict[str, Column]:
    return {
        "n_pairs": count(x),
        "var_x": moments.variance(x),
        "var_y": moments.variance(y),
        "cov": covar_pop(x, y),
    }


def _moment_aggregates(x: Column, y: Column) -> dict[str, Column]:
    return _covariance_aggregates(x, y) | {
        "mean_x": moments.mean(x),
        "mean_y": moments.mean(y),
    }


def merge_moments(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial moments into the moments of all underlying pairs, overall or per group."""
    n = col("n_pairs")
    mean_x = col("mean_x")
    mean_y = col("mean_y")

    def pool_within_groups(name: str) -> Column:
        return moments.weighted_mean(col(name), n)

    grouped = summaries.where(n > 0).groupBy(*by)
    return grouped.agg(
        F.sum(n).alias("n_pairs"),
        moments.mean(mean_x, n).alias("mean_x"),
        moments.mean(mean_y, n).alias("mean_y"),
        (pool_within_groups("var_x") + moments.weighted_variance(mean_x, n)).alias(
            "var_x"
        ),
        (pool_within_groups("var_y") + moments.weighted_variance(mean_y, n)).alias(
            "var_y"
        ),
        (
            pool_within_groups("cov") + moments.weighted_covariance(mean_x, mean_y, n)
        ).alias("cov"),
    )


def correlations_from_moments(summaries: DataFrame) -> DataFrame:
    """Replace the moment columns with the correlation ``r``."""
    r = moments.correlation_from_moments(col("cov"), col("var_x"), col("var_y"))
    return summaries.withColumns({"n_pairs": zeroifnull("n_pairs"), "r": r}).drop(
        *MOMENT_COLUMNS
    )


def spearman_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's correlation for each column pair, skipping rows missing any column.

    Ranks are exact, and ties get their average rank. Only distinct values are ranked.
    """
    complete_df = materialise(drop_incomplete_rows(df.select(*columns)))
    values = complete_df.select(posexplode(array(*columns)).alias("position", "value"))
    mean_rank = (col("n_below") + (col("n") + 1) / 2).alias("_rank")
    distributions = cumulative_counts(values, "value", ["position"])
    ranks = materialise(distributions.select("position", "value", mean_rank))
    ranked = complete_df
    for position, name in enumerate(columns):
        column_ranks = ranks.where(col("position") == position).select(
            col("value").alias(name), "_rank"
        )
        joined = Lookup(column_ranks, [name], is_stored=True).attach(
            ranked, same_keys=complete_df
        )
        ranked = joined.drop(name).withColumnRenamed("_rank", name)
    return pairwise_correlations(ranked, columns)


def correlate_with_lookup(
    df: DataFrame, x: str, lookup_df: DataFrame, y: str, keys: Sequence[str]
) -> DataFrame:
    """Correlate ``x`` in ``df`` with ``y`` in ``lookup_df``, joining on ``keys``.

    Pairs with a missing value are skipped. ``df`` is pre-aggregated to one row per key, so the
    join has no skew and needs no broadcast.
    """
    per_key = (
        drop_incomplete_rows(df, x)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_pairs"),
            moments.mean(col(x)).alias("mean_x"),
            moments.variance(col(x)).alias("var_x"),
        )
    )
    y_moments = {"mean_y": col(y).cast("double"), "var_y": lit(0.0), "cov": lit(0.0)}
    summaries = per_key.join(
        drop_incomplete_rows(lookup_df, y).withColumns(y_moments), list(keys)
    )
    return correlations_from_moments(merge_moments(summaries))


def rolling_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str], day: str, n_days: int
) -> DataFrame:
    """Compute the correlation over a trailing window of ``n_days`` calendar days.

    Returns one row per series and day with complete pairs. Rows are pre-aggregated by day, so the
    window size does not depend on the number of rows per day. Each series is partitioned into
    blocks of ``n_days``, each preceded by a copy of the previous block. A block's first day with
    pairs falls in all of its windows, so sums of deviations from that day are numerically stable.
    """
    daily = (
        drop_incomplete_rows(df, *by, day, x, y)
        .groupBy(*by, unix_date(day).alias("day_no"))
        .agg(
            *[
                moment.alias(name)
                for name, moment in _moment_aggregates(col(x), col(y)).items()
            ]
        )
    )
    source_block = floor(col("day_no") / n_days)
    in_source_block = source_block == col("block")
    block_window = Window.partitionBy("sort_key", *by, "block").orderBy("day_no")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def subtract_baseline(mean: Column) -> Column:
        return mean - first(when(in_source_block, mean), ignorenulls=True).over(
            full_block_window
        )

    blocks = daily.withColumn("block", explode(array(source_block, source_block + 1)))
    deviations = blocks.withColumn("sort_key", sort_key(*by, "block")).withColumns(
        {"dx": subtract_baseline(col("mean_x")), "dy": subtract_baseline(col("mean_y"))}
    )
    n = col("n_pairs")
    dx = col("dx")
    dy = col("dy")
    terms = {
        "n_pairs": n,
        "sum_x": n * dx,
        "sum_y": n * dy,
        "sum_xx": n * (col("var_x") + dx * dx),
        "sum_yy": n * (col("var_y") + dy * dy),
        "sum_xy": n * (col("cov") + dx * dy),
    }
    rolling_window = block_window.rangeBetween(1 - n_days, 0)
    sums = deviations.withColumns(
        {name: F.sum(term).over(rolling_window) for name, term in terms.items()}
    )

    def sum_centred_products(a: str, b: str) -> Column:
        return col(f"sum_{a}{b}") - col(f"sum_{a}") * col(f"sum_{b}") / col("n_pairs")

    return correlations_from_moments(
        sums.where(in_source_block).select(
            *by,
            date_from_unix_date("day_no").alias(day),
            "n_pairs",
            sum_centred_products("x", "y").alias("cov"),
            sum_centred_products("x", "x").alias("var_x"),
            sum_centred_products("y", "y").alias("var_y"),
        )
    )


def lagged_correlation(
    leading_df: DataFrame,
    x: str,
    lagging_df: DataFrame,
    y: str,
    by: Sequence[str],
    day: str,
    max_lag: int,
) -> DataFrame:
    """Correlate each day's ``x`` with ``y`` from ``lag_days`` later, for lags in both directions.

    Both inputs must have one row per series and day.
    """
    lags = explode(sequence(lit(-max_lag), lit(max_lag)))
    shifted = leading_df.withColumn("lag_days", lags).withColumn(
        day, date_add(day, "lag_days")
    )
    return correlate(
        shifted.join(lagging_df, [*by, day]), x, y, [*by, "lag_days"], nulls="skip"
    )

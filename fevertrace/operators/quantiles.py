"""Approximate (sketch-based) and exact quantiles, computed without interpolation."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    when,
    zeroifnull,
)

from fevertrace.functions.generators import explode_records
from fevertrace.operators.ranking import cumulative_counts
from fevertrace.operators.sketches import merge_group

# A KLL sketch of size k has a rank error of about 3 / k at 99% confidence. Use twice that size.
SKETCH_ERROR_FACTOR = 6
MAX_SKETCH_SIZE = 2**16 - 1


def quantile_sketch(value: Column, probs: Sequence[float], rank_error: float) -> Column:
    """Aggregate values into an array of approximate quantiles, each within ``rank_error``.

    Nulls and NaNs are ignored. The sketch uses half the error budget, since merging adds error.
    """
    return percentile_approx(
        nanvl(value, lit(None)), list(probs), math.ceil(2 / rank_error)
    )


def partial_sketch(value: Column, rank_error: float) -> Column:
    """Aggregate values into a KLL sketch for ``merge_quantile_sketches``. Suits few large groups."""
    sketch_size = max(math.ceil(SKETCH_ERROR_FACTOR / rank_error), 200)
    if sketch_size > MAX_SKETCH_SIZE:
        raise ValueError(
            f"no sketch keeps a rank error of {rank_error}; use exact_quantiles"
        )
    return kll_sketch_agg_double(value.cast("double"), sketch_size)


def merge_quantile_sketches(
    sketch_col: str, count_col: str, probs: Sequence[float]
) -> Column:
    """Merge partial sketches into an array of quantiles, or null if their total count is zero."""
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double(sketch_col), lit(list(probs))
    )
    return when(F.sum(count_col) > 0, quantiles)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Return ``column_name, prob, n, quantile`` per group, column and probability, in one pass."""
    sketches_df = df.groupBy(*by, merge_group()).agg(
        *[count(nanvl(name, lit(None))).alias(f"n_{name}") for name in columns],
        *[partial_sketch(col(name), rank_error).alias(name) for name in columns],
    )
    summaries = explode_records(
        {
            "column_name": name,
            "n": zeroifnull(F.sum(f"n_{name}")),
            "quantiles": merge_quantile_sketches(name, f"n_{name}", probs),
        }
        for name in columns
    )
    return (
        sketches_df.groupBy(*by)
        .agg(summaries)
        .select("*", posexplode(lit(list(probs))).alias("position", "prob"))
        .select(
            *by,
            "column_name",
            "prob",
            "n",
            get("quantiles", "position").alias("quantile"),
        )
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``column_name``, ``n`` and each quantile named in ``probs``, per group and column.

    Uses the nearest-rank method: the value at position ``ceil(prob * n)`` in ascending order.
    """
    value_array = array(*[nanvl(name, lit(None)) for name in columns])
    values_df = df.select(*by, posexplode(value_array).alias("position", "value"))
    keys = [*by, "position"]
    cumulative_count = col("n_below") + col("n")
    quantiles = [
        quantile_from_cumulative_counts(
            col("value"), cumulative_count, col("n_group"), prob
        ).alias(name)
        for name, prob in probs.items()
    ]
    distribution_df = cumulative_counts(values_df, "value", keys)
    column_name = lit(list(columns))[col("position")].alias("column_name")
    summary_df = distribution_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
    return summary_df.select(*by, column_name, "n", *probs)


def quantile_from_cumulative_counts(
    value: Column, cumulative_count: Column, group_count: Column, prob: float
) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches ``prob * group_count``."""
    # Use integer arithmetic to avoid floating-point error at boundaries such as 0.9 * 10.
    fraction = Fraction(prob).limit_denominator(100_000)
    return F.min(
        when(
            cumulative_count * fraction.denominator >= group_count * fraction.numerator,
            value,
        )
    )

"""Sigma clipping: removing far-out values again and again until none stands out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from fevertrace.functions.moments import weighted_mean, weighted_variance
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.reshape import repartition_by_keys, union_by_name
from fevertrace.sources.folders import materialise

# A value exactly on the limit stays, whichever way the limit was rounded.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clipped_means(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    n_deviations: float = 3.0,
    max_histogram_size: int = 10_000,
) -> DataFrame:
    """Per group: ``n`` values at the start, ``n_kept`` at the end, and the ``mean`` of those.

    A pass removes all values strictly more than ``n_deviations`` sample deviations from the mean
    of those that remain. Rows with a null key or value are left out.

    The work is done on each group's histogram. One of up to ``max_histogram_size`` distinct values
    is packed into a row and clipped there; larger ones stay spread out and take a job per pass.
    """
    keys = list(by)
    histograms = materialise(
        drop_incomplete_rows(rows, *keys, value)
        .groupBy(*keys, col(value).cast("double").alias("value"))
        .agg(count("*").alias("weight"))
    )
    sizes = histograms.groupBy(*keys).agg(
        count("*").alias("size"), F.sum("weight").alias("n")
    )
    large = Lookup(sizes.where(col("size") > max_histogram_size).drop("size"), keys)
    if large.summary.n_rows == 0:
        return _clip_with_arrays(histograms, keys, n_deviations)
    return union_by_name(
        [
            _clip_with_arrays(large.attach(histograms, "anti"), keys, n_deviations),
            _clip_iteratively(large.attach(histograms), keys, n_deviations),
        ]
    )


def _clipping_threshold(
    n: Column, squared_deviations: Column, n_deviations: float
) -> Column:
    """How far from the mean a value may lie; null, so no limit, if there is no spread."""
    variance = try_divide(squared_deviations, n - 1)
    return when(variance > 0, n_deviations * ROUNDING_TOLERANCE_FACTOR * sqrt(variance))


def _within(value: Column, mean: Column, reach: Column) -> Column:
    return coalesce(F.abs(value - mean) <= reach, lit(True))


def _clip_with_arrays(
    histograms: DataFrame, keys: list[str], n_deviations: float
) -> DataFrame:
    def state(kept: Column, settled: Column) -> Column:
        return struct(kept.alias("kept"), settled.alias("settled"))

    def one_pass(bins: Column) -> Column:
        def clip(moments: Column) -> Column:
            reach = _clipping_threshold(moments["n"], moments["squares"], n_deviations)
            kept = F.filter(
                bins, lambda entry: _within(entry["value"], moments["mean"], reach)
            )
            return state(kept, size(kept) == size(bins))

        return aggregate(bins, _empty_moments(), _welford_update, clip)

    # Every pass but the last removes a bin, so there are never more passes than bins.
    final = aggregate(
        "bins",
        state(col("bins"), lit(False)),
        lambda now, _: when(now["settled"], now).otherwise(one_pass(now["kept"])),
        lambda last: aggregate(last["kept"], _empty_moments(), _welford_update),
    )
    groups = repartition_by_keys(histograms, *keys).groupBy(*keys)
    packed = groups.agg(
        F.sum("weight").alias("n"),
        sort_array(collect_list(struct("value", "weight"))).alias("bins"),
    )
    return packed.withColumn("final", final).select(
        *keys, "n", col("final.n").alias("n_kept"), "final.mean"
    )


def _empty_moments() -> Column:
    zero = lit(0.0)
    return struct(
        lit(0).cast("bigint").alias("n"), zero.alias("mean"), zero.alias("squares")
    )


def _welford_update(moments: Column, entry: Column) -> Column:
    """Welford's update of a count, mean and sum of squared deviations by one weighted value."""
    n = moments["n"] + entry["weight"]
    deviation = entry["value"] - moments["mean"]
    shift = deviation * (entry["weight"] / n)
    return struct(
        n.alias("n"),
        (moments["mean"] + shift).alias("mean"),
        (moments["squares"] + deviation * shift * moments["n"]).alias("squares"),
    )


def _clip_iteratively(
    histograms: DataFrame, keys: list[str], n_deviations: float
) -> DataFrame:
    value, weight = col("value"), col("weight")
    n_kept = F.sum(weight)
    mean = weighted_mean(value, weight)
    reach = _clipping_threshold(
        n_kept, n_kept * weighted_variance(value, weight), n_deviations
    )
    settled = _within(F.min(value), mean, reach) & _within(F.max(value), mean, reach)
    finished = []
    remaining = histograms
    while not remaining.isEmpty():
        summaries = remaining.groupBy(*keys).agg(
            F.max("n").alias("n_start"),
            n_kept.alias("n_kept"),
            mean.alias("mean"),
            reach.alias("reach"),
            settled.alias("settled"),
        )
        groups = Lookup(summaries, keys)
        finished.append(groups.table.where("settled"))
        goes_on = ~col("settled") & _within(value, col("mean"), col("reach"))
        remaining = materialise(
            groups.attach(remaining).where(goes_on).select(*histograms.columns)
        )
    return union_by_name(finished).select(
        *keys, col("n_start").alias("n"), "n_kept", "mean"
    )

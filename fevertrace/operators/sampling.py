"""Deterministic sampling. Randomness is hash-based, so a retried task samples the same rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fevertrace.functions.records import fingerprint
from fevertrace.operators.correlation import correlate
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import add_row_numbers, top_k

MANTISSA_VALUES = 2**53


def sample_per_group(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement; ``n_group`` is the group size.

    Each row, including each duplicate, gets an exponentially distributed arrival time, and the
    earliest are selected. Times depend only on row content, not on row order or file layout.
    """
    columns = df.columns
    # Join on a struct so that null keys match.
    group_key = struct(*by).alias("_group")
    group_sizes_df = (
        df.groupBy(*by).agg(count("*").alias("n_group")).select(group_key, "n_group")
    )
    distinct_df = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .select("*", fingerprint(columns, seed).alias("_fingerprint"))
    )

    def interarrival_time(position: Column) -> Column:
        # The minimum of m exponential variables is exponential with 1/m of the mean, so a row with
        # millions of duplicates only needs its first few arrival times.
        n_remaining = col("_copies") - position + 1
        return (
            -log(_seeded_uniform(col("_fingerprint"), position.cast("bigint")))
            / n_remaining
        )

    def select_earliest(input_df: DataFrame, arrival_time: Column) -> DataFrame:
        return top_k(
            input_df.withColumn("_time", arrival_time), ["_time"], sample_size, by
        ).drop("place")

    # A duplicate can only be sampled if the first copy of its row is.
    candidates_df = select_earliest(distinct_df, interarrival_time(lit(1)))
    copy_number = explode(sequence(lit(1), least("_copies", lit(sample_size))))
    arrival_time = aggregate(
        sequence(lit(1), "_copy"), lit(0.0), lambda acc, n: acc + interarrival_time(n)
    )
    sampled_df = select_earliest(
        candidates_df.withColumn("_copy", copy_number), arrival_time
    )
    return (
        sampled_df.select(*columns, group_key)
        .join(group_sizes_df, "_group")
        .select(*columns, "n_group")
    )


def _seeded_uniform(*seeds: Column) -> Column:
    """Return a uniform pseudorandom number in (0, 1] that depends only on the seeds."""
    return (pmod(xxhash64(*seeds), lit(MANTISSA_VALUES)) + 1) / MANTISSA_VALUES


def bootstrap_correlation(
    pairs_df: DataFrame,
    x: str,
    y: str,
    keys: Sequence[str],
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_pairs``, ``r`` and the bootstrap percentile interval ``r_low`` to ``r_high``.

    Nulls are treated as 0, and ``keys`` uniquely identify a pair. Each resample draws ``n_pairs``
    pairs with replacement. Resampling is done with a join, so neither the input nor a resample has
    to fit on a single node.
    """
    pair_lookup = Lookup(
        add_row_numbers(pairs_df, keys).select("place", x, y), ["place"], is_stored=True
    )
    n_pairs = lit(max(pair_lookup.summary.n_rows, 1))
    draw_id = col("id")
    # Resample 0 includes every pair exactly once, so it yields the observed correlation.
    pair_index = when(draw_id < n_pairs, draw_id).otherwise(
        pmod(xxhash64(lit(seed), draw_id), n_pairs)
    )
    draws_df = pairs_df.sparkSession.range(
        (n_resamples + 1) * pair_lookup.summary.n_rows
    ).select(
        floor(draw_id / n_pairs).alias("resample"), (pair_index + 1).alias("place")
    )
    is_observed = col("resample") == 0
    resampled_r = when(~is_observed, col("r"))
    tail_prob = (1 - confidence) / 2
    return correlate(pair_lookup.attach(draws_df), x, y, ["resample"]).agg(
        zeroifnull(F.max("n_pairs")).alias("n_pairs"),
        F.max(when(is_observed, col("r"))).alias("r"),
        percentile(resampled_r, tail_prob).alias("r_low"),
        percentile(resampled_r, 1 - tail_prob).alias("r_high"),
    )

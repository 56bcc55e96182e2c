"""Build SCD Type 2 history: the validity period of each state of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from fevertrace.operators.ranking import assign_range_buckets, sort_key
from fevertrace.operators.reshape import SHARD, shard_by_key


def build_state_history(
    versions: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    n_buckets: int = 1,
) -> DataFrame:
    """Collapse each key's consecutive versions with the same state into one validity period.

    The input must have one version per key and time. ``version_no`` numbers a key's periods from
    1. ``valid_from`` is the period's first time and ``valid_to`` is the start of the next period,
    or null for the last one. State comparison is null-safe.

    Versions are shuffled once, by ``shard_by_key`` with ``n_buckets``, and the output keeps that
    partitioning. Only skewed keys, with too many versions for one task, are split into ranges.
    """
    regular_df, skewed_df = shard_by_key(
        versions.select(key, time_col, *state_cols), key, n_buckets
    )
    key_window = Window.partitionBy("_hash", SHARD, key).orderBy(time_col)
    periods = (
        regular_df.where(isnotnull(key))
        .select(
            SHARD,
            key,
            time_col,
            sort_key(key).alias("_hash"),
            struct(*state_cols).alias("_state"),
        )
        .withColumn(
            "_differs", ~col("_state").eqNullSafe(lag("_state").over(key_window))
        )
        .where("_differs")
        .select(
            key,
            row_number().over(key_window).alias("version_no"),
            "_state.*",
            col(time_col).alias("valid_from"),
            lead(time_col).over(key_window).alias("valid_to"),
        )
    )
    if skewed_df is None:
        return periods
    return periods.unionByName(
        _build_state_history_by_range(skewed_df, key, time_col, state_cols)
    )


def _build_state_history_by_range(
    versions: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Like ``build_state_history``, but handle skewed keys at the cost of several shuffles.

    A key's versions may span several ranges, and changes are detected within each range. Only one
    summary row per range is compared across ranges, so a key may have any number of versions.
    """
    version_time = col(time_col)
    range_keys = [key, "_range"]
    states = versions.select(key, time_col, struct(*state_cols).alias("_state"))
    range_window = Window.partitionBy(*range_keys).orderBy(time_col)
    key_window = Window.partitionBy(key)
    has_changed = ~col("_state").eqNullSafe(lag("_state").over(range_window))
    period_starts = (
        assign_range_buckets(states, [key, time_col])
        .withColumn("_differs", has_changed)
        .where("_differs")
        .withColumns(
            {
                "_number": row_number().over(range_window),
                "_next": lead(time_col).over(range_window),
            }
        )
    )

    cross_range_window = key_window.orderBy("_range")
    continues_previous = (
        col("_first").eqNullSafe(lag("_last").over(cross_range_window)).cast("int")
    )
    n_new_periods = col("_n_openings") - col("_continues")
    first_change = when(col("_continues") == 0, col("_start")).otherwise(col("_change"))
    later_ranges_window = key_window.orderBy(desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_summaries = (
        period_starts.groupBy(*range_keys)
        .agg(
            count("*").alias("_n_openings"),
            min_by("_state", version_time).alias("_first"),
            max_by("_state", version_time).alias("_last"),
            F.min(version_time).alias("_start"),
            F.min("_next").alias("_change"),
        )
        .withColumn("_continues", continues_previous)
        .select(
            *range_keys,
            "_continues",
            (F.sum(n_new_periods).over(cross_range_window) - col("_n_openings")).alias(
                "_offset"
            ),
            F.min(first_change).over(later_ranges_window).alias("_later_change"),
        )
    )
    return (
        period_starts.join(range_summaries, range_keys)
        .where(col("_number") > col("_continues"))
        .select(
            key,
            (col("_offset") + col("_number")).cast("int").alias("version_no"),
            "_state.*",
            version_time.alias("valid_from"),
            coalesce("_next", "_later_change").alias("valid_to"),
        )
    )

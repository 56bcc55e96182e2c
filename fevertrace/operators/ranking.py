"""Top-k, row numbers and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.files import ROWS_PER_PARTITION_ID
from fevertrace.sources.folders import checkpoint, materialise

SortOrder = Sequence[Column | str]


def sort_key(*keys: str) -> Column:
    """Return a hash of a window's partition keys, to prepend to them as a sort prefix.

    Spark's sort is only fast when the first eight bytes differ, and IDs often share that prefix.
    """
    return xxhash64(*keys)


def top_k(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows by ``order``, overall or per group, ranked from 1 in ``place``.

    Each task keeps only its local top ``k`` rows before the shuffle. For groups, Spark applies this
    optimisation for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    candidates_df = df if by else df.orderBy(*order).limit(k)
    partition_keys = [sort_key(*by), *by] if by else []
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return candidates_df.withColumn("place", row_number).where(col("place") <= k)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key: the greatest by the ``order`` columns, with nulls ranked lowest."""
    descending = [desc_nulls_last(name) for name in order]
    return top_k(df, descending, 1, by=keys).drop("place")


def add_row_numbers(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort the rows globally by ``order`` and add a 1-based row number as ``place``.

    Each range partition numbers its rows locally, offset by the row count of preceding partitions.
    """
    local_index = monotonically_increasing_id() % ROWS_PER_PARTITION_ID
    bucketed_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_position": local_index}
        )
    )
    row_number = _compute_range_offset(bucketed_df, count("*")) + col("_position") + 1
    return bucketed_df.select(*df.columns, row_number.alias("place"))


def assign_range_buckets(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` into task-sized buckets and add the bucket ID as ``_range``."""
    # Range boundaries are sampled, so materialise them to keep downstream reads consistent.
    return materialise(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def add_running_totals(df: DataFrame, order: SortOrder, amount_col: str) -> DataFrame:
    """Add ``before``, the sum of the integer column ``amount_col`` over all preceding rows.

    Rows are split into ranges of roughly equal size, even if the leading sort keys are skewed.
    """
    bucketed_df = assign_range_buckets(df, order)
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = zeroifnull(F.sum(amount_col).over(preceding_window))
    running_total = _compute_range_offset(bucketed_df, F.sum(amount_col)) + local_total
    return bucketed_df.withColumn("before", running_total).drop("_range")


def _compute_range_offset(bucketed_df: DataFrame, total_agg: Column) -> Column:
    """Sum ``total_agg`` over all preceding ranges. Collects one value per range to the driver."""
    totals = dict(bucketed_df.groupBy("_range").agg(zeroifnull(total_agg)).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return lit(list(accumulate(preceding_totals, initial=0)))[col("_range")]


def cumulative_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the exact distribution of ``value_col`` per group, with one row per distinct value.

    ``n`` is the value's count, ``n_below`` the count of smaller values and ``n_group`` the group
    total. Nulls get a row but are not counted. Each group is split into value ranges that are
    summed independently, so groups can be arbitrarily large.
    """
    counts_df = df.groupBy(*by, value_col).agg(count(value_col).alias("n"))
    bucketed_df = assign_range_buckets(counts_df, [*by, value_col])
    group_window = Window.partitionBy(*by)
    n = col("n")
    # Prepend one offset row per group and range, holding the preceding count and the group total.
    range_sizes_df = bucketed_df.groupBy("_range", *by).agg(F.sum(n).alias("n"))
    offsets_df = range_sizes_df.withColumns(
        {
            "n": F.sum(n).over(group_window.orderBy("_range")) - n,
            "_all": F.sum(n).over(group_window),
        }
    )
    is_value_row = isnull("_all")
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(is_value_row, value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        "n_below": F.sum(n).over(running_window) - n,
        "n_group": first("_all").over(running_window),
    }
    return (
        union_by_name([bucketed_df, offsets_df])
        .withColumns(running_cols)
        .where(is_value_row)
        .drop("_range", "_all")
    )

"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from fevertrace.functions.generators import explode_records
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.reshape import union_by_name

# Per-task sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 128
# A frequent-items sketch with m counters overestimates a count by at most 3.5 / m of all rows.
COUNT_ERROR_FACTOR = 3.5


def merge_group() -> Column:
    """Return the grouping key for the first stage of a two-stage sketch merge."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the non-null values that make up at least ``min_share`` of the rows, in one pass.

    All such values are returned, and none below ``min_share / 2``. The error in ``n_estimate`` is
    at most ``min_share / 4`` of ``total``, the exact count of non-null values.
    """
    max_error = min_share / 4
    n_counters = math.ceil(COUNT_ERROR_FACTOR / max_error)
    sketches_df = (
        df.where(col(column).isNotNull())
        .groupBy(merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {n_counters})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    max_items = math.ceil(2 / min_share)
    # Without a grouping key, empty tasks would emit an empty merge, which Spark cannot serialise.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_items})")), "total"
        )
        .where(col("count") >= (min_share - max_error) * col("total"))
        .toDF(column, "n_estimate", "total")
    )


def approx_distinct_rollup(
    df: DataFrame, column: str, by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``n_distinct`` for each rollup level of ``by``.

    Totals are unions of the finest-grained HyperLogLog sketches, so the input is scanned once. The
    standard error is ``1.04 / sqrt(2**precision)``. Rows with a null key or value are excluded.
    """
    sketches_df = (
        drop_incomplete_rows(df, column, *by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            # Hash first to support any data type and empty strings, which the sketch would ignore.
            hll_sketch_agg(xxhash64(column), precision).alias("sketch"),
        )
    )
    rollup_levels = explode_records(
        {key: col(key) if position < depth else None for position, key in enumerate(by)}
        for depth in range(len(by) + 1)
    )
    empty_total_df = df.sparkSession.range(0, 1, 1, 1).toDF("n_rows")
    sketch = hll_union_agg("sketch")
    # The estimate of an unmerged sketch depends on insertion order.
    # Union the sketch with itself so that the estimate depends only on the set of values.
    estimate = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        union_by_name(
            [sketches_df.select(rollup_levels, "n_rows", "sketch"), empty_total_df]
        )
        .groupBy(*by)
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("n_distinct"))
    )

"""Helpers to union, repartition and shard DataFrames, and to fill in missing groups."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, when, xxhash64

from fevertrace.sources.files import create_dataframe

SHARD, ROWS_PER_SHARD = "_shard", 500_000
# Rows are counted per hash cell rather than per key, which avoids shuffling the keys.
CELLS_PER_BUCKET = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_by_name``, but prepend a column that names each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, ahead of compute-heavy work on a small input.

    Otherwise Spark coalesces small partitions by byte size and runs that work in only a few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def shard_by_key(
    df: DataFrame, key: str, n_buckets: int = 1, rows_per_shard: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows, one partition per ``_shard``, and the hot-key rows, if any.

    A key never spans shards, and all keys in a shard share the same ``xxhash64(key)`` modulo
    ``n_buckets``. Windows by shard and key, and writes by that bucket, therefore need no further
    shuffle. Hot keys that are too large for a shard are not shuffled, nor are the few keys in the
    same hash cell. ``rows_per_shard`` is the target shard size and defaults to ``ROWS_PER_SHARD``.
    """
    rows_per_shard = rows_per_shard or ROWS_PER_SHARD
    n = col("count")
    hash_cell = pmod(xxhash64(key), lit(n_buckets * CELLS_PER_BUCKET))
    bucket_stats = (
        df.groupBy(hash_cell.alias("cell"))
        .count()
        .groupBy(col("cell") % n_buckets)
        .agg(
            F.sum(when(n <= rows_per_shard, n).otherwise(0)).alias("n_ordinary"),
            collect_list(when(n > rows_per_shard, col("cell"))).alias("crowded"),
        )
        .collect()
    )
    max_bucket_rows = max([1, *(bucket.n_ordinary for bucket in bucket_stats)])
    n_shards = n_buckets * math.ceil(max_bucket_rows / rows_per_shard)
    skewed_df = None
    if hot_cells := [cell_id for bucket in bucket_stats for cell_id in bucket.crowded]:
        df, skewed_df = df.where(~hash_cell.isin(hot_cells)), df.where(
            hash_cell.isin(hot_cells)
        )
    return repartition_into_shards(df, key, n_shards), skewed_df


def repartition_into_shards(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Hash-partition like ``shard_by_key``, for input with a known row count and no hot keys."""
    sharded_df = df.withColumn(SHARD, pmod(xxhash64(key), lit(n_shards)).cast("int"))
    return sharded_df.repartitionById(n_shards, SHARD)


def fill_missing_groups(
    summary_df: DataFrame, keys: Sequence[str], groups: Iterable[Sequence]
) -> DataFrame:
    """Return the summary rows for the given groups, with nulls for any missing group."""
    return create_dataframe(summary_df.sparkSession, list(groups), keys).join(
        summary_df, list(keys), "left"
    )

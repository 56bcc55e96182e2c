"""Data quality checks for join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from fevertrace.functions.records import fingerprint


def count_shared_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the distinct keys on each side and on both. Null counts as a key value."""
    return _flag_key_presence(left, right, key).agg(
        count_if("in_left").alias("n_left"),
        count_if("in_right").alias("n_right"),
        count_if(col("in_left") & col("in_right")).alias("n_both"),
    )


def find_unmatched_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the distinct keys found in only one table, with that table's label as ``side``."""
    side = when(col("in_left"), labels[0]).otherwise(labels[1])
    return (
        _flag_key_presence(left, right, key)
        .where(col("in_left") != col("in_right"))
        .select(side.alias("side"), col(key).alias("key_value"))
    )


def _flag_key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return tagged_keys.groupBy(key).agg(
        bool_or("is_left").alias("in_left"), bool_or(~col("is_left")).alias("in_right")
    )


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct keys, duplicate keys, and keys with conflicting values in other columns.

    Rows with a null in the key are counted as ``n_keyless`` and excluded from the key counts. Only
    a 64-bit hash of the non-key columns is shuffled, so a hash collision hides a key's conflict
    with probability 1 in 2**64.
    """
    row_hash = fingerprint([name for name in df.columns if name not in keys])
    per_key = (
        df.select(*keys, row_hash.alias("_content"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            (F.min("_content") != F.max("_content")).alias("conflicts"),
        )
    )
    has_key = least(lit(True), *[isnotnull(key) for key in keys])

    def row_count_when(condition: Column) -> Column:
        return when(condition, col("n"))

    return per_key.agg(
        zeroifnull(F.sum("n")).alias("n_rows"),
        zeroifnull(F.sum(row_count_when(~has_key))).alias("n_keyless"),
        count_if(has_key).alias("n_keys"),
        count_if(has_key & (col("n") > 1)).alias("n_repeated_keys"),
        count_if(has_key & col("conflicts")).alias("n_conflicting_keys"),
        zeroifnull(F.max(row_count_when(has_key))).alias("max_rows_per_key"),
    )

"""Skew-tolerant joins to lookup tables of any size that have one row per key."""

import copy
import math
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fevertrace.functions.parsing import quote_identifier
from fevertrace.operators.sketches import find_frequent_values
from fevertrace.sources.folders import materialise_with_metrics

BROADCAST_LIMIT_CONFIG_KEY = "spark.fevertrace.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
BYTES_PER_FIELD = 8
# Minimum share of the rows for a key to count as hot. Caps the number of hot keys at 2 / share.
MIN_HOT_KEY_SHARE = 0.001
# Hot keys are salted so that this many salt buckets add up to one task's average load.
SALTS_PER_TASK = 64
UNHASHABLE_TYPE_PATTERN = r"\bmap<|\bvariant\b(?!:)"


class Lookup:
    """A lookup table with one row per key, materialised and sized once for use in joins.

    It is broadcast if it fits within ``spark.fevertrace.broadcastLimitBytes``. Otherwise both
    sides are shuffled, and the hot keys of the other side are salted.

    Set ``is_stored`` if the table is read directly from files and need not be materialised again.
    ``statistics`` are named aggregates, computed in the same pass as the size and exposed in
    ``summary``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        is_stored: bool = False,
        statistics: Sequence[Column] = (),
    ) -> None:
        self.keys = list(keys)
        n_rows = count("*").alias("n_rows")
        n_bytes = zeroifnull(F.sum(_estimate_row_bytes(table))).alias("n_bytes")
        if is_stored:
            self.table = table
            self.summary = table.agg(n_rows, n_bytes, *statistics).first()
        else:
            self.table, self.summary = materialise_with_metrics(
                table, n_rows, n_bytes, *statistics
            )
        broadcast_limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
        self._limit = int(broadcast_limit)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.summary.n_bytes <= self._limit

    def attach(
        self, df: DataFrame, how: str = "inner", same_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df``, as the left side, to this table: ``inner``, ``left``, ``semi`` or ``anti``.

        Detecting hot keys requires a scan of ``df``. Pass ``same_keys`` to scan a cheaper
        DataFrame with the same join keys instead.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup cannot be the outer side of a {how} join")
        if _get_key_types(df, self.keys) != _get_key_types(self.table, self.keys):
            raise TypeError(
                f"the keys {self.keys} must have the same types on both sides"
            )
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        n_salts = _compute_salt_count(df if same_keys is None else same_keys, self.keys)
        if n_salts is None:
            return df.join(self.table, self.keys, how)
        # Adding the partition ID spreads exact duplicates across salts too. Unlike a random salt,
        # this one stays the same when a task is retried.
        hashable_cols = [
            quote_identifier(salt_col)
            for salt_col, dtype in df.dtypes
            if not re.search(UNHASHABLE_TYPE_PATTERN, dtype)
        ]
        salt = pmod(
            F.hash(*hashable_cols).cast("bigint") + spark_partition_id(), n_salts
        )
        salt_col = f"_salt_{uuid.uuid4().hex}"
        replicated = self.table.withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )
        return (
            df.withColumn(salt_col, salt)
            .join(replicated, [*self.keys, salt_col], how)
            .drop(salt_col)
        )

    def like(
        self, stored: DataFrame, keys: Sequence[str] = (), **summary_overrides: int
    ) -> "Lookup":
        """Return a lookup for another materialised table, reusing this one's size estimate.

        ``stored`` is not measured, so it must be no larger than this table.
        """
        lookup = copy.copy(self)
        lookup.table, lookup.keys = stored, list(keys or self.keys)
        lookup.summary = Row(**self.summary.asDict() | summary_overrides)
        return lookup

    def narrowed_to(self, materialised_df: DataFrame) -> "Lookup":
        """Prune a large lookup to the keys in a small DataFrame, without shuffling the lookup.

        Returns ``self`` if the lookup is already small or the DataFrame is too large to help.
        """
        if self.is_small:
            return self
        # Duplicate keys are fine here because they do not affect a semi join.
        key_filter = Lookup(
            materialised_df.select(*self.keys), self.keys, is_stored=True
        )
        if key_filter.is_small and 2 * key_filter.summary.n_rows < self.summary.n_rows:
            return Lookup(key_filter.attach(self.table, "semi"), self.keys)
        return self


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the join key types, which must match for equal keys to get the same hash and salts."""
    return [df.schema[key].dataType.simpleString() for key in keys]


def _compute_salt_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts for each row's key, or None if no key would fill half a task."""
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    min_share = max(0.5 / n_tasks, MIN_HOT_KEY_SHARE)
    hot_keys = find_frequent_values(
        df.select(key_hash.alias("key")), "key", min_share
    ).collect()
    if not hot_keys:
        return None
    hashes = [row.key for row in hot_keys]
    salt_counts = [
        math.ceil(row.n_estimate / row.total * n_tasks * SALTS_PER_TASK)
        for row in hot_keys
    ]
    salt_count_by_hash = map_from_arrays(lit(hashes), lit(salt_counts))
    return when(key_hash.isin(hashes), salt_count_by_hash[key_hash]).otherwise(1)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    size = lit(BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        value = col(quote_identifier(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(value))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += zeroifnull(octet_length(to_json(value)))
    return size

"""Pack indivisible groups of documents into shards using best-fit-decreasing bin packing.

Best fit depends only on sizes, so running it on the size histogram gives the same packing as
processing the groups individually. Spark aggregates and sorts the histogram, and the driver streams
it one partition at a time, keeping only the shards and their runs in memory. Spark then sorts the
document keys into the same order, and each document's position in that order determines its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, tee
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from fevertrace.llm.arrays import lengths_to_offsets
from fevertrace.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from fevertrace.llm.columns import broadcast, flatten_struct, temp_column_name
from fevertrace.operators.joins import Lookup
from fevertrace.operators.ranking import add_row_numbers
from fevertrace.sources.folders import (
    leaves_only_result,
    materialise,
    materialise_with_metrics,
)

# Bytes that a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return zeroifnull(octet_length("text")).cast("bigint") + RECORD_OVERHEAD_BYTES


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` as a grouping key. Null texts form a single group."""
    return unhex(sha2("text", 256))


def assign_shards(
    rows: DataFrame,
    group: Column | None = None,
    size: Column | None = None,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns to rows with a ``doc_id``.

    Rows with the same ``group`` key (by default, identical texts) get consecutive slots in one
    shard. ``size`` defaults to ``record_size``, and sizes that are null or below 1 count as 1.
    Shard and slot numbers are zero-based and contiguous. Specify exactly one of:

    - ``capacity``: use as few shards as best fit allows. An oversized group gets its own shard.
    - ``n_shards``: balance across this many shards, or fewer if there are fewer groups. Capacity is
      then the mean shard load, and a group that fits in no shard goes to the least loaded one.

    Groups of equal size are ordered by row count and then by key, and rows within a group by id,
    nulls first. A null key is treated as a regular group. Texts can be any length, since packing
    uses only their size. Duplicate rows each get a slot. Empty input produces empty output.
    """
    limits = [limit for limit in (capacity, n_shards) if limit is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    entry_col = temp_column_name()
    row_id_col = temp_column_name()
    position_col = temp_column_name()
    entry = struct(
        col("doc_id").alias("doc_id"),
        # Wrap the key in a struct for a null-safe join: nulls compare equal inside structs.
        struct((text_digest() if group is None else group).alias("key")).alias("group"),
        greatest(record_size() if size is None else size, lit(1))
        .cast("bigint")
        .alias("size"),
    )
    # Materialise to keep the row ids stable, since only they distinguish duplicate rows.
    materialised_df = materialise(
        rows.withColumns({entry_col: entry, row_id_col: monotonically_increasing_id()})
    )
    entries = materialised_df.select(col(row_id_col).alias("row_no"), f"{entry_col}.*")
    positions_df = _compute_shard_positions(entries, capacity, n_shards).toDF(
        row_id_col, position_col
    )
    assigned_df = Lookup(positions_df, [row_id_col], is_stored=True).attach(
        materialised_df
    )
    return flatten_struct(assigned_df.drop(entry_col, row_id_col), position_col)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Rows are range-partitioned
    by shard and slot, so an oversized shard is spread across multiple tasks.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class ShardPlan:
    """Run-length encoded shard assignment: each run's start position, shard and first slot.

    A run of sorted rows ends when it has used more than half of its shard's remaining capacity, or
    when group sizes have dropped enough to fit a shard left partly filled that way. A plan thus has
    at most about two runs per shard per bit of the capacity, regardless of the number of rows or
    distinct sizes.
    """

    starts: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray

    def locate(self, row_indices: np.ndarray) -> pa.StructArray:
        """Return the shard and slot for each zero-based index into the sorted rows."""
        run_indices = np.searchsorted(self.starts, row_indices, "right") - 1
        slots = self.first_slots[run_indices] + row_indices - self.starts[run_indices]
        return pa.record_batch(
            {"shard": self.shards[run_indices], "slot": slots}
        ).to_struct_array()


@leaves_only_result
def _compute_shard_positions(
    entries: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    """Return each ``row_no`` with a struct of its shard and slot."""
    total_size = zeroifnull(F.sum("size")).alias("size")
    entries, metrics = materialise_with_metrics(_with_group_totals(entries), total_size)
    spark = entries.sparkSession
    broadcast_plan = broadcast(
        spark,
        _build_shard_plan(
            _iter_size_histogram(entries), metrics.size, capacity, n_shards
        ),
    )

    @arrow_udf("shard int, slot bigint")
    def locate(row_indices: pa.Array) -> pa.Array:
        return broadcast_plan.value.locate(row_indices.to_numpy())

    sort_keys = [desc("group_size"), "group_rows", "group", "doc_id", "row_no"]
    ranked_df = add_row_numbers(entries.drop("size"), sort_keys)
    return ranked_df.select("row_no", locate(col("place") - 1).alias("found"))


def _with_group_totals(entries: DataFrame) -> DataFrame:
    """Add ``group_size`` and ``group_rows`` columns.

    Most groups have a single row, so only the totals of multi-row groups are joined back.
    """
    totals_df = entries.groupBy("group").agg(
        F.sum("size").alias("group_size"), count("*").alias("group_rows")
    )
    totals_with_defaults = {
        "group_size": coalesce("group_size", "size"),
        "group_rows": coalesce("group_rows", lit(1)),
    }
    multi_row_lookup = Lookup(totals_df.where(col("group_rows") > 1), ["group"])
    return multi_row_lookup.attach(entries, "left").withColumns(totals_with_defaults)


def _iter_size_histogram(entries: DataFrame) -> Iterator[Row]:
    """Stream the number of groups for each (size, row count) pair, in packing order."""
    return (
        entries.groupBy("group_size", "group_rows")
        .agg(expr("count(*) div group_rows").alias("n_groups"))
        .select("group_size", "n_groups", "group_rows")
        .orderBy(desc("group_size"), "group_rows")
        .toLocalIterator(prefetchPartitions=True)
    )


def _build_shard_plan(
    histogram: Iterator[tuple],
    total_size: int,
    capacity: int | None,
    n_shards: int | None,
) -> ShardPlan:
    """Pack a stream of ``(size, n_groups, group_rows)`` entries sorted by descending size."""
    if capacity is None:
        largest_entries = list(islice(histogram, n_shards))
        capacity = compute_balanced_capacity(
            [entry[:2] for entry in largest_entries], n_shards, total_size
        )
        histogram = chain(largest_entries, histogram)
    shards, lengths = np.fromiter(
        _iter_shard_runs(histogram, capacity, n_shards), (np.int64, 2)
    ).T
    shard_order = np.argsort(shards, kind="stable")
    offsets = lengths_to_offsets(lengths[shard_order])[:-1]
    first_slots = np.empty_like(lengths)
    first_slots[shard_order] = (
        offsets - offsets[np.searchsorted(shards[shard_order], shards[shard_order])]
    )
    return ShardPlan(
        lengths_to_offsets(lengths)[:-1], shards.astype(np.int32), first_slots
    )


def _iter_shard_runs(
    histogram: Iterator[tuple], capacity: int, n_shards: int | None
) -> Iterator[tuple[int, int]]:
    """Yield ``(shard, n_rows)`` for each run of consecutive groups assigned to the same shard."""
    entries, entries_copy = tee(histogram)
    assignments_by_entry = groupby(
        best_fit_decreasing((entry[:2] for entry in entries_copy), capacity, n_shards),
        itemgetter(0),
    )
    shard_row_counts = (
        (shard, n_groups * group_rows)
        for (_, _, group_rows), (_, assignments) in zip(
            entries, assignments_by_entry, strict=True
        )
        for _, n_groups, shard in assignments
    )
    for shard, run in groupby(shard_row_counts, itemgetter(0)):
        yield shard, sum(n_rows for _, n_rows in run)

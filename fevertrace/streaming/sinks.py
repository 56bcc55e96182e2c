"""Exactly-once streaming sinks. The caller sets the trigger and starts the query."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.sources.versioned import VersionedTable


def create_checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that checkpoints under its output path, so both move or are lost together."""
    return stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")


def merge_into(
    stream_df: DataFrame,
    path: str,
    combine: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
    max_pending_share: float = 0.0,
) -> DataStreamWriter:
    """Upsert each batch into the versioned table at ``path``; ``combine`` returns one row per key.

    Batches are pre-aggregated with ``combine``, or ``summarise`` if given. Pass ``summarise`` when
    the input rows differ in shape from the stored rows.

    The table is the only state: no watermark is needed, late data is never dropped, and executors
    keep no state between batches. A batch replayed after a failure is skipped by its batch ID.
    """
    table = VersionedTable(
        stream_df.sparkSession, path, partition_by, max_pending_share
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge((summarise or combine)(batch_df), combine, batch_id)

    return create_checkpointed_writer(stream_df, path).foreachBatch(merge_batch)


def append_deduplicated(
    stream_df: DataFrame, path: str, partition_by: str
) -> DataStreamWriter:
    """Append new, distinct rows to a Parquet directory, dropping rows that contain nulls.

    Each batch is anti-joined against the existing rows in its partitions. The output is the only
    state, so memory use does not grow, and a batch replayed after a failure adds only missing rows.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        distinct_df = batch_df.distinct().persist()
        try:
            affected_partitions = [
                row[0] for row in distinct_df.select(partition_by).distinct().collect()
            ]
            target_df = batch_df.sparkSession.read.schema(distinct_df.schema).parquet(
                path
            )
            existing_df = target_df.where(
                target_df[partition_by].isin(affected_partitions)
            )
            new_df = distinct_df.join(existing_df, distinct_df.columns, "anti")
            new_df.hint("rebalance", partition_by).write.parquet(
                path, "append", partition_by
            )
        finally:
            distinct_df.unpersist()

    return create_checkpointed_writer(
        drop_incomplete_rows(stream_df), path
    ).foreachBatch(append_batch)

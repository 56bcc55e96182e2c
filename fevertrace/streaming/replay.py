"""Replay stored tables as streams, to backfill a streaming job or test it on historical data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fevertrace.sources.folders import (
    exists,
    new_temp_path,
    publishing,
    get_size_in_bytes,
)
from fevertrace.sources.tables import DataLocation, Source, Table

# Each file in a micro-batch is read by a single task, so keep replay input files small.
MAX_ROWS_PER_FILE = 100_000
# Limits the work lost on failure, which is at most one micro-batch.
MAX_BATCH_BYTES = 64 * 2**30


class StreamReplay:
    """Replays source tables as streams and provides an ``output`` path for the consuming job.

    Replays with the same ``folder`` reuse the same input files, so an interrupted job can resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataLocation,
        folder: str | None = None,
        n_batches: int = 3,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.n_batches = n_batches
        self.folder = folder or new_temp_path(spark, "replay")
        self.output = f"{self.folder}/output"

    def stream(self, table: Table, *columns: str) -> DataFrame:
        """Stream the given columns (default: all) in about ``n_batches`` batches of whole files.

        More batches are used if needed to stay within ``MAX_BATCH_BYTES``. A Parquet table with
        the expected schema and enough files is streamed in place; other sources are copied first.
        """
        source = table.source(self.spark, self.data_dir)
        stored = table.stored(self.spark, self.data_dir, *columns)
        path = source.path
        n_files = len(stored.inputFiles())
        is_streamable = source == Source(path) and {*stored.dtypes} <= {
            *source.read(self.spark).dtypes
        }
        if not is_streamable or n_files < self.n_batches:
            path = self._cut(table, stored)
            n_files = len(
                self.spark.read.schema(stored.schema).parquet(path).inputFiles()
            )
        if get_size_in_bytes(self.spark, path) > self.n_batches * MAX_BATCH_BYTES:
            rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
        else:
            rate_limit = {"maxFilesPerTrigger": max(1, round(n_files / self.n_batches))}
        return (
            self.spark.readStream.options(**rate_limit)
            .schema(stored.schema)
            .parquet(path)
        )

    def _cut(self, table: Table, stored: DataFrame) -> str:
        path = table.path(f"{self.folder}/input")
        if not exists(self.spark, path):
            rows_per_file = min(
                math.ceil(stored.count() / self.n_batches), MAX_ROWS_PER_FILE
            )
            with publishing(self.spark, path) as staging_dir:
                stored.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_dir
                )
        return path


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

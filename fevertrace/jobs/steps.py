"""Helpers for jobs that write multiple outputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fevertrace.sources.folders import exists, interim_scope, publishing

Item = TypeVar("Item")


def run_together(
    spark: SparkSession, step: Callable[[Item], None], items: Iterable[Item]
) -> None:
    """Run ``step`` on all items concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    for future in futures:
        future.result()


def write_if_absent(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> None:
    """Atomically write the result of ``build_df`` as Parquet, unless ``path`` already exists."""
    if not exists(spark, path):
        with interim_scope(), publishing(spark, path) as staging_path:
            build_df().write.parquet(staging_path)

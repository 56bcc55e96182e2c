"""Recommended Spark session configuration. None of these settings is required for correctness."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # By default, a task falls back to sort-based aggregation once it holds sketches for 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Keep streaming state on disk so that it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding ``SPARK_CONFIG``.

    If ``master`` is omitted, the one passed to spark-submit is used.
    """
    config = {**SPARK_CONFIG, **(settings or {})}
    builder = SparkSession.builder.appName("fevertrace").config(map=config)
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()

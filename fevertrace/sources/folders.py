"""Shared file system utilities: temporary folders, checkpoints and atomic publishing."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="fevertrace-")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to the shared folder, so they survive executor loss, and read them back.

    Parquet is several times cheaper to rescan than a checkpoint, and supports predicate
    pushdown and column pruning.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "interim")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(delete_own, spark, folder)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_with_metrics(
    rows: DataFrame, *statistics: Column
) -> tuple[DataFrame, Row]:
    """Like ``materialise``, but also return named aggregate metrics observed during the write."""
    observation = Observation()
    materialised = materialise(rows.observe(observation, *statistics))
    return materialised, Row(**observation.get)


@contextmanager
def interim_scope() -> Iterator[None]:
    """Delete all data materialised inside the ``with`` block on exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def leaves_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialise its result and delete its intermediate data."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_context = copy_context()
        with interim_scope():
            return outer_context.run(materialise, compute(*args, **kwargs))

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but preserve partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new temporary folder and delete it when the ``with`` block exits."""
    folder = new_temp_path(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        delete_own(spark, folder)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, then rename it to ``target``, which must not exist.

    Readers never see partial output. Like a streaming checkpoint, this requires a file system
    with atomic renames.
    """
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_path = posixpath.join(posixpath.dirname(target.rstrip("/")), staging_name)
    try:
        yield staging_path
    except Exception as error:
        # A concurrent writer may have caused the failure by replacing this write's input files.
        if exists(spark, target):
            raise FileExistsError(f"another writer has published {target}") from error
        raise
    move(spark, staging_path, target)
    # If a concurrent writer has just created the target, Hadoop moves the staging folder into it
    # instead of failing.
    if exists(spark, f"{target}/{staging_name}"):
        raise FileExistsError(f"could not publish {target}: another writer has made it")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if it is only accessible through Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_file_signature(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's modification time and size, or None if the path is not a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, target)
    if not fs.exists(destination.getParent()):
        fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(
            f"could not move to {target}: another writer may have made it"
        )


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path via Py4J, as PySpark has no Python API for them."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

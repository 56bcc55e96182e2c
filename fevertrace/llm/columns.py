"""Helpers for applying vectorised Arrow UDFs to DataFrame text columns."""

import pickle
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fevertrace.llm.arrays import slices_by_weight

# Approximate chunk size for processing texts, chosen so that working arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
BYTES_PER_ROW = 16
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2**21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows batches of up to 64 MiB, which are held off-heap in both the JVM and
    Python and are slow to be released. The setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Split texts into small chunks at row boundaries, preserving order."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + BYTES_PER_ROW
    return [texts[row_slice] for row_slice in slices_by_weight(sizes, CHUNK_BYTES)]


def apply_text_udf(
    func: Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]],
    schema: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF and return a struct column.

    ``func`` maps a chunk of texts to one array per struct field. Only the text column is sent to
    Python, and no shuffle is required.
    """
    limit_arrow_batch_size(SparkSession.active())
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)
    fields = list(arrow_type)

    def process_chunk(chunk: pa.Array) -> pa.StructArray:
        columns = zip(func(chunk), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(process_chunk, chunk_texts(texts)), arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in each filter on its result.
    return arrow_udf(scan_texts, struct_type).asNondeterministic()(text)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any columns of the same name."""
    struct_col = temp_column_name()
    return flatten_struct(df.withColumn(struct_col, struct), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Like ``with_struct_fields``, but expand an existing struct column and then drop it."""
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledPayload:
    """A wrapper for pickled bytes that Spark deserialises directly to the original object."""

    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)

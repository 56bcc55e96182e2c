"""Read and write CSV, text and Parquet files, and create DataFrames from literal rows.

Writers never overwrite: they raise an error if the output folder already exists.
"""

import os
import shutil
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from fevertrace.functions.generators import evaluate_once
from fevertrace.sources.folders import (
    delete_own,
    exists,
    get_file_signature,
    mounted_path,
    publishing,
)

# RFC 4180: quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unicode noncharacters. A null marker that never occurs in data lets the reader tell "" from null.
UNUSED_NULL_MARKER = chr(0xFFFF) + chr(0xFFFE)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROWS_PER_PARTITION_ID = 2**33
SINGLE_FILE = "part-00000.csv"
RECORDS_PER_SECTION = 250_000

# A byte range [start, end) of a file, aligned to record boundaries.
FileSection = tuple[int, int]


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from literal rows, inferring string, bigint and double column types."""
    if not rows:
        raise ValueError("the types of a table cannot be taken from no rows")
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a CSV folder losslessly, preserving whitespace, quotes and line breaks."""
    rows.write.options(**CSV_DIALECT).csv(path, header=True)


def write_single_csv(rows: DataFrame, path: str) -> list[FileSection] | None:
    """Like ``write_csv``, but write exactly one CSV file, for consumers that require it.

    On a mounted file system, tasks write sections of the file in parallel and their byte ranges
    are returned. Otherwise a single task writes the whole file, which limits the output size.
    """
    spark = rows.sparkSession
    header = to_csv(struct(*[lit(name) for name in rows.columns]), CSV_DIALECT)
    lines = rows.select(to_csv(struct("*"), CSV_DIALECT).alias("line"))
    # If the folder already exists, Spark's writer fails before doing any work.
    if mounted_path(spark, path) is None or exists(spark, path):
        _write_in_one_task(header, lines, path)
        return None
    with publishing(spark, path) as staging_path:
        writer = lines.write.options(
            maxRecordsPerFile=RECORDS_PER_SECTION, compression="none"
        )
        writer.text(f"{staging_path}/sections")
        local_path = Path(mounted_path(spark, staging_path))
        header_bytes = f"{spark.range(0, 1, 1, 1).select(header).first()[0]}\n".encode()
        parts = sorted(local_path.glob("sections/part-*"))
        sections = _concatenate_files(
            spark, header_bytes, parts, local_path / SINGLE_FILE
        )
        delete_own(spark, f"{staging_path}/sections")
        (local_path / "_SUCCESS").touch()
    return sections


def _concatenate_files(
    spark: SparkSession, opening: bytes, parts: Sequence[Path], target: Path
) -> list[FileSection]:
    """Write ``opening`` followed by the part files to ``target``, using one task per part."""

    def copy_part(part: Path, offset: int) -> None:
        with part.open("rb") as part_file, target.open("r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(part_file, target_file)
            target_file.flush()
            os.fsync(target_file)

    def is_part_copied(part: Path, offset: int) -> bool:
        with part.open("rb") as part_file, target.open("rb") as target_file:
            target_file.seek(offset)
            chunks = iter(lambda: part_file.read(2**20), b"")
            return all(chunk == target_file.read(len(chunk)) for chunk in chunks)

    offsets = list(
        accumulate((part.stat().st_size for part in parts), initial=len(opening))
    )
    target.parent.mkdir(parents=True, exist_ok=True)
    with target.open("xb") as target_file:
        target_file.write(opening)
        target_file.truncate(offsets[-1])
    part_offsets = list(zip(parts, offsets[:-1], strict=True))
    tasks = spark.sparkContext.parallelize(part_offsets, max(len(part_offsets), 1))
    tasks.foreach(lambda task: copy_part(*task))
    # Verify the copies: a mounted object store may silently keep only one writer's changes.
    if not all(tasks.map(lambda task: is_part_copied(*task)).collect()):
        raise OSError(
            f"the file system of {target} does not let several tasks write one file"
        )
    return list(pairwise(offsets))


def _write_in_one_task(header: Column, lines: DataFrame, path: str) -> None:
    # Prepend the header to the first row. An extra null row ensures empty input still gets one.
    records = lines.union(
        lines.sparkSession.range(0, 1, 1, 1).select(lit(None).cast("string"))
    )
    single_partition = records.repartition(1).withColumn(
        "is_first", monotonically_increasing_id() == 0
    )
    line = when(col("is_first"), concat_ws("\n", header, "line")).otherwise(col("line"))
    single_partition.select(line.alias("line")).dropna().write.text(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files with a header row. Without a schema, all columns are read as strings.

    Multiline CSV is not splittable, so each file is read by one task. If no value contains a
    line break, pass ``line_breaks=False`` to split large files across tasks.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        header=True,
        multiLine=line_breaks,
        nullValue=UNUSED_NULL_MARKER,
        enforceSchema=False,
    )


def read_csv_sections(
    spark: SparkSession, path: str, sections: Sequence[FileSection]
) -> DataFrame:
    """Read ``write_single_csv`` output as strings, one section per task. Values may span lines."""
    schema = read_csv(spark, path).schema
    file_path = f"{mounted_path(spark, path)}/{SINGLE_FILE}"

    def parse_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert_options = csv.ConvertOptions(
            check_utf8=False,
            column_types=dict.fromkeys(schema.names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        for start, end in (
            sections[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            # Include the preceding newline so a leading U+FEFF is not treated as a byte order mark.
            with pa.OSFile(file_path) as source:
                data = source.read_at(end - start + 1, start - 1)
            read_options = csv.ReadOptions(
                column_names=schema.names, block_size=len(data)
            )
            parse_options = csv.ParseOptions(newlines_in_values=True)
            yield from csv.read_csv(
                pa.BufferReader(data), read_options, parse_options, convert_options
            ).to_batches()

    return spark.range(0, len(sections), 1, max(len(sections), 1)).mapInArrow(
        parse_sections, schema
    )


def write_lines(rows: DataFrame, column: str, path: str) -> None:
    """Write a string column as UTF-8 text files, one line per row."""
    # The generator ensures that row ids are assigned in the write tasks, even for literal input.
    lines = rows.select(evaluate_once(col(column)).alias("line"))
    line = col("line")
    is_first_line = monotonically_increasing_id() % ROWS_PER_PARTITION_ID == 0
    # Readers strip a file's leading U+FEFF as a byte order mark, so prepend another to preserve it.
    prefix = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(concat(prefix, line)).write.option("maxRecordsPerFile", 0).text(path)


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read UTF-8 text files, one row per line."""
    return spark.read.text(path).toDF(column)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using the schema stored in the files.

    Schema inference runs a Spark job, a noticeable cost for single-file tables, so their schemas
    are cached.
    """
    signature = get_file_signature(spark, path)
    reader = (
        spark.read
        if signature is None
        else spark.read.schema(_read_parquet_schema(spark, path, signature))
    )
    return reader.parquet(path)


@lru_cache
def _read_parquet_schema(
    spark: SparkSession, path: str, _stamp: tuple[int, int]
) -> StructType:
    return spark.read.parquet(path).schema


def store_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet folder and read it back using the schema stored in the files."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)

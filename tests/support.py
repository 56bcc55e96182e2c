"""Helpers for building small tables and comparing results."""

import importlib
import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fevertrace.sources.tables import TABLES

# Maps each Spark type used in the results to its DuckDB type name.
SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``"name string, n bigint"``."""
    columns = dict(column.split() for column in schema.split(","))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    fields = {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write each named source table to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, table_rows in rows.items():
        pq.write_table(
            create_arrow_table(TABLES[name].schema, table_rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_approx_quantile(
    value: float | None, values: Sequence[float], quantile: float, error: float = 0.01
) -> None:
    """Assert that ``value`` is in ``values``, within ``error * n + 1`` ranks of the quantile."""
    if not values:
        assert value is None
        return
    min_rank = sum(x < value for x in values) + 1
    max_rank = sum(x <= value for x in values)
    rank_tolerance = error * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def sql_beside(analysis: Callable) -> str | None:
    """Return an analysis's reference SQL from its sibling ``_sql`` module, or None if undefined."""
    module = importlib.import_module(f"{analysis.__module__}_sql")
    return getattr(module, analysis.__name__.upper(), None)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        df_schema = [(name, SQL_TYPES[data_type]) for name, data_type in df.dtypes]
        assert df_schema == [row[:2] for row in sql_schema], (df_schema, sql_schema)
        expected = connection.execute(sql).fetchall()
    assert_rows(df, expected)


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly these rows in any order, with doubles within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_order) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def _order(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding differences do not reorder the rows."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    doubles = [value if isinstance(value, float) else None for value in row]
    return exact_values, [
        (0, repr(x)) if x is None or math.isnan(x) else (1, x) for x in doubles
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b

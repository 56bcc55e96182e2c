"""Detect and drop missing values (null and NaN)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, isnotnull
from pyspark.sql.types import DoubleType, FloatType


def is_present(df: DataFrame, column: str) -> Column:
    """Return a condition that is true where the column is neither null nor NaN."""
    is_floating = isinstance(df.schema[column].dataType, FloatType | DoubleType)
    return isnotnull(column) & ~isnan(column) if is_floating else isnotnull(column)


def drop_incomplete_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default).

    ``dropna`` keeps the same rows, but uses a single predicate over all columns. Catalyst can
    neither push that down to a Parquet scan nor evaluate part of it before the other columns are
    parsed.
    """
    return df.where(
        reduce(and_, [is_present(df, name) for name in columns or df.columns])
    )

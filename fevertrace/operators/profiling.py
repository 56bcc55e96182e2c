"""Data profiling: a table's schema, missing values and column distributions."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from fevertrace.functions.generators import explode_records
from fevertrace.functions.moments import weighted_mean, weighted_variance
from fevertrace.functions.parsing import (
    finite_or_null,
    is_blank,
    parse_date,
    parse_number,
)
from fevertrace.operators.missing import is_present
from fevertrace.operators.quantiles import merge_quantile_sketches, partial_sketch
from fevertrace.operators.reshape import union_by_name
from fevertrace.operators.sketches import merge_group
from fevertrace.sources.files import create_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_columns(df: DataFrame, count_values: bool = False) -> DataFrame:
    """Return each column's name, position and type, along with the table's ``n_rows``.

    ``count_values`` adds ``n_non_null``, which requires reading every column.
    """
    return df.agg(
        explode_records(
            {"column_name": name, "column_no": position, "data_type": data_type}
            | {"n_rows": count("*")}
            | ({"n_non_null": count(df[position - 1])} if count_values else {})
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
    )


def count_missing(df: DataFrame, column: str) -> DataFrame:
    """Count the rows before and after dropping those where ``column`` is null or NaN."""
    has_value = is_present(df, column)
    return df.agg(
        count("*").alias("n_before"),
        count_if(has_value).alias("n_after"),
        count_if(~has_value).alias("n_dropped"),
    )


def get_date_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return the earliest and latest date, ignoring nulls."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def compute_column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, sum and mean of each numeric column, ignoring nulls."""
    return df.agg(
        explode_records(
            {
                "column_name": name,
                "n": count(name),
                "total": F.sum(name),
                "mean": avg(name),
            }
            for name in columns
        )
    )


def summarise(df: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Compute the statistics of ``DataFrame.summary`` as one typed row per column.

    The statistics cover a column's finite numeric values, including strings that parse as numbers.
    String columns also get their lexicographic minimum and maximum.
    """
    fields = df.schema.fields
    prepared = df.toDF(*[f"raw_{index}" for index in range(len(fields))]).withColumns(
        {
            f"number_{index}": _to_numeric(f"raw_{index}", field)
            for index, field in enumerate(fields)
        }
    )

    def build_partial_stats(index: int, field: StructField) -> Column:
        raw = col(f"raw_{index}")
        number = col(f"number_{index}")
        text = (
            raw if isinstance(field.dataType, StringType) else lit(None).cast("string")
        )
        statistics = {
            "n": count(raw),
            "n_numeric": nullif(count(number), lit(0)),
            "mean": avg(number),
            "variance": var_pop(number),
            "sketch": partial_sketch(number, rank_error),
            "min_value": F.min(number),
            "max_value": F.max(number),
            "min_text": F.min(text),
            "max_text": F.max(text),
        }
        stat_cols = [value.alias(name) for name, value in statistics.items()]
        return struct(*stat_cols).alias(f"_{index}")

    def merge_partial_stats(index: int, field: StructField) -> dict[str, object]:
        stats = col(f"_{index}")
        weight = stats.n_numeric
        n = F.sum(stats.n_numeric)
        variance = weighted_mean(stats.variance, weight) + weighted_variance(
            stats.mean, weight
        )
        quartiles = merge_quantile_sketches(
            f"_{index}.sketch", f"_{index}.n_numeric", QUARTILES.values()
        )
        return {
            "column_name": field.name,
            "n": zeroifnull(F.sum(stats.n)),
            "n_numeric": zeroifnull(n),
            "mean": weighted_mean(stats.mean, weight),
            "stddev": sqrt(variance * try_divide(n, n - 1)),
            "min_value": F.min(stats.min_value),
            **{name: quartiles[position] for position, name in enumerate(QUARTILES)},
            "max_value": F.max(stats.max_value),
            "min_text": F.min(stats.min_text),
            "max_text": F.max(stats.max_text),
        }

    partial_stats = prepared.groupBy(merge_group()).agg(
        *starmap(build_partial_stats, enumerate(fields))
    )
    return partial_stats.agg(
        explode_records(starmap(merge_partial_stats, enumerate(fields)))
    )


def _to_numeric(column: str, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return parse_number(column)
    if isinstance(field.dataType, NumericType):
        return finite_or_null(col(column).cast("double"))
    return lit(None).cast("double")


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's null, blank and distinct counts, maximum length and mode."""
    values = df.select(
        explode_records({"column_name": name, "value": col(name)} for name in columns)
    )
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n"))
    value = col("value")
    per_column = _pad_column_counts(counts, columns).groupBy("column_name")
    return per_column.agg(
        F.sum("n").alias("n_rows"),
        _count_rows_where(value.isNull()).alias("n_null"),
        _count_rows_where(is_blank(value)).alias("n_blank"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        _most_common_value(value).alias("top_value"),
        F.max(when(value.isNotNull(), col("n")).otherwise(0)).alias("top_count"),
    )


def count_parse_failures(
    df: DataFrame, date_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Count the values in each string column that parse to null, and report the most common one."""
    parsers = dict.fromkeys(date_cols, parse_date) | dict.fromkeys(
        numeric_cols, parse_number
    )
    parse_results = explode_records(
        {"column_name": name, "text": col(name), "is_null": isnull(parser(name))}
        for name, parser in parsers.items()
    )
    text = col("text")
    # A column's valid values collapse into one group, so only the few failures are grouped by value.
    grouped = df.select(parse_results).groupBy(
        "column_name", "is_null", when(col("is_null"), text).alias("text")
    )
    counts = grouped.agg(count("*").alias("n"))
    per_column = _pad_column_counts(counts, list(parsers)).groupBy("column_name")
    return per_column.agg(
        when(col("column_name").isin(*date_cols), "date")
        .otherwise("double")
        .alias("target_type"),
        _count_rows_where(col("is_null") & text.isNull()).alias("n_null"),
        _count_rows_where(~col("is_null")).alias("n_readable"),
        _count_rows_where(text.isNotNull()).alias("n_lost"),
        _most_common_value(text).alias("top_lost_text"),
    )


def _pad_column_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a count of 0 for each column, so that an empty table still lists its columns."""
    zero_counts = create_dataframe(
        counts.sparkSession, [(name, 0) for name in columns], ["column_name", "n"]
    )
    return union_by_name([counts, zero_counts])


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def _most_common_value(value: Column) -> Column:
    """Return the most frequent non-null value, breaking ties by the smallest value."""
    rank_key = struct((-col("n")).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), rank_key))["value"]

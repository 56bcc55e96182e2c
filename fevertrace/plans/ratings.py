"""Summaries, casts and row-level checks on the ratings and triangles. Invalid values never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt

from fevertrace.functions.numeric import (
    clamp,
    is_right_triangle,
    shortest_text,
    truncate_to_int,
)
from fevertrace.functions.parsing import parse_number
from fevertrace.operators.profiling import summarise
from fevertrace.operators.reshape import union_with_labels
from fevertrace.sources.files import create_dataframe
from fevertrace.sources.tables import RATINGS, TRIANGLES, DataLocation, parse_columns

MAX_RATING = 10


def append_entries(
    stored_df: DataFrame, rows: Sequence[Sequence], column_names: Sequence[str]
) -> DataFrame:
    """Union a stored table with literal rows by column name, recording each row's source in ``origin``."""
    literal_df = create_dataframe(stored_df.sparkSession, rows, column_names)
    return union_with_labels({"stored": stored_df, "literal": literal_df}, "origin")


def _select_rating_columns(
    spark: SparkSession, data_dir: DataLocation, **columns: Column
) -> DataFrame:
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return RATINGS.raw(spark, data_dir).select("person_id", *aliased_cols)


def stored_ratings(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the ratings with the schema stored in their Parquet files."""
    return RATINGS.source(spark, data_dir).read(spark)


def summary_stats(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and approximate quartiles of each column."""
    return summarise(RATINGS.raw(spark, data_dir))


def square_root(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the square root of each rating and name: NaN if negative, null if non-numeric."""
    root_name = sqrt(parse_number("person_name"))
    return _select_rating_columns(
        spark, data_dir, root_rating=sqrt("rating"), root_name=root_name
    )


def means_of_text(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count and average the ratings after a string round trip, and the names that parse as numbers."""
    text_df = ratings_as_text(spark, data_dir)
    parsed_df = parse_columns(text_df, ["rating", "person_name"], "double")
    return parsed_df.agg(
        count("rating").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        count("person_name").alias("n_names"),
        avg("person_name").alias("mean_name"),
    )


def numeric_casts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Cast each ID to a double, and each rating to an integer and a string."""
    return _select_rating_columns(
        spark,
        data_dir,
        id_double=col("person_id").cast("double"),
        rating_int=truncate_to_int(col("rating")),
        rating_text=shortest_text(col("rating")),
    )


def ratings_with_double_ids(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Cast ``person_id`` to a double, for tools that support no other numeric type."""
    return RATINGS.raw(spark, data_dir).withColumn(
        "person_id", col("person_id").cast("double")
    )


def ratings_as_whole_numbers(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Truncate the ratings toward zero. Values that do not fit in a 32-bit integer become null."""
    return RATINGS.raw(spark, data_dir).withColumn(
        "rating", truncate_to_int(col("rating"))
    )


def ratings_as_text(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Format each rating as the shortest string that round-trips to the same value."""
    return RATINGS.raw(spark, data_dir).withColumn(
        "rating", shortest_text(col("rating"))
    )


def clamp_column(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Scale each rating to a score in [0, 1], clamping out-of-range values."""
    return _select_rating_columns(
        spark, data_dir, score=clamp(col("rating") / MAX_RATING)
    )


def right_triangle_flag(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Flag whether each triangle is a right triangle with ``side_c`` as the hypotenuse."""
    is_right = is_right_triangle(col("side_a"), col("side_b"), col("side_c"))
    return TRIANGLES.raw(spark, data_dir).select(
        "triangle_id", is_right.alias("is_right")
    )

"""Streaming jobs. Each takes raw input streams and an output path, and returns a stream writer.

Results are independent of batch size, arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from fevertrace.functions.dates import year_month
from fevertrace.jobs.readings import (
    MONTH_COLUMN,
    current_readings,
    build_reading_versions,
)
from fevertrace.operators.correlation import (
    correlations_from_moments,
    pairwise_moments,
    merge_moments,
)
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.reshape import union_by_name
from fevertrace.operators.words import count_words, remove_stop_words
from fevertrace.plans.definitions import (
    FOCUS_TERM,
    LOCATION_COLUMNS,
    in_outbreak,
    is_high,
)
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    SEARCHES,
    TERMS,
    WEATHER,
    Table,
)
from fevertrace.sources.versioned import VersionedTable
from fevertrace.streaming.sinks import append_deduplicated, merge_into

LATE_AFTER_DAYS = 7
ALERT_SCHEMA = "province string, city string, search_date date"
# Tables that grow with the input are compacted only when deltas exceed this fraction of their size.
MAX_PENDING_SHARE = 0.5


def track_word_counts(
    lines: DataFrame, stop_words: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain a running count ``n`` per ``word``, excluding a static list of stop words."""

    def count_batch_words(batch_df: DataFrame) -> DataFrame:
        return remove_stop_words(count_words(batch_df, "line_text"), stop_words)

    return merge_into(
        lines, path, add_counts, None, count_batch_words, MAX_PENDING_SHARE
    )


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per word."""
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``track_word_counts`` as of its latest batch."""
    return VersionedTable(spark, path).read(combine=add_counts)


def track_daily_cases(reports: DataFrame, path: str) -> DataStreamWriter:
    """Maintain the case count, late report count and latest arrival time per province and day."""

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("province", "confirmed_date").agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("n_late").alias("n_late"),
            F.max("last_reported_at").alias("last_reported_at"),
        )
        return totals.withColumn(MONTH_COLUMN, year_month(col("confirmed_date")))

    cases = PATIENTS.parse(reports, "province", "confirmed_date", ARRIVAL_TIME_COLUMN)
    is_late = (
        datediff(col(ARRIVAL_TIME_COLUMN).cast("date"), "confirmed_date")
        > LATE_AFTER_DAYS
    )
    counts = cases.dropna(subset=["confirmed_date"]).withColumns(
        {
            "n_cases": lit(1),
            "n_late": is_late.cast("int"),
            "last_reported_at": col(ARRIVAL_TIME_COLUMN),
        }
    )
    return merge_into(counts, path, aggregate_counts, partition_by=MONTH_COLUMN)


def track_latest_weather(readings: DataFrame, path: str) -> DataStreamWriter:
    """Upsert weather readings, keeping the latest version per station and day."""
    versions = build_reading_versions(readings)
    return merge_into(
        versions,
        path,
        current_readings,
        MONTH_COLUMN,
        max_pending_share=MAX_PENDING_SHARE,
    )


def read_latest_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``track_latest_weather`` as of its latest batch."""
    return (
        VersionedTable(spark, path, MONTH_COLUMN)
        .read(combine=current_readings)
        .drop(MONTH_COLUMN)
    )


def track_monthly_correlations(searches: DataFrame, path: str) -> DataStreamWriter:
    """Maintain monthly moments for each pair of search terms, treating null volumes as 0."""
    volumes = SEARCHES.parse(searches, "search_date", *TERMS).dropna(
        subset=["search_date"]
    )
    return merge_into(
        volumes.withColumn("month", trunc("search_date", "month")),
        path,
        summarise=lambda batch_df: pairwise_moments(batch_df, TERMS, by=["month"]),
        combine=lambda moments: merge_moments(moments, by=["month", "col_a", "col_b"]),
    )


def read_monthly_correlations(spark: SparkSession, path: str) -> DataFrame:
    """Compute correlations from the moments stored so far by ``track_monthly_correlations``."""
    return correlations_from_moments(VersionedTable(spark, path).read()).select(
        year_month(col("month")).alias(MONTH_COLUMN),
        "col_a",
        "col_b",
        col("n_pairs").alias("n_rows"),
        "r",
    )


def raise_search_alerts(searches: DataFrame, path: str) -> DataStreamWriter:
    """Append one alert per city and day with high coronavirus and pneumonia search volumes.

    Rows may be redelivered at any time, so each batch is deduplicated against the existing alerts
    in its month partitions.
    """
    keys = [*LOCATION_COLUMNS, "search_date"]
    volumes = SEARCHES.parse(searches, *keys, FOCUS_TERM, "pneumonia")
    alerts = volumes.where(is_high(FOCUS_TERM) & is_high("pneumonia")).select(*keys)
    return append_deduplicated(
        alerts.withColumn(MONTH_COLUMN, year_month(col("search_date"))),
        path,
        MONTH_COLUMN,
    )


def read_search_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written so far by ``raise_search_alerts``."""
    return spark.read.schema(ALERT_SCHEMA).parquet(path).drop(MONTH_COLUMN)


def track_search_weather(
    searches: DataFrame, readings: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain counts and sums for both streams per province and day during the outbreak.

    A stream-stream join would need unbounded state and match every search to every reading with
    the same key. Running totals for each side give the same result regardless of arrival order.
    """

    def prepare_stream(
        table: Table, raw_df: DataFrame, value_col: str, count_col: str, sum_col: str
    ) -> DataFrame:
        parsed_df = drop_incomplete_rows(
            table.parse(raw_df, "province", table.dated_by, value_col)
        )
        outbreak_df = parsed_df.toDF("province", "panel_date", sum_col).where(
            in_outbreak("panel_date")
        )
        return outbreak_df.withColumn(count_col, lit(1))

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_cols = ["n_searches", "search_total", "n_readings", "temp_total"]
        totals = df.groupBy("province", "panel_date").agg(
            *[F.sum(c).alias(c) for c in sum_cols]
        )
        return totals.withColumn(MONTH_COLUMN, year_month(col("panel_date")))

    streams = [
        prepare_stream(SEARCHES, searches, FOCUS_TERM, "n_searches", "search_total"),
        prepare_stream(WEATHER, readings, "avg_temp", "n_readings", "temp_total"),
    ]
    return merge_into(
        union_by_name(streams), path, aggregate_totals, partition_by=MONTH_COLUMN
    )


def read_search_weather(spark: SparkSession, path: str) -> DataFrame:
    """Compute means from the ``track_search_weather`` totals, for keys present in both streams."""
    matched_df = (
        VersionedTable(spark, path).read().dropna(subset=["n_searches", "n_readings"])
    )
    return matched_df.select(
        "province",
        "panel_date",
        "n_searches",
        "n_readings",
        (col("search_total") / col("n_searches")).alias("mean_search"),
        (col("temp_total") / col("n_readings")).alias("mean_temp"),
    )

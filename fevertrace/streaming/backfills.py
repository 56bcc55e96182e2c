"""Backfills that run each streaming job over historical data and return the resulting table.

To resume from an interrupted batch, call the function again with the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from fevertrace.jobs.readings import MONTH_COLUMN, current_readings
from fevertrace.plans.definitions import FOCUS_TERM, LOCATION_COLUMNS
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    BOOK_LINES,
    PATIENTS,
    SEARCHES,
    STOPWORDS,
    TERMS,
    WEATHER,
    DataLocation,
)
from fevertrace.sources.versioned import VersionedTable
from fevertrace.streaming import monitors
from fevertrace.streaming.replay import StreamReplay, run_available_now


def stream_word_counts(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay all book lines and return word counts, excluding stop words."""
    replay = StreamReplay(spark, data_dir, output_dir)
    lines = replay.stream(BOOK_LINES, "line_text")
    run_available_now(
        monitors.track_word_counts(lines, STOPWORDS.raw(spark, data_dir), replay.output)
    )
    VersionedTable(spark, replay.output).fold_pending(monitors.add_counts)
    return monitors.read_word_counts(spark, replay.output)


def stream_daily_case_counts(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay all case reports and return case counts per province and day."""
    replay = StreamReplay(spark, data_dir, output_dir)
    reports = replay.stream(PATIENTS, "province", "confirmed_date", ARRIVAL_TIME_COLUMN)
    run_available_now(monitors.track_daily_cases(reports, replay.output))
    return VersionedTable(spark, replay.output).read().drop(MONTH_COLUMN)


def stream_latest_weather(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay all weather readings and return the latest version per station and day."""
    replay = StreamReplay(spark, data_dir, output_dir)
    readings = replay.stream(
        WEATHER, *WEATHER.natural_key, "province", "avg_temp", ARRIVAL_TIME_COLUMN
    )
    run_available_now(monitors.track_latest_weather(readings, replay.output))
    VersionedTable(spark, replay.output, MONTH_COLUMN).fold_pending(current_readings)
    return monitors.read_latest_weather(spark, replay.output)


def stream_monthly_corr(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay all search volumes and return monthly pairwise correlations between search terms."""
    replay = StreamReplay(spark, data_dir, output_dir)
    searches = replay.stream(SEARCHES, "search_date", *TERMS)
    run_available_now(monitors.track_monthly_correlations(searches, replay.output))
    return monitors.read_monthly_correlations(spark, replay.output)


def stream_search_alerts(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay all search volumes and return the deduplicated alerts."""
    replay = StreamReplay(spark, data_dir, output_dir)
    searches = replay.stream(
        SEARCHES, *LOCATION_COLUMNS, "search_date", FOCUS_TERM, "pneumonia"
    )
    run_available_now(monitors.raise_search_alerts(searches, replay.output))
    return monitors.read_search_alerts(spark, replay.output)


def stream_search_weather_join(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Replay both streams and return mean search volume and temperature per province and day."""
    replay = StreamReplay(spark, data_dir, output_dir)
    searches = replay.stream(SEARCHES, "province", "search_date", FOCUS_TERM)
    readings = replay.stream(WEATHER, "province", "weather_date", "avg_temp")
    run_available_now(monitors.track_search_weather(searches, readings, replay.output))
    return monitors.read_search_weather(spark, replay.output)

"""Row-level extracts that select, cast or derive columns from the study tables without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from fevertrace.functions.dates import year_month
from fevertrace.functions.parsing import parse_date, parse_number
from fevertrace.operators.comparison import add_gap_columns
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.plans.definitions import (
    FOCUS_TERM,
    OTHER_TERMS,
    LOCATION_COLUMNS,
    in_outbreak,
)
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    SEARCHES,
    WEATHER,
    DataLocation,
)


def case_places(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the province and city of each case report."""
    return PATIENTS.raw(spark, data_dir, "patient_id", *LOCATION_COLUMNS)


def earliest_reports(
    spark: SparkSession, data_dir: DataLocation, n_rows: int = 20
) -> DataFrame:
    """Return the first ``n_rows`` case reports by arrival time, as a deterministic preview."""
    return (
        PATIENTS.raw(spark, data_dir)
        .orderBy(ARRIVAL_TIME_COLUMN, *PATIENTS.exported)
        .limit(n_rows)
    )


def stated_confirmation_dates(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the raw confirmation dates, excluding nulls."""
    return drop_incomplete_rows(PATIENTS.raw(spark, data_dir, "confirmed_date"))


def parsed_confirmation_dates(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each report's raw and parsed confirmation date."""
    return PATIENTS.raw(spark, data_dir).select(
        "patient_id",
        col("confirmed_date").alias("date_text"),
        parse_date("confirmed_date").alias("confirmed_date"),
    )


def confirmation_months(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the confirmation month of each case with a valid confirmation date."""
    cases_df = PATIENTS.typed(
        spark, data_dir, "patient_id", "province", "confirmed_date"
    )
    month = year_month(col("confirmed_date")).alias("year_month")
    return cases_df.dropna(subset=["confirmed_date"]).select(
        "patient_id", "province", month
    )


def typed_weather(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the weather table with its date and measurements parsed, preserving column order."""
    return WEATHER.typed(spark, data_dir)


def parsed_temperatures(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each reading's raw and parsed mean temperature."""
    return WEATHER.raw(spark, data_dir).select(
        "station",
        "weather_date",
        col("avg_temp").alias("temp_text"),
        parse_number("avg_temp").alias("avg_temp"),
    )


def readings_with_temperature(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the readings with a non-null mean temperature. Other columns may be null."""
    readings_df = WEATHER.typed(
        spark, data_dir, "station", "province", "weather_date", "avg_temp"
    )
    return drop_incomplete_rows(readings_df, "avg_temp")


def temperature_ranges(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the range and midpoint of each reading's minimum and maximum temperature."""
    readings_df = WEATHER.typed(
        spark, data_dir, "station", "weather_date", "min_temp", "max_temp"
    )
    min_temp = col("min_temp")
    max_temp = col("max_temp")
    return readings_df.select(
        "station",
        "weather_date",
        (max_temp - min_temp).alias("temp_range"),
        ((max_temp + min_temp) / 2).alias("mid_temp"),
    )


def focus_searches_by_date(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return non-null coronavirus volumes during the outbreak, keyed by date for grouping or joining."""
    volumes_df = SEARCHES.typed(spark, data_dir, "search_date", FOCUS_TERM)
    return volumes_df.where(in_outbreak("search_date")).dropna()


def search_differences(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compare each row's focus volume with the other terms' sum: both signed differences and its share."""
    gaps_df = add_gap_columns(SEARCHES.typed(spark, data_dir), OTHER_TERMS, FOCUS_TERM)
    focus_volume = col(FOCUS_TERM)
    sum_others = col("sum_others")
    return gaps_df.select(
        "search_date",
        *LOCATION_COLUMNS,
        "sum_minus_focus",
        (focus_volume - sum_others).alias("focus_minus_sum"),
        try_divide(focus_volume, sum_others + focus_volume).alias("focus_share"),
    )


def search_lead_flags(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Flag each search row with 1 if the other terms' sum exceeds the focus volume and 0 if not."""
    gaps_df = add_gap_columns(SEARCHES.typed(spark, data_dir), OTHER_TERMS, FOCUS_TERM)
    return gaps_df.select("search_date", *LOCATION_COLUMNS, "sum_greater")

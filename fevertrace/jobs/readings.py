"""Jobs that maintain the validated weather readings and incrementally updated monthly means."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnull, lit, struct, when

from fevertrace.functions.dates import year_month
from fevertrace.functions.parsing import blank_to_null
from fevertrace.jobs.steps import run_together
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.ranking import get_max_row_per_key
from fevertrace.operators.reshape import union_by_name
from fevertrace.sources.folders import new_temp_path
from fevertrace.sources.tables import ARRIVAL_TIME_COLUMN, WEATHER, DataLocation
from fevertrace.sources.versioned import VersionedTable

MONTH_COLUMN = "year_month"
# Sort order for deduplication: the highest-ranked version of a reading is the current one.
VERSION_ORDER = (ARRIVAL_TIME_COLUMN, "avg_temp", "province")


def reading_validation_status() -> Column:
    """Return the first validation error for a typed reading, or ``ok`` if it is valid."""
    station, province = (blank_to_null(col(name)) for name in ("station", "province"))
    temperature = col("avg_temp")
    return (
        when(station.isNull() | province.isNull(), "no_place")
        .when(isnull("weather_date"), "no_date")
        .when(temperature.isNull(), "no_temperature")
        .when(
            (temperature < col("min_temp")) | (temperature > col("max_temp")),
            "out_of_range",
        )
        .otherwise("ok")
    )


class ValidatedWeather:
    """Published and quarantine tables for weather readings.

    Valid readings are typed and partitioned by month. Invalid readings are quarantined as raw
    text with a ``status`` column.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.published = VersionedTable(spark, f"{path}/published", MONTH_COLUMN)
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite both tables, writing each input row to exactly one of them."""
        typed_df = WEATHER.parse(raw_df.withColumn("raw", struct("*")))
        validated_df = typed_df.withColumn("status", reading_validation_status())
        is_valid = col("status") == "ok"
        month = year_month(col("weather_date")).alias(MONTH_COLUMN)
        df_by_table = {
            self.published: validated_df.where(is_valid).select(*raw_df.columns, month),
            self.quarantine: validated_df.where(~is_valid).select("raw.*", "status"),
        }
        run_together(
            raw_df.sparkSession,
            lambda table: table.replace(df_by_table[table]),
            df_by_table,
        )


def weather_validated_load(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Validate and store the weather data, and return every reading with its status."""
    weather = ValidatedWeather(
        spark, output_dir or new_temp_path(spark, "validated-weather")
    )
    weather.load(WEATHER.raw(spark, data_dir))
    output_columns = ["station", "province", "weather_date", "avg_temp"]
    valid_df = weather.published.read().select(
        *output_columns, lit("ok").alias("status")
    )
    return union_by_name(
        [valid_df, WEATHER.parse(weather.quarantine.read(), *output_columns, "status")]
    )


def build_reading_versions(raw_df: DataFrame) -> DataFrame:
    """Parse raw readings, drop rows missing a station or date, and add the month column."""
    typed_df = WEATHER.parse(
        raw_df, *WEATHER.natural_key, "province", "avg_temp", ARRIVAL_TIME_COLUMN
    )
    keyed_df = drop_incomplete_rows(typed_df, *WEATHER.natural_key)
    return keyed_df.withColumn(MONTH_COLUMN, year_month(col("weather_date")))


def current_readings(versions: DataFrame) -> DataFrame:
    """Return the latest reading for each station and date, regardless of input order."""
    return get_max_row_per_key(versions, WEATHER.natural_key, VERSION_ORDER)


class MonthlyTemperatures:
    """Mean temperatures per province and month, updated incrementally as readings arrive.

    The current readings are also stored, because a correction must remove the old value from the
    mean. Each batch rewrites only the month partitions it has readings for.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = VersionedTable(spark, f"{path}/readings", MONTH_COLUMN)
        self.means = VersionedTable(spark, f"{path}/means", MONTH_COLUMN)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw readings. Idempotent, so rerun it to recover from a failure."""
        affected_months = self.readings.merge(
            build_reading_versions(batch_df), current_readings
        )
        means_df = (
            self.readings.read(affected_months)
            .dropna(subset=["province", "avg_temp"])
            .groupBy("province", MONTH_COLUMN)
            .agg(count("*").alias("n_readings"), avg("avg_temp").alias("mean_temp"))
        )
        self.means.replace(means_df, affected_months)


def monthly_temperature_refresh(
    spark: SparkSession,
    data_dir: DataLocation,
    output_dir: str | None = None,
    cutoff_date: date = date(2020, 4, 1),
) -> DataFrame:
    """Build monthly means from readings that arrived before ``cutoff_date``, then merge the rest."""
    table = MonthlyTemperatures(
        spark, output_dir or new_temp_path(spark, "monthly-temperatures")
    )
    raw_df = WEATHER.raw(spark, data_dir)
    cutoff = lit(cutoff_date).cast("timestamp_ntz")
    table.apply(raw_df.where(col(ARRIVAL_TIME_COLUMN) < cutoff))
    table.apply(raw_df.where(col(ARRIVAL_TIME_COLUMN) >= cutoff))
    return table.means.read()

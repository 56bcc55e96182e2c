"""Overall and per-key aggregates of the source tables, for initial profiling of new data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct

from fevertrace.functions.dates import year_month
from fevertrace.functions.generators import explode_records
from fevertrace.operators.correlation import correlate
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.panels import count_per_key, mean_per_key
from fevertrace.operators.quantiles import approx_quantiles
from fevertrace.operators.ranking import top_k
from fevertrace.plans.definitions import LOCATION_COLUMNS, QUANTILES, is_high
from fevertrace.sources.tables import PATIENTS, SEARCHES, TERMS, WEATHER, DataLocation


def case_provinces(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the distinct provinces in the case reports, including null."""
    return PATIENTS.raw(spark, data_dir, "province").distinct()


def cases_per_day(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count reports per confirmation date, including those with duplicate or null ids."""
    cases = PATIENTS.typed(spark, data_dir, "confirmed_date")
    return count_per_key(cases, ["confirmed_date"], "n_cases")


def cases_per_province_month(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count reports per province and month, whether or not matching weather data exists."""
    cases = PATIENTS.typed(spark, data_dir, "province", "confirmed_date")
    with_month = cases.withColumn("year_month", year_month(col("confirmed_date")))
    return count_per_key(with_month, ["province", "year_month"], "n_cases")


def busiest_cities(
    spark: SparkSession, data_dir: DataLocation, k: int = 25
) -> DataFrame:
    """Return the top ``k`` cities by report count, breaking ties by name."""
    counts = count_per_key(
        PATIENTS.raw(spark, data_dir, *LOCATION_COLUMNS), LOCATION_COLUMNS, "n_cases"
    )
    return top_k(counts, [desc("n_cases"), *LOCATION_COLUMNS], k)


def readings_per_day(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count weather rows per date, which is the fan-out of a join on date."""
    return count_per_key(
        WEATHER.typed(spark, data_dir, "weather_date"), ["weather_date"], "n_readings"
    )


def temperature_per_day(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the unweighted mean temperature per date across all stations."""
    readings = WEATHER.typed(spark, data_dir, "weather_date", "avg_temp")
    return mean_per_key(readings, ["weather_date"], "avg_temp", "mean_temp")


def temperature_per_station(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the mean temperature per station, treating null stations as one group."""
    means = (
        WEATHER.typed(spark, data_dir, "station", "avg_temp")
        .groupBy("station")
        .avg("avg_temp")
    )
    return means.withColumnRenamed("avg(avg_temp)", "mean_temp")


def temperature_per_province_month(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Compute the mean temperature per province and month; null if all its values are null."""
    readings = WEATHER.typed(spark, data_dir, "province", "weather_date", "avg_temp")
    with_month = readings.withColumn("year_month", year_month(col("weather_date")))
    return mean_per_key(with_month, ["province", "year_month"], "avg_temp", "mean_temp")


def precipitation_per_station(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the total precipitation per station, in millimetres."""
    readings = WEATHER.typed(spark, data_dir, "station", "precipitation")
    return readings.groupBy("station").agg(
        F.sum("precipitation").alias("total_precipitation")
    )


def hottest_day_per_province(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each province's maximum temperature and the latest date it was recorded."""
    readings = drop_incomplete_rows(
        WEATHER.typed(spark, data_dir, "province", "weather_date", "max_temp")
    )
    max_reading = F.max(struct("max_temp", "weather_date")).alias("record")
    maxima = readings.groupBy("province").agg(max_reading)
    return maxima.select("province", "record.*").toDF(
        "province", "record_temp", "record_date"
    )


def temperature_precipitation_corr(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Compute the correlation of temperature and precipitation, treating nulls as 0."""
    readings = WEATHER.typed(spark, data_dir, "avg_temp", "precipitation")
    return correlate(readings, "avg_temp", "precipitation")


def search_totals(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the total volume of each search term."""
    volumes = SEARCHES.typed(spark, data_dir, *TERMS)
    return volumes.agg(
        explode_records({"term": term, "total": F.sum(term)} for term in TERMS)
    )


def search_extremes(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the minimum and maximum volume of each search term."""
    extremes = (
        {"term": term, "lowest": F.min(term), "highest": F.max(term)} for term in TERMS
    )
    return SEARCHES.typed(spark, data_dir, *TERMS).agg(explode_records(extremes))


def high_search_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the high-volume rows for each search term."""
    counts = ({"term": term, "n_high": count_if(is_high(term))} for term in TERMS)
    return SEARCHES.typed(spark, data_dir, *TERMS).agg(explode_records(counts))


def search_quantiles(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Approximate each search term's quantiles over the full history, within 1% rank error."""
    volumes = SEARCHES.typed(spark, data_dir, *TERMS)
    return approx_quantiles(volumes, TERMS, list(QUANTILES.values()))

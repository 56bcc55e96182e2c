"""Temperature aggregates by day, month and station, with outlier removal and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, trunc, when

from fevertrace.functions.dates import year_month
from fevertrace.functions.moments import varies, overflow_safe_statistic
from fevertrace.models.kmeans import cluster_points
from fevertrace.models.seasonal import impute_from_seasonal_curve
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.outliers import sigma_clipped_means
from fevertrace.operators.quantiles import quantile_sketch
from fevertrace.operators.series import find_gaps
from fevertrace.plans.definitions import QUANTILES, in_outbreak
from fevertrace.sources.tables import WEATHER, DataLocation


def _load_temperatures(
    spark: SparkSession, data_dir: DataLocation, location_column: str
) -> DataFrame:
    """Load readings that have a date and a mean temperature, with their station or province."""
    readings = WEATHER.typed(
        spark, data_dir, location_column, "weather_date", "avg_temp"
    )
    return drop_incomplete_rows(readings, "weather_date", "avg_temp")


def _load_temperatures_with_month(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    readings = drop_incomplete_rows(_load_temperatures(spark, data_dir, "province"))
    return readings.select(
        "province", trunc("weather_date", "month").alias("month"), "avg_temp"
    )


def daily_temperature(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the mean temperature, reading count and province count per day of the outbreak."""
    readings = _load_temperatures(spark, data_dir, "province").where(
        in_outbreak("weather_date")
    )
    return readings.groupBy("weather_date").agg(
        count("*").alias("n_readings"),
        count_distinct("province").alias("n_provinces"),
        avg("avg_temp").alias("mean_temp"),
    )


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: DataLocation, rank_error: float = 0.01
) -> DataFrame:
    """Approximate temperature quantiles, which are more robust to faulty sensors than the mean.

    Returns one row per province and month, plus a rollup row per province with a null month.
    """
    sketch = quantile_sketch(col("avg_temp"), list(QUANTILES.values()), rank_error)
    return (
        _load_temperatures_with_month(spark, data_dir)
        .groupingSets([["province", "month"], ["province"]], "province", "month")
        .agg(count("*").alias("n"), sketch.alias("quantiles"))
        .select(
            "province",
            year_month(col("month")).alias("year_month"),
            "n",
            *[
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def clipped_monthly_temperature(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Compute monthly means per province, applying 3-sigma clipping until no outliers remain."""
    readings = _load_temperatures_with_month(spark, data_dir)
    return sigma_clipped_means(readings, "avg_temp", ["province", "month"]).select(
        "province",
        year_month(col("month")).alias("year_month"),
        col("n").alias("n_readings"),
        "n_kept",
        col("mean").alias("mean_temp"),
    )


def weather_reporting_gaps(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Find the date ranges in which a station reported no valid temperature."""
    return find_gaps(
        _load_temperatures(spark, data_dir, "station"), ["station"], "weather_date"
    )


def seasonal_temperature_fill(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Impute each station's missing daily temperatures from its own seasonal curve."""
    readings = _load_temperatures(spark, data_dir, "station")
    imputed = impute_from_seasonal_curve(
        readings, "avg_temp", ["station"], "weather_date"
    )
    return imputed.withColumnRenamed("fitted", "filled_temp")


def station_climate_clusters(
    spark: SparkSession,
    data_dir: DataLocation,
    n_climates: int = 4,
    min_readings: int = 30,
) -> DataFrame:
    """Cluster stations into climates by the mean and standard deviation of their temperatures."""
    temperature = col("avg_temp")
    mean, stddev = (
        overflow_safe_statistic(agg_func, temperature) for agg_func in (avg, F.stddev)
    )
    station_stats = (
        drop_incomplete_rows(WEATHER.typed(spark, data_dir, "station", "avg_temp"))
        .groupBy("station")
        .agg(
            count("*").alias("n"),
            when(varies(temperature), mean)
            .otherwise(F.min(temperature))
            .alias("mean_temp"),
            when(varies(temperature), stddev).otherwise(0.0).alias("sd_temp"),
        )
        .where(col("n") >= min_readings)
        .drop("n")
    )
    return cluster_points(
        station_stats, "mean_temp", "sd_temp", n_climates
    ).withColumnsRenamed(
        {"cluster": "climate", "centre_x": "centre_mean", "centre_y": "centre_sd"}
    )

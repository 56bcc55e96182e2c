"""Cross-table analyses of the relationships between cases, temperature and searches.

Tables are pre-aggregated to the join grain, so a skewed province or date key is a single row by
the time it is joined. Provinces are joined on exact string equality; null keys never match.
Studies that run together can share one scan of the cases and readings by passing ``tallies``.
"""

from datetime import date
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    isnotnull,
    log,
    trunc,
    unix_date,
    when,
)

from fevertrace.functions.dates import year_month
from fevertrace.functions.generators import explode_records
from fevertrace.functions.moments import mean, pearson_correlation
from fevertrace.models.forecast import forecast_cases
from fevertrace.models.least_squares import fit_two_predictor_ols
from fevertrace.operators.correlation import (
    correlate,
    correlate_with_lookup,
    lagged_correlation,
    pairwise_correlations,
)
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.panels import (
    IS_BY,
    count_per_key,
    mean_per_key,
    aggregate_by_grains,
)
from fevertrace.operators.reshape import union_by_name, union_with_labels
from fevertrace.operators.sampling import bootstrap_correlation
from fevertrace.plans.audits import province_spelling_map
from fevertrace.plans.definitions import FOCUS_TERM, LOCATION_COLUMNS, in_outbreak
from fevertrace.sources.tables import PATIENTS, SEARCHES, WEATHER, DataLocation, Table

DATE_COLUMN = "panel_date"
MONTH_COLUMN = "panel_month"
PROVINCE_DAY_KEYS = ["province", DATE_COLUMN]


class SourceAggregates(NamedTuple):
    """Cases and weather readings, each aggregated at the daily and province-month grains."""

    cases: DataFrame
    readings: DataFrame

    def monthly(self) -> list[DataFrame]:
        """Return the province-month rows of each aggregate, dated the first day of the month."""
        return [
            df.where(IS_BY + "province").withColumn(DATE_COLUMN, col(MONTH_COLUMN))
            for df in self
        ]


def aggregate_sources(spark: SparkSession, data_dir: DataLocation) -> SourceAggregates:
    """Aggregate cases and readings. Materialise the results before reusing them across studies."""
    month = trunc(DATE_COLUMN, "month")
    grains = [[DATE_COLUMN], ["province", MONTH_COLUMN]]
    cases_df, readings_df = _load_cases_and_readings(spark, data_dir)
    return SourceAggregates(
        aggregate_by_grains(cases_df.withColumn(MONTH_COLUMN, month), grains),
        aggregate_by_grains(
            readings_df.withColumn(MONTH_COLUMN, month), grains, ["avg_temp"]
        ),
    )


def _load_with_panel_date(
    table: Table, spark: SparkSession, data_dir: DataLocation, *columns: str
) -> DataFrame:
    """Load typed columns from a source table, renaming its date column to ``DATE_COLUMN``."""
    typed_df = table.typed(spark, data_dir, table.dated_by, *columns)
    return typed_df.withColumnRenamed(table.dated_by, DATE_COLUMN)


def _load_outbreak_searches(
    spark: SparkSession, data_dir: DataLocation, *columns: str
) -> DataFrame:
    searches_df = _load_with_panel_date(SEARCHES, spark, data_dir, *columns, FOCUS_TERM)
    return searches_df.where(in_outbreak(DATE_COLUMN)).dropna(subset=[FOCUS_TERM])


def _get_national_temperatures(
    spark: SparkSession, data_dir: DataLocation, tallies: SourceAggregates | None = None
) -> DataFrame:
    if tallies:
        non_null_df = drop_incomplete_rows(
            tallies.readings.where(in_outbreak(DATE_COLUMN)), "avg_temp"
        )
        return mean_per_key(non_null_df, [DATE_COLUMN], "avg_temp", "mean_temp")
    readings_df = _load_with_panel_date(WEATHER, spark, data_dir, "avg_temp").where(
        in_outbreak(DATE_COLUMN)
    )
    return mean_per_key(readings_df.dropna(), [DATE_COLUMN], "avg_temp", "mean_temp")


def _get_national_case_counts(
    spark: SparkSession, data_dir: DataLocation, tallies: SourceAggregates | None = None
) -> DataFrame:
    if tallies:
        return count_per_key(tallies.cases, [DATE_COLUMN], "n_cases")
    return count_per_key(
        _load_with_panel_date(PATIENTS, spark, data_dir), [DATE_COLUMN], "n_cases"
    )


def search_temperature_join(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Join the outbreak's coronavirus search volumes to the national daily mean temperature."""
    temperature_lookup = Lookup(
        _get_national_temperatures(spark, data_dir), [DATE_COLUMN]
    )
    joined_df = temperature_lookup.attach(
        _load_outbreak_searches(spark, data_dir, *LOCATION_COLUMNS)
    )
    return joined_df.withColumnRenamed(DATE_COLUMN, "search_date")


def search_case_join(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Join the outbreak's coronavirus search volumes to daily case counts, on days with cases."""
    case_lookup = Lookup(_get_national_case_counts(spark, data_dir), [DATE_COLUMN])
    joined_df = case_lookup.attach(
        _load_outbreak_searches(spark, data_dir, *LOCATION_COLUMNS)
    )
    return joined_df.withColumnRenamed(DATE_COLUMN, "search_date")


def daily_mean_corr(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    tallies: SourceAggregates | None = None
) -> DataFrame:
    """Correlate coronavirus searches with the daily mean temperature during the outbreak."""
    searches_df = _load_outbreak_searches(spark, data_dir)
    temperatures_df = _get_national_temperatures(spark, data_dir, tallies)
    return correlate_with_lookup(
        searches_df, FOCUS_TERM, temperatures_df, "mean_temp", [DATE_COLUMN]
    )


def daily_count_corr(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    tallies: SourceAggregates | None = None
) -> DataFrame:
    """Correlate coronavirus searches with daily case counts, excluding days without cases."""
    searches_df = _load_outbreak_searches(spark, data_dir)
    cases_df = _get_national_case_counts(spark, data_dir, tallies)
    return correlate_with_lookup(
        searches_df, FOCUS_TERM, cases_df, "n_cases", [DATE_COLUMN]
    )


def lagged_search_case_corr(
    spark: SparkSession, data_dir: DataLocation, max_lag: int = 14
) -> DataFrame:
    """Correlate coronavirus searches with case counts ``lag_days`` later, per province."""
    searches_df = _load_outbreak_searches(spark, data_dir, "province")
    cases_df = _load_with_panel_date(PATIENTS, spark, data_dir, "province")
    return lagged_correlation(
        mean_per_key(searches_df, PROVINCE_DAY_KEYS, FOCUS_TERM, "mean_search"),
        "mean_search",
        count_per_key(cases_df, PROVINCE_DAY_KEYS, "n_cases"),
        "n_cases",
        by=["province"],
        day=DATE_COLUMN,
        max_lag=max_lag,
    )


def _load_cases_and_readings(
    spark: SparkSession, data_dir: DataLocation
) -> tuple[DataFrame, DataFrame]:
    return (
        _load_with_panel_date(PATIENTS, spark, data_dir, "province"),
        _load_with_panel_date(WEATHER, spark, data_dir, "province", "avg_temp"),
    )


def _join_by_day(cases_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    temperatures_df = mean_per_key(
        readings_df, PROVINCE_DAY_KEYS, "avg_temp", "mean_temp"
    )
    return count_per_key(cases_df, PROVINCE_DAY_KEYS, "n_cases").join(
        temperatures_df, PROVINCE_DAY_KEYS
    )


def _join_by_month(cases_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    month_start = trunc(DATE_COLUMN, "month")
    monthly_df = _join_by_day(
        cases_df.withColumn(DATE_COLUMN, month_start),
        readings_df.withColumn(DATE_COLUMN, month_start),
    )
    month_label = year_month(col(DATE_COLUMN)).alias("year_month")
    return monthly_df.select("province", month_label, "n_cases", "mean_temp")


def case_temperature_days(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the case count and mean temperature for each province and day that has both."""
    return _join_by_day(*_load_cases_and_readings(spark, data_dir)).dropna(
        subset=["mean_temp"]
    )


def province_case_temperature_corr(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Correlate cases with temperature per province, to avoid confounding by province size."""
    r = pearson_correlation(col("n_cases"), col("mean_temp"))
    return (
        case_temperature_days(spark, data_dir)
        .groupBy("province")
        .agg(
            count("*").alias("n_pairs"), F.sum("n_cases").alias("n_cases"), r.alias("r")
        )
    )


def province_month_panel(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    tallies: SourceAggregates | None = None
) -> DataFrame:
    """Return cases and mean temperature per province-month; the mean is null if all values are."""
    if tallies:
        return _join_by_month(*tallies.monthly())
    return _join_by_month(*_load_cases_and_readings(spark, data_dir))


def area_month_corr(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    tallies: SourceAggregates | None = None
) -> DataFrame:
    """Correlate monthly cases with temperature across provinces, treating null means as 0."""
    monthly_df = province_month_panel(spark, data_dir, tallies=tallies)
    return correlate(monthly_df, "n_cases", "mean_temp")


def area_month_corr_interval(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Correlate monthly cases and temperature, with a deterministic 95% bootstrap interval."""
    monthly_df = province_month_panel(spark, data_dir)
    return bootstrap_correlation(
        monthly_df, "n_cases", "mean_temp", keys=["province", "year_month"]
    )


def respelled_area_month_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Correlate monthly cases with temperature after standardising province spellings.

    Otherwise each misspelling is grouped as a separate province with very few cases.
    """
    spelling_lookup = Lookup(
        province_spelling_map(spark, data_dir).drop("n_rows"), ["province"]
    )
    cases_df, readings_df = (
        spelling_lookup.attach(df).withColumn("province", col("standard_province"))
        for df in _load_cases_and_readings(spark, data_dir)
    )
    return correlate(_join_by_month(cases_df, readings_df), "n_cases", "mean_temp")


def daily_panel(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Aggregate cases, temperature and searches for every province and day in any source."""
    sources = {
        "n_cases": _load_with_panel_date(PATIENTS, spark, data_dir, "province"),
        "n_weather": _load_with_panel_date(
            WEATHER, spark, data_dir, "province", "avg_temp"
        ),
        "n_searches": _load_with_panel_date(
            SEARCHES, spark, data_dir, "province", FOCUS_TERM
        ),
    }
    # Union the sources and aggregate once to avoid two full outer joins.
    return (
        drop_incomplete_rows(
            union_with_labels(sources, "counts_toward"), *PROVINCE_DAY_KEYS
        )
        .groupBy(*PROVINCE_DAY_KEYS)
        .agg(
            *[count_if(col("counts_toward") == name).alias(name) for name in sources],
            mean(col("avg_temp")).alias("mean_temp"),
            mean(col(FOCUS_TERM)).alias("mean_search"),
        )
    )


def search_weather_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Correlate each search term with each weather measure over the outbreak's province-days."""
    sources = [
        _load_with_panel_date(table, spark, data_dir, "province", *table.numbers)
        for table in (SEARCHES, WEATHER)
    ]
    daily_means_df = (
        union_by_name(sources)
        .where(in_outbreak(DATE_COLUMN) & (col("province") != ""))
        .groupBy(*PROVINCE_DAY_KEYS)
        .agg(
            *[
                mean(col(name)).alias(name)
                for name in (*SEARCHES.numbers, *WEATHER.numbers)
            ]
        )
    )

    def build_corr_record(term: str, measure: str) -> dict[str, object]:
        x = when(isnotnull(measure), col(term))
        y = when(isnotnull(term), col(measure))
        return {
            "term": term,
            "measure": measure,
            "n_pairs": count(x),
            "r": pearson_correlation(x, y),
        }

    return daily_means_df.agg(
        explode_records(
            starmap(build_corr_record, product(SEARCHES.numbers, WEATHER.numbers))
        )
    )


def weekly_change_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Correlate week-on-week changes in cases, searches and temperature, per province.

    Series that trend over the same season correlate spuriously. Differencing removes the trend,
    and the seven-day lag also removes day-of-week effects in reporting.
    """
    daily_df = (
        daily_panel(spark, data_dir)
        .where(in_outbreak(DATE_COLUMN))
        .withColumn(DATE_COLUMN, unix_date(DATE_COLUMN))
    )
    previous_week_window = (
        Window.partitionBy("province").orderBy(DATE_COLUMN).rangeBetween(-7, -7)
    )
    series_columns = {
        "cases": "n_cases",
        "searches": "mean_search",
        "temperature": "mean_temp",
    }
    # Round to remove floating-point error: 0.3 - 0.2 and 0.2 - 0.1 are different doubles.
    changes = {
        name: F.round(col(column) - first(column).over(previous_week_window), 9)
        for name, column in series_columns.items()
    }
    changes_df = daily_df.withColumns(changes).dropna(subset=["cases"])
    return pairwise_correlations(
        changes_df, list(series_columns), by=["province"], nulls="skip"
    )


def case_regression(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Regress log daily cases on searches and temperature jointly, to separate their effects."""
    daily_df = daily_panel(spark, data_dir).where(col("n_cases") > 0)
    fit_df = fit_two_predictor_ols(
        daily_df, log("n_cases"), col("mean_search"), col("mean_temp")
    )
    return fit_df.withColumnsRenamed({"slope_u": "b_search", "slope_v": "b_temp"})


def case_forecast(
    spark: SparkSession,
    data_dir: DataLocation,
    first_day: date = date(2020, 6, 1),
    last_day: date = date(2020, 6, 30),
) -> DataFrame:
    """Forecast cases a week ahead per province, with the actual and previous week's counts."""
    return forecast_cases(daily_panel(spark, data_dir), first_day, last_day)

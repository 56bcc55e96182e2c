"""Analyses of the four search terms before and during the outbreak."""

from datetime import date
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fevertrace.functions.dates import PERIODS, period
from fevertrace.models.change_point import find_change_points
from fevertrace.operators import correlation, quantiles
from fevertrace.operators.comparison import summarise_gap, add_gap_columns
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.reshape import fill_missing_groups
from fevertrace.operators.series import find_episodes
from fevertrace.plans.definitions import (
    FOCUS_TERM,
    HIGH_VOLUME_THRESHOLD,
    OTHER_TERMS,
    OUTBREAK_START,
    LOCATION_COLUMNS,
    QUANTILES,
    in_outbreak,
)
from fevertrace.sources.tables import SEARCHES, TERMS, DataLocation


def correlations_by_period(volumes_df: DataFrame) -> DataFrame:
    """Compute pairwise term correlations per period, treating null volumes as 0."""
    corr_df = correlation.pairwise_correlations(
        _add_period(volumes_df), TERMS, by=["period"]
    )
    expected_keys = [
        (label, *pair) for label in PERIODS for pair in combinations(TERMS, 2)
    ]
    return fill_missing_groups(
        corr_df.drop("n_pairs"), ["period", "col_a", "col_b"], expected_keys
    )


def quantiles_by_period(volumes_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles per term and period, with at most 1% rank error."""
    probs = list(QUANTILES.values())
    quantiles_df = quantiles.approx_quantiles(
        _add_period(volumes_df), TERMS, probs, by=["period"]
    )
    expected_keys = product(PERIODS, TERMS, probs)
    return fill_missing_groups(
        quantiles_df, ["period", "column_name", "prob"], expected_keys
    ).fillna({"n": 0})


def _add_period(volumes_df: DataFrame) -> DataFrame:
    dated_df = volumes_df.dropna(subset=["search_date"])
    return dated_df.withColumn("period", period(col("search_date"), OUTBREAK_START))


def _load_search_volumes(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return SEARCHES.typed(spark, data_dir, "search_date", *TERMS)


def filter_by_date(
    spark: SparkSession, data_dir: DataLocation, cutoff: date = date(2019, 3, 8)
) -> DataFrame:
    """Return the typed search rows dated strictly before ``cutoff``."""
    return SEARCHES.typed(spark, data_dir).where(col("search_date") < cutoff)


def pairwise_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute pairwise term correlations over all rows, treating null volumes as 0."""
    volumes_df = SEARCHES.typed(spark, data_dir, *TERMS)
    return correlation.pairwise_correlations(volumes_df, TERMS).drop("n_pairs")


def period_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute pairwise term correlations before and during the outbreak."""
    return correlations_by_period(_load_search_volumes(spark, data_dir))


def city_pairwise_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute pairwise term correlations per city, skipping nulls instead of treating them as 0."""
    volumes_df = drop_incomplete_rows(
        SEARCHES.typed(spark, data_dir, *LOCATION_COLUMNS, *TERMS), *LOCATION_COLUMNS
    )
    return correlation.pairwise_correlations(
        volumes_df, TERMS, by=LOCATION_COLUMNS, nulls="skip"
    )


def rank_corr(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute pairwise Spearman correlations, which are robust to outlier days in the outbreak."""
    corr_df = correlation.spearman_correlations(
        SEARCHES.typed(spark, data_dir, *TERMS), TERMS
    )
    return corr_df.withColumnsRenamed({"n_pairs": "n_rows", "r": "rho"})


def rolling_search_corr(
    spark: SparkSession, data_dir: DataLocation, n_days: int = 28
) -> DataFrame:
    """Correlate cold and coronavirus searches per city over a trailing ``n_days`` window."""
    volumes_df = SEARCHES.typed(
        spark, data_dir, *LOCATION_COLUMNS, "search_date", "cold", FOCUS_TERM
    )
    return correlation.rolling_correlation(
        volumes_df,
        "cold",
        FOCUS_TERM,
        by=LOCATION_COLUMNS,
        day="search_date",
        n_days=n_days,
    )


def period_quantiles(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute approximate quantiles of each term before and during the outbreak."""
    return quantiles_by_period(_load_search_volumes(spark, data_dir))


def exact_period_quantiles(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute exact quantiles per term and period, for results that must be reproducible."""
    volumes_df = _add_period(_load_search_volumes(spark, data_dir))
    quantiles_df = quantiles.exact_quantiles(
        volumes_df, TERMS, QUANTILES, by=["period"]
    )
    expected_keys = product(PERIODS, TERMS)
    return fill_missing_groups(
        quantiles_df, ["period", "column_name"], expected_keys
    ).fillna({"n": 0})


def series_gap_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the sum of the other terms minus the focus term for each outbreak row."""
    volumes_df = SEARCHES.typed(spark, data_dir).where(in_outbreak("search_date"))
    return add_gap_columns(volumes_df, OTHER_TERMS, FOCUS_TERM).drop(*TERMS)


def series_gap_stats(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count outbreak rows where the other terms' sum is greater, with the max and mean gap.

    The mean uses the opposite sign to the max: the focus term minus the sum of the other terms.
    """
    volumes_df = _load_search_volumes(spark, data_dir).where(in_outbreak("search_date"))
    return summarise_gap(volumes_df, OTHER_TERMS, FOCUS_TERM)


def search_spike_episodes(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Find high-volume streaks per city and term, to distinguish early spikes from the outbreak."""
    volumes_df = SEARCHES.typed(spark, data_dir)
    episodes_df = find_episodes(
        volumes_df, TERMS, LOCATION_COLUMNS, "search_date", HIGH_VOLUME_THRESHOLD
    )
    return episodes_df.withColumnRenamed("column_name", "term")


def search_change_point(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate each city's change point in mean coronavirus search volume from the data."""
    volumes_df = SEARCHES.typed(
        spark, data_dir, *LOCATION_COLUMNS, "search_date", FOCUS_TERM
    )
    return find_change_points(volumes_df, FOCUS_TERM, LOCATION_COLUMNS, "search_date")

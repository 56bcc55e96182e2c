"""Comparisons of the high-cold and high-coronavirus search cohorts.

Row equality compares volumes as numbers, and date and location as strings.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from fevertrace.operators import cohorts
from fevertrace.plans.definitions import FOCUS_TERM, is_high
from fevertrace.sources.tables import SEARCHES, TERMS, DataLocation, parse_columns


def _load_high_volume_searches(
    spark: SparkSession, data_dir: DataLocation, *high_terms: str
) -> DataFrame:
    """Load rows with a high volume for all ``high_terms``, filtering before parsing the other volumes."""
    searches_df = SEARCHES.stored(spark, data_dir)
    for term in high_terms:
        searches_df = parse_columns(searches_df, [term], "double").where(is_high(term))
    return parse_columns(
        searches_df, [term for term in TERMS if term not in high_terms], "double"
    )


def filter_to_cohorts(searches_df: DataFrame) -> DataFrame:
    """Keep the rows in either cohort and parse their volumes. The analyses here need no other rows."""
    parsed_df = parse_columns(searches_df, ["cold", FOCUS_TERM], "double")
    cohort_df = parsed_df.where(is_high("cold") | is_high(FOCUS_TERM))
    return parse_columns(cohort_df, ["flu", "pneumonia"], "double")


def high_cold_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the rows with a high cold search volume."""
    return _load_high_volume_searches(spark, data_dir, "cold")


def high_cold_and_flu_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the rows where cold and flu volumes are both high, as in a typical seasonal peak."""
    return _load_high_volume_searches(spark, data_dir, "cold", "flu")


def cohort_union(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the UNION ALL of the two cohorts. Duplicates are kept, and a row in both appears twice."""
    conditions = [(is_high(term), {}) for term in ("cold", FOCUS_TERM)]
    return cohorts.label_rows_by_condition(
        _load_high_volume_searches(spark, data_dir), conditions
    )


def cohort_intersection(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the distinct rows where cold and coronavirus volumes are both high."""
    return _load_high_volume_searches(spark, data_dir, "cold", FOCUS_TERM).distinct()


def cohort_difference(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the distinct high-cold rows whose coronavirus volume is low or null."""
    return (
        high_cold_rows(spark, data_dir)
        .where(~cohorts.null_to_false(is_high(FOCUS_TERM)))
        .distinct()
    )


def cohort_set_rows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the union, intersection and difference in one DataFrame, labelled by ``set_name``."""
    return cohorts.get_set_operation_rows(
        _load_high_volume_searches(spark, data_dir),
        is_high("cold"),
        is_high(FOCUS_TERM),
    )


def cohort_set_counts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the rows in each cohort and in their union, intersection and difference."""
    return cohorts.count_set_operations(
        _load_high_volume_searches(spark, data_dir),
        is_high("cold"),
        is_high(FOCUS_TERM),
    )


def cohort_date_ranges(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the first and last search date of each cohort and of their intersection."""
    volumes_df = SEARCHES.typed(spark, data_dir, "search_date", "cold", FOCUS_TERM)
    is_high_cold = is_high("cold")
    is_high_focus = is_high(FOCUS_TERM)
    conditions = {
        "high_cold": is_high_cold,
        "high_coronavirus": is_high_focus,
        "both": is_high_cold & is_high_focus,
    }
    return cohorts.get_cohort_date_ranges(volumes_df, "search_date", conditions)


def cohort_cooccurrence(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return cohort rows that also have a high flu or pneumonia volume, once per matching term pair."""
    conditions = [
        (is_high(term_a) & is_high(term_b), {"col_a": term_a, "col_b": term_b})
        for term_a, term_b in product(("cold", FOCUS_TERM), ("flu", "pneumonia"))
    ]
    return cohorts.label_rows_by_condition(SEARCHES.typed(spark, data_dir), conditions)

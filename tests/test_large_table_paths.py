"""Tests that analyses return the same results when no table is small enough to broadcast."""

import pytest

from fevertrace.jobs import corpus
from fevertrace.models.topics import fit_topic_model
from fevertrace.operators.joins import Lookup
from fevertrace.plans import books, cases, searches, studies, surveillance, transmission
from tests.support import assert_matches_sql, assert_rows, get_physical_plan, sql_beside


@pytest.mark.parametrize(
    "analysis",
    [
        books.book_text_profile,
        books.distinctive_words_per_book,
        books.stopword_candidates,
        books.word_collocations,
        cases.case_weather_exposure,
        corpus.word_frequency_table,
        searches.exact_period_quantiles,
        studies.search_temperature_join,
        surveillance.reproduction_number,
        surveillance.search_warning_backtest,
        transmission.serial_intervals,
    ],
)
def test_shuffle_and_salted_joins_match_reference_sql(
    spark, folders, as_if_large, analysis
):
    data_dir = folders["awkward"]
    assert_matches_sql(analysis(spark, data_dir), sql_beside(analysis), data_dir)


@pytest.mark.parametrize(
    "analysis", [cases.province_case_sample, studies.area_month_corr_interval]
)
def test_sampling_is_independent_of_physical_plan(request, spark, folders, analysis):
    broadcast_result = analysis(spark, folders["awkward"]).collect()
    request.getfixturevalue("as_if_large")
    assert_rows(analysis(spark, folders["awkward"]), broadcast_result)


def test_salting_hot_key_preserves_other_columns(spark, as_if_large):
    df = spark.range(90).selectExpr(
        "id div 80 AS k", "id AS _salt", "map(1, id) AS `a.map`"
    )
    joined_df = Lookup(spark.range(1).toDF("k"), ["k"]).attach(df)
    assert "_salt_" in get_physical_plan(joined_df)
    assert_rows(joined_df, [(0, i, {1: i}) for i in range(80)])


def test_topic_model_broadcasts_initial_state_but_not_counts(spark, stored_plans):
    counts_df = spark.range(600).selectExpr(
        "id % 20 AS book", "'w' || id % 31 AS word", "1 AS n"
    )
    fit_topic_model(counts_df, "book", 2, n_passes=2)
    assert "".join(stored_plans).count("BroadcastExchange") == 1

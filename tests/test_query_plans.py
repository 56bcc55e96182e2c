"""Test the physical plan properties that the analyses rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fevertrace.plans import (
    audits,
    books,
    cases,
    cohorts,
    extracts,
    searches,
    studies,
    weather,
)
from fevertrace.plans.ratings import summary_stats
from fevertrace.sources.files import write_single_csv
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, folders):
    return lambda analysis: get_physical_plan(analysis(spark, folders["sample"]))


@pytest.mark.parametrize(
    ("analysis", "n_scans", "n_shuffles"),
    [
        (searches.pairwise_corr, 1, 1),
        (searches.period_corr, 1, 1),
        (searches.series_gap_stats, 1, 1),
        (searches.city_pairwise_corr, 1, 1),
        (searches.rolling_search_corr, 1, 2),
        (searches.search_spike_episodes, 1, 2),
        (searches.search_change_point, 1, 2),
        (cohorts.cohort_cooccurrence, 1, 0),
        (cohorts.cohort_date_ranges, 1, 1),
        (cohorts.cohort_set_counts, 1, 2),
        (audits.patient_date_order_audit, 1, 0),
        (audits.key_difference, 2, 1),
        (audits.join_loss_audit, 2, 2),
        (audits.column_profile, 3, 6),
        (audits.cast_loss_audit, 3, 6),
        (studies.area_month_corr, 2, 3),
        (studies.daily_mean_corr, 2, 3),
        (studies.daily_panel, 3, 1),
        (cases.epidemic_curve, 1, 2),
        (cases.case_duration_stats, 1, 2),
        (cases.approx_distinct_patients, 1, 2),
        (weather.seasonal_temperature_fill, 1, 2),
        (books.first_words, 1, 0),
        (books.book_text_profile, 2, 3),
        (extracts.typed_weather, 1, 0),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_python_udfs_or_cross_joins(
    plan, analysis, n_scans, n_shuffles
):
    plan_text = plan(analysis)
    assert plan_text.count("FileScan") == n_scans
    assert len(re.findall(r"\bExchange\b", plan_text)) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize("analysis", [searches.period_quantiles, summary_stats])
def test_sketches_use_single_scan_and_two_level_merge(plan, analysis):
    plan_text = plan(analysis)
    _, _, map_stage = re.split(r"\bExchange\b", plan_text)
    assert (
        "SPARK_PARTITION_ID" in map_stage
        and plan_text.count("FileScan") == 1
        and "Python" not in plan_text
    )


def test_single_csv_writer_does_not_shuffle_coalesce_or_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda writer, _: plans.append(get_physical_plan(writer._df)),
    )
    write_single_csv(spark.range(9), f"{tmp_path}/unused")
    assert not re.search("Exchange|Coalesce", plans[0]) and "Sort" not in plans[0]


def test_scans_prune_unused_columns(plan):
    assert set(
        re.findall("ReadSchema: struct<(.*)>", plan(studies.area_month_corr))
    ) == {
        "province:string,confirmed_date:string",
        "province:string,weather_date:string,avg_temp:string",
    }


def test_null_filters_on_source_columns_are_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(station)]" in plan(weather.weather_reporting_gaps)


def test_values_are_parsed_once_and_numbers_only_after_date_filter(plan):
    after_filter, before_filter = plan(searches.series_gap_stats).split(">= 2020-01-01")
    assert (after_filter.count("RLIKE"), before_filter.count("RLIKE")) == (4, 1)


def test_words_are_case_folded_after_aggregation(plan):
    plan_text = plan(books.top_words_folded)
    before_aggregation = plan_text[
        plan_text.rindex("partial_count") : plan_text.index("FileScan")
    ]
    assert "lower" not in before_aggregation


def test_top_words_per_book_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan(books.top_words_per_book))


def test_sorted_word_counts_are_in_order(spark, folders, as_if_large):
    rows = books.sorted_word_counts(spark, folders["awkward"]).collect()
    assert rows == sorted(rows, key=lambda row: (-row.n, row.word))

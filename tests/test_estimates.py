"""Tests that sketches, samples and bootstrap estimates stay within their error bounds."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, greatest, lit, log2

from fevertrace.operators.profiling import summarise
from fevertrace.operators.quantiles import approx_quantiles
from fevertrace.operators.sampling import bootstrap_correlation, sample_per_group
from fevertrace.operators.sketches import approx_distinct_rollup, find_frequent_values
from fevertrace.plans import books, cases, ratings, searches, studies, totals, weather
from fevertrace.plans.books_sql import WORD_COUNTS
from fevertrace.plans.shared_sql import (
    CASES_CTE,
    READINGS_CTE,
    SEARCHES_CTE,
    VOLUMES_CTE,
    as_number,
    month,
)
from fevertrace.plans.studies_sql import AREA_MONTH_CORR
from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    assert_rows,
    create_df,
    fetch_sql_rows,
)


def test_search_quantiles_are_within_rank_error(spark, data_dir):
    volumes = defaultdict(list)
    sql = f"WITH {SEARCHES_CTE}, {VOLUMES_CTE} SELECT search_date, term, volume FROM volumes"
    for day, term, volume in fetch_sql_rows(data_dir, f"{sql} WHERE volume NOTNULL"):
        volumes["all", term].append(volume)
        volumes[day and ("pre" if day.year < 2020 else "post"), term].append(volume)
    actual = searches.period_quantiles(spark, data_dir).collect()
    actual += [
        ("all", *row) for row in totals.search_quantiles(spark, data_dir).collect()
    ]
    assert len({row[:3] for row in actual}) == len(actual) == 36
    for period, term, prob, n, quantile in actual:
        assert n == len(volumes[period, term])
        assert_approx_quantile(quantile, volumes[period, term], prob)


@pytest.mark.parametrize("stride", [1, 7919])
def test_sketches_merged_across_partitions_are_within_rank_error(spark, stride):
    n = 1_000_000
    df = spark.range(0, n, 1, 200).select((col("id") * stride % n + 1).alias("rank"))
    for row in approx_quantiles(df, ["rank"], [0.02, 0.25, 0.5, 0.9]).collect():
        assert abs(row.quantile - row.prob * n) <= 0.01 * n


def test_summary_quantiles_and_moments_are_accurate_across_partitions(spark):
    n = 3_000_000
    row = summarise(spark.range(1, n + 1, 1, 20)).first()
    assert (row.mean, row.stddev) == pytest.approx(
        ((n + 1) / 2, math.sqrt(n * (n + 1) / 12))
    )
    assert [row.p25, row.p50, row.p75] == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=n / 10_000
    )


def test_temperature_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""WITH {READINGS_CTE}
        SELECT province, {month("weather_date")} AS label, list(avg_temp) FROM readings
        WHERE province NOTNULL AND weather_date NOTNULL AND avg_temp NOTNULL
        GROUP BY province, ROLLUP (label)"""
    groups = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql)}
    actual = weather.approx_temperature_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        for value, prob in [(row.p25, 0.25), (row.p50, 0.5), (row.p90, 0.9)]:
            assert_approx_quantile(value, groups[row[:2]], prob)


def test_summary_stats_cover_finite_values_of_every_column(spark, data_dir):
    actual = {
        row.column_name: row for row in ratings.summary_stats(spark, data_dir).collect()
    }
    cast_exprs = {
        "person_id": "person_id::DOUBLE",
        "person_name": as_number("person_name"),
    }
    assert list(actual) == ["person_id", "person_name", "rating"]
    for name, row in actual.items():
        sql = f"SELECT {name}, {cast_exprs.get(name, name)} FROM ratings WHERE {name} NOTNULL"
        values = fetch_sql_rows(data_dir, sql)
        strings = [raw for raw, _ in values if isinstance(raw, str)]
        numbers = [
            number
            for _, number in values
            if number is not None and math.isfinite(number)
        ]
        assert (row.n, row.n_numeric) == (len(values), len(numbers))
        assert (row.min_text, row.max_text) == (
            min(strings, default=None),
            max(strings, default=None),
        )
        agg_funcs = (statistics.mean, statistics.stdev, min, max)
        expected = [
            pytest.approx(func(numbers)) if numbers else None for func in agg_funcs
        ]
        assert [row.mean, row.stddev, row.min_value, row.max_value] == expected
        for value, prob in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_approx_quantile(value, numbers, prob, error=0.0001)


def assert_frequent_items(actual, counts, min_support):
    total = sum(counts.values())
    estimates = {value: estimate for value, estimate, _ in actual}
    assert all(row[2] == total for row in actual)
    assert {
        value for value, n in counts.items() if n >= min_support * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= min_support / 2 * total
        assert abs(estimate - counts[value]) <= min_support / 4 * total


def test_finds_frequent_words(spark, data_dir):
    actual = books.approx_frequent_words(spark, data_dir).collect()
    assert_frequent_items(actual, dict(fetch_sql_rows(data_dir, WORD_COUNTS)), 0.001)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    values = [
        *range(100, 50_000),
        *[value for value in range(40) for _ in range(30 * value)],
    ]
    random.Random(6).shuffle(values)
    df = create_df(spark, "x int", zip(values))
    assert_frequent_items(
        find_frequent_values(df, "x", 0.01).collect(), Counter(values), 0.01
    )


def test_estimates_distinct_patients_at_every_rollup_level(spark, data_dir):
    sql = f"""WITH {CASES_CTE}
        SELECT province, {month("confirmed_date")} AS label, count(*), count(DISTINCT patient_id)
        FROM cases WHERE patient_id NOTNULL AND province NOTNULL AND confirmed_date NOTNULL
        GROUP BY ROLLUP (province, label)"""
    expected = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, sql)}
    actual = cases.approx_distinct_patients(spark, data_dir).collect()
    assert {row[:3]: row.n_patients for row in actual} == pytest.approx(
        expected, rel=0.03, abs=1
    )


def test_distinct_estimates_ignore_row_order_and_duplicates(spark):
    def estimate_distinct(df):
        bucketed_df = df.withColumn("size", floor(log2("id")))
        rollup_df = approx_distinct_rollup(bucketed_df, "id", ["size"])
        return {row.size: row.n_distinct for row in rollup_df.collect()}

    ids_df = spark.range(1, 2**17, 1, 1)
    baseline = estimate_distinct(ids_df)
    assert baseline == pytest.approx(
        {size: 2**size for size in range(17)} | {None: 2**17}, rel=0.03
    )
    assert (
        estimate_distinct(
            ids_df.union(ids_df).repartition(5).sortWithinPartitions(desc("id"))
        )
        == baseline
    )


def test_case_sample_returns_up_to_twenty_source_rows_per_province(spark, data_dir):
    sql = "SELECT province, patient_id, confirmed_date, reported_at FROM patient_info"
    source_rows = fetch_sql_rows(data_dir, sql)
    sizes = Counter(row[0] for row in source_rows)
    sample = cases.province_case_sample(spark, data_dir).collect()
    assert Counter(row[:4] for row in sample) <= Counter(source_rows)
    assert Counter(row.province for row in sample) == {
        key: min(n, 20) for key, n in sizes.items()
    }
    assert all(row.n_province == sizes[row.province] for row in sample)


def test_duplicates_are_sampled_as_separate_rows_regardless_of_partitioning(spark):
    value = greatest(col("id") % 30, lit(9)).alias("x")
    df = spark.range(60_000).select(floor(col("id") / 30).alias("g"), value)
    sample = sample_per_group(df, ["g"], 6).collect()
    duplicate_counts = Counter(row.g for row in sample if row.x == 9)
    per_group = [duplicate_counts[group] for group in range(2000)]
    # 10 of each group's 30 rows are duplicates, so their count in a sample is hypergeometric.
    assert statistics.mean(per_group) == pytest.approx(2, abs=0.08)
    assert statistics.variance(per_group) == pytest.approx(
        6 * 2 / 9 * 24 / 29, abs=0.12
    )
    assert_rows(sample_per_group(df.repartition(3), ["g"], 6), sample)


def test_confidence_interval_contains_observed_correlation(spark, data_dir):
    interval_df = studies.area_month_corr_interval(spark, data_dir)
    assert_matches_sql(interval_df.select("n_pairs", "r"), AREA_MONTH_CORR, data_dir)
    _, r, low, high = interval_df.first()
    assert (low, high) == (None, None) if r is None else low < r < high


def test_confidence_interval_matches_larger_bootstrap(spark):
    rng = np.random.default_rng(7)
    pairs = rng.multivariate_normal([0, 0], [[1, 0.5], [0.5, 1]], 40)
    df = create_df(spark, "x double, y double", pairs.tolist())
    actual = bootstrap_correlation(df, "x", "y", ["x"]).first()
    resampled = np.array(
        [np.corrcoef(rng.choice(pairs, 40).T)[0, 1] for _ in range(10_000)]
    )
    assert 0.01 < np.mean(resampled < actual.r_low) < 0.04
    assert 0.96 < np.mean(resampled < actual.r_high) < 0.99
    assert_rows(bootstrap_correlation(df.repartition(3), "x", "y", ["x"]), [actual])

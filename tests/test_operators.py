"""Test operators on small DataFrames against known results or brute-force implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from fevertrace.operators import (
    cohorts,
    correlation,
    keys,
    profiling,
    quantiles,
    ranking,
    words,
)
from fevertrace.operators.joins import BROADCAST_LIMIT_CONFIG_KEY, Lookup
from tests.support import assert_rows, create_df, get_physical_plan

PAIR_SCHEMA = "x double, y double"


def test_correlation_treats_nulls_as_zero_or_skips_them(spark):
    df = create_df(spark, PAIR_SCHEMA, [(1, 2), (2, 4), (3, 6), (None, 50), (9, None)])
    assert_rows(correlation.correlate(df, "x", "y"), [(5, df.corr("x", "y"))])
    assert_rows(correlation.correlate(df, "y", "x"), [(5, -0.528549)], tolerance=1e-6)
    assert_rows(correlation.correlate(df, "x", "y", nulls="skip"), [(3, 1.0)])


@pytest.mark.parametrize("n_rows", [0, 1, 98])
def test_correlation_is_null_for_constant_column(spark, n_rows):
    df = spark.range(0, n_rows, 1, 2).withColumn("x", col("id") * 0 + 1.0)
    assert_rows(correlation.correlate(df, "x", "id"), [(n_rows, None)])


def test_lookup_correlation_matches_correlation_of_joined_rows(spark):
    rng = random.Random(2)
    lookup = {key: 1e6 + rng.random() for key in range(9)}
    rows = [(rng.choice([0, 0, 0, *range(12)]), 1e6 + rng.random()) for _ in range(300)]
    xs, ys = zip(*[(x, lookup[key]) for key, x in rows if key in lookup])
    actual = correlation.correlate_with_lookup(
        create_df(spark, "k int, x double", rows),
        "x",
        create_df(spark, "k int, y double", lookup.items()),
        "y",
        ["k"],
    )
    assert_rows(actual, [(len(xs), statistics.correlation(xs, ys))])


def test_rolling_correlation_is_numerically_stable_after_variance_drops(spark):
    rng = random.Random(3)
    scales = [100] * 10 + [1e-5] * 20
    pairs = [(50 + scale * rng.random(), 50 + scale * rng.random()) for scale in scales]
    days = [date(1969, 12, 20) + timedelta(n) for n in range(30)]
    df = create_df(
        spark,
        f"day date, {PAIR_SCHEMA}",
        [(day, *pair) for day, pair in zip(days, pairs)],
    )
    windows = [pairs[max(0, n - 4) : n + 1] for n in range(30)]
    expected = [
        (
            day,
            len(window),
            statistics.correlation(*zip(*window)) if window[1:] else None,
        )
        for day, window in zip(days, windows)
    ]
    assert_rows(correlation.rolling_correlation(df, "x", "y", [], "day", 5), expected)


def test_spearman_correlation_averages_tied_ranks(spark, at_any_size):
    rng = random.Random(4)
    rows = [
        [rng.choice([0.0, -0.0, rng.random(), None]) for _ in "xy"] for _ in range(400)
    ]
    non_null_pdf = pd.DataFrame(rows).dropna()
    expected = [("x", "y", len(non_null_pdf), non_null_pdf.corr("spearman")[0][1])]
    assert_rows(
        correlation.spearman_correlations(
            create_df(spark, PAIR_SCHEMA, rows), ["x", "y"]
        ),
        expected,
    )


def test_exact_quantiles_use_nearest_rank_method(spark, at_any_size):
    rows = [(None, float(x)) for x in range(1, 11)] + [("none", None)]
    rows += [("gaps", x) for x in (1.0, 2.0, math.nan, math.nan, None)]
    rows += [("hot", 0.0)] * 300 + [("hot", float(x)) for x in range(1, 701)]
    actual = quantiles.exact_quantiles(
        create_df(spark, "g string, x double", rows),
        ["x"],
        {"a": 0.25, "b": 0.5, "c": 0.9},
        ["g"],
    )
    expected = [(None, 10, 3.0, 5.0, 9.0), ("gaps", 2, 1.0, 1.0, 2.0)]
    expected += [("none", 0, None, None, None), ("hot", 1000, 0.0, 200.0, 600.0)]
    assert_rows(actual.drop("column_name"), expected)


def test_quantiles_and_null_counts_treat_nan_as_missing(spark):
    df = create_df(spark, "x double", [(1,), (2,), *[(math.nan,)] * 3, (None,)])
    assert_rows(quantiles.approx_quantiles(df, ["x"], [0.9]), [("x", 0.9, 2, 2.0)])
    assert_rows(profiling.count_missing(df, "x"), [(6, df.dropna().count(), 4)])


def test_row_numbers_are_consecutive_across_partitions(spark, at_any_size):
    numbered_df = ranking.add_row_numbers(spark.range(1000), [desc("id")])
    assert numbered_df.collect() == [
        (1000 - row_number, row_number) for row_number in range(1, 1001)
    ]


def test_top_k_breaks_ties_lexicographically(spark):
    counts_df = create_df(
        spark, "word string, n bigint", [("b", 2), ("a", 2), ("c", 1)]
    )
    assert_rows(ranking.top_k(counts_df, words.frequency_order(), 1), [("a", 2, 1)])


def test_stop_words_match_exactly(spark, at_any_size):
    lines_df = create_df(
        spark, "line string", [(" The the.\tthe\N{NO-BREAK SPACE}end ",), ("",)]
    )
    stop_words_df = create_df(spark, "word string", [("the",), ("the",), (" end",)])
    filtered_df = words.remove_stop_words(
        words.count_words(lines_df, "line"), stop_words_df
    )
    assert_rows(filtered_df, [("The", 1), ("the.", 1), ("end", 1)])


def test_cohort_set_operations_match_spark_builtins(spark):
    df = create_df(
        spark, PAIR_SCHEMA, [(2, None), (2, None), (2, 2), (2, 2), (0, 2), (None, None)]
    )
    in_a, in_b = col("x") >= 1, col("y") >= 1
    a_df, b_df = df.where(in_a), df.where(in_b)
    results = {
        "union_all": a_df.union(b_df),
        "intersect": a_df.intersect(b_df),
        "a_only": a_df.subtract(b_df),
    }
    expected = [
        (name, *row)
        for name, result_df in results.items()
        for row in result_df.collect()
    ]
    assert_rows(cohorts.get_set_operation_rows(df, in_a, in_b), expected)
    assert_rows(cohorts.count_set_operations(df, in_a, in_b), [(4, 3, 7, 1, 1)])


def test_key_comparison_is_null_safe(spark):
    left_df = create_df(spark, "k int", [(1,), (1,), (2,), (2,), (None,)])
    right_df = create_df(spark, "k int", [(2,), (None,)])
    assert_rows(keys.count_shared_keys(left_df, right_df, "k"), [(3, 2, 2)])
    assert_rows(
        keys.find_unmatched_keys(left_df, right_df.dropna(), "k"),
        [("left", 1), ("left", None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, at_any_size, how):
    df = create_df(
        spark, "k int, x int", [(1, 0)] * 50 + [(2, 1), (2, 2), (3, 3), (None, 4)]
    )
    lookup_df = create_df(
        spark, "k int, y string", [(1, "hot"), (2, "cool"), (4, "spare"), (None, "no")]
    )
    assert_rows(
        Lookup(lookup_df, ["k"]).attach(df, how), df.join(lookup_df, "k", how).collect()
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        Lookup(spark.range(3), ["id"]).attach(create_df(spark, "id int", [(1,)]))


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, as_if_large):
    spark.conf.set(BROADCAST_LIMIT_CONFIG_KEY, "1000")
    for width, is_broadcast in [(10, True), (2000, False)]:
        lookup = Lookup(
            create_df(spark, "id bigint, y string", [(1, "y" * width)]), ["id"]
        )
        assert (
            "Broadcast" in get_physical_plan(lookup.attach(spark.range(9)))
        ) == is_broadcast


def test_large_join_spreads_skewed_duplicate_rows_across_partitions(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    joined_df = Lookup(spark.range(24_000), ["id"]).attach(
        spark.range(0, 24_000, 1, 48).select(skewed_key)
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 24_000
    assert max(partition_sizes.values()) < 24_000 / 5

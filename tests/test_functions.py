"""Tests for column functions against Python's arithmetic and string handling, on synthetic text."""

import csv
import io
import math
import random
import re
import statistics
import struct
import sys
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fevertrace.functions import dates, moments, numeric, parsing, records, text
from tests.awkward import INVALID_DATES, INVALID_NUMBERS
from tests.support import create_df


def apply(spark, func, data_type, values):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(func(col("x"))).collect()]


def parse(spark, parser, strings):
    return apply(spark, lambda _: parser("x"), "string", strings)


def test_parse_date_accepts_surrounding_spaces_and_single_digits(spark):
    strings = ["2020-03-04", "2020-3-4", "  2020-03-4 "]
    assert parse(spark, parsing.parse_date, strings) == [date(2020, 3, 4)] * 3


def test_parse_date_returns_null_for_invalid_input(spark):
    invalid = [
        *INVALID_DATES,
        "2019-02-29",
        "2020-13-01",
        "2020-003-04",
        "12020-03-04",
        "20-3-4",
    ]
    assert set(parse(spark, parsing.parse_date, invalid)) == {None}


def test_parse_number_accepts_all_decimal_formats(spark):
    strings = [
        "7",
        "-0.5",
        ".5",
        "5.",
        " 1.250E+01 ",
        "+3",
        "1e-999",
        "1.7976931348623157e308",
    ]
    assert parse(spark, parsing.parse_number, strings) == [float(s) for s in strings]


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid = [
        *INVALID_NUMBERS,
        "e5",
        "1e",
        "--1",
        "1.2.3",
        "5\n",
        "inf",
        "1f",
        "٧",
        "9" * 400,
    ]
    assert set(parse(spark, parsing.parse_number, invalid)) == {None}


def generate_mutations(original, alphabet):
    """Return every string formed by replacing one or two characters with ones from `alphabet`."""
    mutations = {original}
    for _ in range(2):
        mutations = {
            s[:i] + c + s[i + 1 :]
            for s in mutations
            for i in range(len(s))
            for c in alphabet
        }
    return sorted(mutations)


def test_parse_date_fast_path_accepts_only_valid_dates(spark):
    def reference_parse(value):
        match = re.fullmatch(" *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) *", value)
        with suppress(ValueError):
            return match and date(*map(int, match.groups()))

    strings = generate_mutations("2020-03-04", "013-+ T\t")
    assert parse(spark, parsing.parse_date, strings) == list(
        map(reference_parse, strings)
    )


def test_parse_number_fast_path_accepts_only_valid_numbers(spark):
    decimal_pattern = re.compile(
        " *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *"
    )
    strings = [
        *generate_mutations("0.125", "01.+-eEdFxXp \t"),
        *generate_mutations("-1e2", "01.+-eEdFxXp \t"),
    ]
    expected = [decimal_pattern.fullmatch(s) and float(s) for s in strings]
    assert parse(spark, parsing.parse_number, strings) == expected


def test_parsers_accept_special_characters_in_column_names(spark):
    df = create_df(spark, "x string", [("7",)]).toDF("temp. `max`")
    assert df.select(parsing.parse_number("temp. `max`")).first() == (7.0,)


def test_cutoff_date_belongs_to_post_period(spark):
    days = [date(2019, 12, 31), date(2020, 1, 1), None]
    labels = apply(spark, lambda day: dates.period(day, date(2020, 1, 1)), "date", days)
    assert labels == ["pre", "post", None]


def test_year_month_is_zero_padded(spark):
    days = [date(2020, 3, 4), date(1, 12, 31), None]
    assert apply(spark, dates.year_month, "date", days) == ["2020-03", "0001-12", None]


def test_clamp_preserves_null_and_nan_and_is_idempotent(spark):
    values = [1.5, 0.5, -0.5, math.inf, -math.inf, None, math.nan]
    for func in (numeric.clamp, lambda x: numeric.clamp(numeric.clamp(x))):
        *clamped, nan = apply(spark, func, "double", values)
        assert clamped == [1, 0.5, 0, 1, 0, None]
        assert math.isnan(nan)


def test_clamp_rejects_lower_bound_above_upper_bound(spark):
    with pytest.raises(ValueError, match="lower bound"):
        numeric.clamp(col("x"), 1, 0)


def test_truncate_to_int_rounds_toward_zero(spark):
    values = [7.8, -7.8, 2**31 - 0.5, 2.0**31, -(2**31) - 0.5, 1e12, math.nan, math.inf]
    expected = [7, -7, 2**31 - 1, None, -(2**31), None, None, None]
    assert apply(spark, numeric.truncate_to_int, "double", values) == expected


def test_shortest_text_round_trips_with_fewest_digits(spark):
    rng = random.Random(0)
    values = [2.0**power for power in range(-1000, 1000, 3)]
    values += [
        float(f"{rng.randint(1, 999)}e{rng.randint(-30, 30)}") for _ in range(3000)
    ]
    values += filter(math.isfinite, struct.unpack("3000d", rng.randbytes(24000)))
    values += [rng.uniform(-1e7, 1e7) for _ in range(1000)]
    formatted = apply(spark, numeric.shortest_text, "double", values)

    def count_digits(number):
        return len(Decimal(number).normalize().as_tuple().digits)

    assert [float(number) for number in formatted] == values
    assert [
        s for s, x in zip(formatted, values) if count_digits(s) != count_digits(repr(x))
    ] == []


def test_shortest_text_switches_to_scientific_notation_at_fixed_thresholds(spark):
    values = [7.0, 0.001, 1e-4, 9999999.0, 1e7, -2e23, math.nan, -math.inf, None]
    expected = [
        "7.0",
        "0.001",
        "1.0E-4",
        "9999999.0",
        "1.0E7",
        "-2.0E23",
        "NaN",
        "-Infinity",
        None,
    ]
    assert apply(spark, numeric.shortest_text, "double", values) == expected


def test_split_words_matches_python_whitespace_splitting(spark):
    code_points = (n for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF)
    all_chars = "x".join(map(chr, code_points))
    assert apply(spark, text.split_words, "string", [all_chars, " "]) == [
        all_chars.split(),
        [],
    ]


def test_fold_word_keeps_inner_punctuation_and_follows_unicode_casing(spark):
    words = ["«Ka,»", "O'No!", "--", "İL", "ΟΔΟΣ.", "(\U0001d4b3)", "!" * 100_000 + "a"]
    expected = ["ka", "o'no", "", "İL".lower(), "οδος", "\U0001d4b3", "a"]
    assert apply(spark, text.fold_word, "string", words) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"é\\'), min_size=3, max_size=3), min_size=40))
def test_parse_csv_fields_round_trips_csv_writer_output(spark, rows):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        lines = buffer.getvalue().splitlines()
        assert (
            apply(
                spark, lambda line: records.parse_csv_fields(line, 3), "string", lines
            )
            == rows
        )


def test_parse_csv_fields_returns_null_for_malformed_lines(spark):
    lines = [
        "a,b",
        "a,b,c,d",
        "a;b;c",
        'a"b,c,d',
        '"a"b,c,d',
        '"a,b,c',
        ' "a",b,c',
        '"a,b",c',
    ]
    assert (
        apply(spark, lambda line: records.parse_csv_fields(line, 3), "string", lines)
        == [None] * 8
    )


def test_parse_csv_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a"",' * 100_000 + '",b'
    fields = apply(
        spark, lambda line: records.parse_csv_fields(line, 2), "string", [line]
    )
    assert fields == [['a",' * 100_000, "b"]]


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("", "x"), ("x", "")]
    )
    assert df.select(records.fingerprint(["a", "b"])).distinct().count() == 4


def test_mean_of_identical_values_is_exact(spark):
    assert apply(spark, moments.mean, "double", [0.1] * 3) == [0.1]


def test_weighted_covariance_is_numerically_stable_with_large_offset(spark):
    rng = random.Random(1)
    rows = [
        (1e9 + rng.random(), 1e9 + rng.random(), rng.randint(1, 9)) for _ in range(50)
    ]
    xs, ys = zip(*[(x - 1e9, y - 1e9) for x, y, weight in rows for _ in range(weight)])
    expected = statistics.covariance(xs, ys) * (len(xs) - 1) / len(xs)
    covariance = moments.weighted_covariance(col("x"), col("y"), col("w"))
    actual = (
        create_df(spark, "x double, y double, w bigint", rows)
        .agg(covariance)
        .first()[0]
    )
    assert actual == pytest.approx(expected, abs=1e-6)

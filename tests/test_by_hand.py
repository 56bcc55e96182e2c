"""Test analyses against hand-computed results, on synthetic rows covering boundaries and ties.

A number in a date column is that day of March 2020. March 2 is a Monday.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from fevertrace.jobs import patients
from fevertrace.operators.history import build_state_history
from fevertrace.plans import (
    audits,
    books,
    cases,
    searches,
    studies,
    surveillance,
    transmission,
)
from fevertrace.plans.weather import weather_reporting_gaps
from fevertrace.sources.tables import TABLES
from tests.support import assert_rows, create_df, write_tables


def day(day_number):
    return date(2020, 2, 29) + timedelta(day_number)


def march_datetime(day_number):
    return datetime(2020, 2, 29) + timedelta(day_number)


@pytest.fixture
def run(spark, tmp_path):
    """Run an analysis on tables given as a string of column names followed by the rows."""

    def to_raw_value(table, column, value):
        if value is None or isinstance(value, str):
            return value
        if column.endswith("_at"):
            return march_datetime(value)
        if column in table.dates:
            return str(day(value))
        return str(value) if column in table.numbers else value

    def build_rows(table, header="", *rows):
        records = [
            {"reported_at": 1} | dict(zip(header.split(), row, strict=True))
            for row in rows
        ]
        return [
            [to_raw_value(table, name, record.get(name)) for name in table.columns]
            for record in records
        ]

    def run_analysis(analysis, *args, **inputs):
        rows_by_table = {
            name: build_rows(table, *inputs.get(name, ()))
            for name, table in TABLES.items()
        }
        return analysis(spark, write_tables(tmp_path, **rows_by_table), *args)

    return run_analysis


def test_epidemic_curve(run):
    reports = [
        "province confirmed_date",
        ("A", 1),
        ("A", 1),
        ("A", 8),
        ("A", "?"),
        (None, 3),
    ]
    zero_case_days = [("A", day(day_number), 0, 2, 2 / 7) for day_number in range(2, 8)]
    expected = [("A", day(1), 2, 2, 2 / 7), *zero_case_days, ("A", day(8), 1, 3, 1 / 7)]
    assert_rows(run(cases.epidemic_curve, patient_info=reports), expected)


def test_exposure_window_covers_previous_one_to_fourteen_days(run):
    readings = [
        ("A", 1, 99),
        ("A", 2, 1),
        ("A", 15, 4),
        ("A", 15, 4),
        ("A", 16, 99),
        ("A", 9, "?"),
    ]
    result = run(
        cases.case_weather_exposure,
        patient_info=[
            "patient_id province confirmed_date",
            ("p", "A", 16),
            ("q", None, 16),
        ],
        weather=[
            "province weather_date avg_temp",
            *readings,
            (None, 9, 5),
            ("a", 9, 5),
        ],
    )
    assert_rows(result, [("p", "A", day(16), 3, 3.0), ("q", None, day(16), 0, None)])


def test_duration_stats_include_zero_days_and_use_lower_median(run):
    reports = [
        "confirmed_date released_date",
        *[(5, end) for end in (4, 5, 6, 10, 15, None)],
    ]
    result = run(cases.case_duration_stats, patient_info=reports)
    assert_rows(result, [(None, "to_release", 4, 4.0, 1, 10)])


def test_outcome_curve_handles_undated_release_open_case_and_duplicate_report(run):
    reports = [
        "patient_id age confirmed_date released_date deceased_date outcome reported_at",
        ("again", "20s", 1, None, None, "isolated", 1),
        ("again", "20s", 1, 3, None, "released", 2),
        ("undated", "20s", 1, "?", None, "released", 1),
        ("tie", "20s", 1, 5, 5, "released", 1),
        ("open", "20s", 1, None, None, "isolated", 1),
        ("ends later", "20s", 7, None, 11, "deceased", 1),
        ("too late", "20s", 11, None, None, "isolated", 1),
    ]
    # The dated release has weight 2 out of five cases. Of the two at risk on day 4, one dies.
    assert_rows(
        run(cases.case_outcome_curve, day(10), patient_info=reports).drop("age"),
        [
            (0, 4, 0, 0, 0.0, 0.0, 1),
            (2, 4, 1, 0, 0.4, 0.0, 1),
            (3, 3, 0, 0, 0.4, 0.0, 1),
            (4, 2, 0, 1, 0.4, 0.3, 1),
            (9, 1, 0, 0, 0.4, 0.3, 1),
        ],
    )


def test_reporting_delays_count_calendar_days(run):
    reports = [
        "province confirmed_date reported_at",
        ("A", 1, 1.99),
        ("A", 1, 2),
        ("A", 2, 3.5),
    ]
    result = run(
        cases.reporting_delays, patient_info=[*reports, ("A", None, 1), (None, 1, 1)]
    )
    assert_rows(result, [("A", 0, 1, 1 / 3), ("A", 1, 2, 1.0)])


def test_positive_lag_means_cases_follow_searches(run):
    result = run(
        studies.lagged_search_case_corr,
        search_trend=[
            "province search_date coronavirus",
            ("A", 1, 1),
            ("A", 2, 0),
            ("A", 2, 4),
        ],
        patient_info=["province confirmed_date", ("A", 15), ("A", 16), ("A", 16)],
    )
    assert_rows(result, [("A", 13, 1, None), ("A", 14, 2, 1.0)])


def test_weekly_changes_compare_days_exactly_a_week_apart(run):
    cases_by_day = {1: 1, 2: 3, 8: 2, 9: 2, 17: 5}
    result = run(
        studies.weekly_change_corr,
        patient_info=["province confirmed_date"]
        + [
            ("A", day_number)
            for day_number, n in cases_by_day.items()
            for _ in range(n)
        ],
        search_trend=["province search_date coronavirus"]
        + [("A", 1, 0), ("A", 2, 5), ("A", 8, 1), ("A", 9, 9), ("A", 17, 3)],
        weather=["province weather_date avg_temp", ("A", 1, 4), ("A", 8, 6)],
    )
    expected = [("cases", "searches", 2, -1.0), ("cases", "temperature", 1, None)]
    assert_rows(
        result.drop("province"), [*expected, ("searches", "temperature", 1, None)]
    )


def test_cases_join_weather_on_normalised_province(run):
    result = run(
        studies.respelled_area_month_corr,
        patient_info=["province confirmed_date", ("A", 1), ("a ", 31), ("A", 32)],
        weather=["province weather_date avg_temp", ("A", 31, 5), (" A", 32, 9)],
    )
    assert_rows(result, [(2, -1.0)])


def test_spike_episodes_end_on_low_or_missing_day_and_report_first_peak(run):
    volumes = [(1, 1), (2, 3), (3, 3), (3, 0), (4, 0.99), (5, 2), (7, 2)]
    trend = ["province city search_date flu", *[("A", "a", *row) for row in volumes]]
    assert_rows(
        run(searches.search_spike_episodes, search_trend=trend).drop(
            "province", "city"
        ),
        [
            ("flu", day(1), day(3), 3, 3.0, day(2)),
            ("flu", day(5), day(5), 1, 2.0, day(5)),
            ("flu", day(7), day(7), 1, 2.0, day(7)),
        ],
    )


def test_reporting_gaps_are_bounded_by_valid_readings(run):
    readings = [
        (1, "?"),
        (2, 0),
        (3, 0),
        (4, "?"),
        (5, 0),
        (5, None),
        (9, 0),
        (12, None),
    ]
    weather = ["station weather_date avg_temp", *[("w", *row) for row in readings]]
    expected = [("w", day(4), day(4), 1), ("w", day(6), day(8), 3)]
    assert_rows(run(weather_reporting_gaps, weather=weather), expected)


def test_join_loss_audit_reports_first_matching_reason(run):
    status_by_key = {
        (None, None): "no_province",
        ("B", None): "no_date",
        ("B", 1): "unknown_province",
        ("C", 1): "no_reading",
        ("A", 2): "no_temperature",
        ("A", 1): "joined",
    }
    readings = [
        ("A", 1, 0),
        ("A", 1, None),
        ("A", 2, "?"),
        ("C", None, 0),
        (None, None, 0),
    ]
    result = run(
        audits.join_loss_audit,
        patient_info=["province confirmed_date", *status_by_key, *status_by_key],
        weather=["province weather_date avg_temp", *readings],
    )
    assert_rows(
        result,
        [(province, status, 2) for (province, _), status in status_by_key.items()],
    )


def test_grain_audit_distinguishes_duplicates_from_conflicts_by_raw_text(run):
    readings = [
        "station weather_date avg_temp reported_at",
        *[("copies", "2020-3-1", "5", 1), ("copies", 1, "5", 2), ("copies", 1, "5", 2)],
        *[("spelling", 1, "5", 1), ("spelling", 1, "5.0", 1)],
        *[
            ("null", 1, "", 1),
            ("null", 1, None, 1),
            ("single", 1, "5", 1),
            ("no key", "?", "5", 1),
        ],
    ]
    result = run(audits.grain_audit, weather=readings).where("n_rows > 0")
    assert_rows(result, [("weather", 9, 1, 4, 3, 2, 3)])


def test_column_profile_and_cast_loss_audit_break_ties_by_code_point(run):
    values = ["n/a", "n/a", "N/A", "N/A", None, None, None, "", "  ", "\t", " 1e2"]
    readings = ["avg_temp", *zip(values), ("\U0001d4b3" * 5,)]
    profile, cast_losses = (
        run(audit, weather=readings).where("column_name = 'avg_temp'").first()[2:]
        for audit in (audits.column_profile, audits.cast_loss_audit)
    )
    assert profile == (12, 3, 2, 7, 5, "N/A", 2)
    assert cast_losses == ("double", 3, 1, 8, "N/A")


def test_canonical_spelling_is_most_frequent_then_smallest(run):
    result = run(
        audits.province_spelling_map,
        patient_info=["province", *zip(["süd", "SÜD ", "Sud", "b", " ", None])],
        weather=["province", *zip(["süd", "B"])],
    )
    expected = [("süd", "süd", 2), ("SÜD ", "süd", 1), ("Sud", "Sud", 1)]
    assert_rows(result, [*expected, ("b", "B", 1), ("B", "B", 1)])


INFECTIONS = [
    "patient_id infected_by confirmed_date province",
    *[("a", None, 31, "A"), ("a", "a", 40, "later")],
    *[("b", "a", 36, "B"), ("b", "c", 36, "B")],
    *[("c", "a", 30, "B"), ("d", "b", 36, "B"), ("e", "unknown", 1, "A")],
]


def test_offspring_distribution_attributes_patient_to_smallest_infector_id(run):
    result = run(transmission.offspring_distribution, patient_info=INFECTIONS)
    assert_rows(result, [(0, 3), (1, 1), (2, 1)])


def test_serial_intervals_use_first_confirmation_of_infector(run):
    result = run(transmission.serial_intervals, patient_info=INFECTIONS)
    assert_rows(
        result, [("2020-03", 2, 1, 2.0, math.sqrt(18)), ("2020-04", 1, 0, 0.0, None)]
    )


def test_transmission_flows_originate_in_province_of_infector(run):
    result = run(transmission.transmission_flows, patient_info=INFECTIONS)
    assert_rows(result, [("A", "B", 2, day(30)), ("B", "B", 1, day(36))])


def test_distinctive_words_exclude_words_in_every_book(run):
    lines = [
        "book_id line_no line_text",
        (1, 1, "the the the z z y x"),
        (2, 1, "the w"),
    ]
    result = run(books.distinctive_words_per_book, 2, book_lines=lines)
    expected = [
        (1, "z", math.log(4), 1),
        (1, "x", math.log(2), 2),
        (2, "w", math.log(2), 1),
    ]
    assert_rows(result.select("book_id", "word", "score", "place"), expected)


def test_collocations_span_lines_but_not_books(run, at_any_size):
    lines = [
        (1, 1, "red fox the red"),
        (1, 2, " "),
        (1, 9, "fox the red"),
        (2, 1, "fox red fox"),
    ]
    result = run(
        books.word_collocations,
        book_lines=["book_id line_no line_text", *lines],
        stopwords=["word", ("the",)],
    )
    assert_rows(result, [("red", "fox", 3, 2, math.log2(3 * 8 / (3 * 3)))])


def uploads(*rows):
    """Build upload rows from ``(file_id, line_no, uploaded_at, patient_id, province)`` tuples."""
    lines = [
        (*metadata, f"{patient_id},,,{province},,,,,,,,")
        for *metadata, patient_id, province in rows
    ]
    return ["file_id line_no uploaded_at line_text", *lines]


def test_patient_upsert_tie_breaking(run):
    result = run(
        patients.patient_upsert,
        patient_info=[
            "patient_id sex province reported_at",
            *[("rows", None, "Z", 5), ("rows", "f", "A", 5), ("rows", "f", "B", 5)],
            *[("tie", "m", "Z", 5), ("older", "m", "A", 6)],
        ],
        patient_uploads=uploads(
            *[(1, 2, 5, "tie", ""), (1, 3, 5, "older", "Z"), (1, 9, 5, "new", "Z")],
            *[(2, 1, 5, "header", "Z"), (2, 2, 5, "new", "Y"), (2, 3, 5, "new", "A")],
        ),
    )
    expected = [("rows", "B", "kept"), ("tie", None, "updated"), ("older", "A", "kept")]
    assert_rows(
        result["patient_id", "province", "action"],
        [*expected, ("new", "A", "inserted")],
    )


def test_backdated_upload_splits_validity_period(spark, run, tmp_path):
    reports = [
        "patient_id province reported_at",
        ("p", "A", 1),
        ("p", "A", 5),
        ("p", "Z", 7),
    ]
    result = run(
        patients.patient_history,
        f"{tmp_path}/history",
        patient_info=reports,
        patient_uploads=uploads((1, 2, 3, "p", ""), (2, 2, 7, "p", "A")),
    )
    assert_rows(
        result.select("version_no", "province", "valid_from", "valid_to"),
        [
            (1, "A", march_datetime(1), march_datetime(3)),
            (2, None, march_datetime(3), march_datetime(5)),
            (3, "A", march_datetime(5), None),
        ],
    )
    history = patients.PatientHistory(spark, f"{tmp_path}/history")
    assert_rows(history.read(as_of=march_datetime(3)).select("version_no"), [(2,)])


def test_validity_periods_span_range_partitions_of_one_key(spark, as_if_large):
    states = [1] * 70 + [None] * 3 + [2, 1] * 20 + [1] * 90 + [3]
    df = create_df(
        spark, "k int, t int, s int", [(0, *version) for version in enumerate(states)]
    )
    starts = [0, 70, *range(73, 113), 203]
    periods = enumerate(zip(starts, [*starts[1:], None], strict=True), start=1)
    expected = [
        (0, version_no, states[start], start, end)
        for version_no, (start, end) in periods
    ]
    assert_rows(build_state_history(df, "k", "t", ["s"]), expected)


def test_skewed_key_is_split_across_partitions(spark, as_if_large, monkeypatch):
    states = [1] * 70 + [None] * 3 + [2, 1] * 20 + [1] * 90 + [3]
    versions = [(0, *version) for version in enumerate(states)] + [(1, 0, 5), (1, 1, 6)]
    df = create_df(spark, "k int, t int, s int", versions)
    expected = build_state_history(df, "k", "t", ["s"]).collect()
    monkeypatch.setattr("fevertrace.operators.reshape.ROWS_PER_SHARD", 50)
    history_df = build_state_history(df, "k", "t", ["s"])
    assert_rows(history_df, expected)
    assert (
        history_df.where("k = 0").selectExpr("spark_partition_id()").distinct().count()
        > 1
    )


def test_active_case_census_excludes_end_date(run):
    reports = [
        "patient_id province confirmed_date released_date deceased_date outcome reported_at",
        *[("ends", "B", 1, None, None, None, 1), ("ends", "A", 1, 0, 3, "isolated", 2)],
        *[
            ("untimed", "A", 2, 1, None, "released", 1),
            ("same day", "A", 2, 2, None, None, 1),
        ],
        ("open", "B", 4, None, None, "isolated", 1),
    ]
    expected = [
        ("A", day(1), 1, 0),
        ("A", day(2), 1, 1),
        ("A", day(3), 0, 1),
        ("A", day(4), 0, 1),
    ]
    result = run(surveillance.active_case_census, patient_info=reports)
    assert_rows(result, [*expected, ("B", day(4), 1, 0)])


def test_infection_pressure_uses_serial_intervals_up_to_last_confirmation(run):
    reports = [
        "patient_id infected_by confirmed_date province",
        *[
            ("a", None, 7, "A"),
            ("b", "a", 8, "A"),
            ("c", "a", 16, "A"),
            ("d", "a", 7, "B"),
        ],
    ]
    # Half of the serial intervals are 1 day and half are 9. Dates after March 16 are excluded.
    assert_rows(
        run(surveillance.reproduction_number, patient_info=reports),
        [
            ("A", day(2), 2, 0.5, 4.0),
            ("A", day(9), 0, 0.5, 0.0),
            ("A", day(16), 1, 0.5, 2.0),
            ("B", day(2), 1, 0.5, 2.0),
        ],
    )


def test_surge_requires_weekly_cases_to_more_than_double(run):
    scores = [(2, 0.5), (3, 1), (10, 1), (16, 0), (17, 2), (17, 0), (18, 9)]
    result = run(
        surveillance.search_warning_backtest,
        patient_info=[
            "province confirmed_date",
            ("A", 10),
            ("A", 17),
            ("A", 17),
            (None, 24),
        ],
        search_trend=[
            "province search_date flu",
            ("B", 3, 9),
            *[("A", *row) for row in scores],
        ],
    )
    # Only March 3 is a surge. It scores above two other days, equal to one and below one.
    other_terms = [
        (term, 0, 0, 0, 0, None) for term in ("cold", "pneumonia", "coronavirus")
    ]
    assert_rows(result, [("flu", 5, 1, 3, 1, 2.5 / 4), *other_terms])


def test_last_days_of_2019_are_excluded_from_baseline_and_outbreak(run):
    volumes = {
        "2018-01-07": 1,
        "2018-12-31": 3,
        "2019-12-31": 99,
        "2020-01-01": 6,
        "2020-01-06": 5,
    }
    trend = [
        "province city search_date flu",
        *[("A", "a", *row) for row in volumes.items()],
    ]
    assert_rows(
        run(surveillance.excess_searches, search_trend=trend).drop(
            "province", "city", "term"
        ),
        [
            (date(2019, 12, 30), 6.0, 2, 2.0, math.sqrt(8)),
            (date(2020, 1, 6), 5.0, 0, None, None),
        ],
    )


def test_weekly_growth_requires_cases_in_previous_week(run):
    result = run(
        surveillance.weekly_bulletin,
        patient_info=[
            "province confirmed_date released_date",
            ("A", 8, 23),
            *[("A", 9, None)] * 2,
        ],
        weather=[
            "province weather_date avg_temp",
            ("A", 2, 1),
            ("A", 8, 2),
            ("A", 16, 9),
        ],
    )
    assert_rows(
        result.drop("province", "n_deceased", "mean_search"),
        [
            (day(2), 1, 0, None, 1.5),
            (day(9), 2, 0, 2.0, None),
            (day(23), 0, 1, None, None),
        ],
    )

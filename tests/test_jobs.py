"""Tests for batch job output files, failure recovery and reruns.

All patients, readings and upload lines are synthetic.
"""

import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fevertrace.jobs import corpus, exports, patients, readings, reports
from fevertrace.jobs.exports_sql import FORMAT_ROUND_TRIP
from fevertrace.jobs.patients_sql import PATIENT_HISTORY, PATIENT_UPSERT
from fevertrace.jobs.reports_sql import OUTBREAK_STUDY_REPORT
from fevertrace.plans import ratings, searches_sql
from fevertrace.plans.shared_sql import SEARCHES_CTE
from fevertrace.sources.tables import PATIENTS, UPLOADS, WEATHER
from tests.support import (
    assert_matches_sql,
    assert_approx_quantile,
    assert_rows,
    create_df,
    fetch_sql_rows,
    write_tables,
)


def create_weather_df(spark, *rows):
    """Build raw readings from (station, province, date, temperature, July arrival day) tuples."""
    full_rows = [
        (*reading, "-5", "30", "0", datetime(2020, 7, day)) for *reading, day in rows
    ]
    return create_df(spark, WEATHER.schema, full_rows)


def test_append_entries_unions_by_name_without_deduplicating(spark):
    existing_df = create_df(spark, "id bigint, name string", [(1, "Ann")])
    appended_df = ratings.append_entries(existing_df, [("Bo", 1)], ["name", "id"])
    assert_rows(appended_df, [("stored", 1, "Ann"), ("literal", 1, "Bo")])


@pytest.mark.parametrize(
    "export", [exports.format_round_trip, exports.typed_patient_export]
)
def test_exports_do_not_overwrite(spark, folders, tmp_path, export):
    exported_df = export(spark, folders["awkward"], f"{tmp_path}/out")
    rows = exported_df.collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(spark, folders["empty"], f"{tmp_path}/out")
    assert_rows(exported_df, rows)


@pytest.mark.parametrize("single_file", [True, False])
def test_format_round_trip_with_single_or_multiple_csv_files(
    spark, folders, tmp_path, single_file
):
    repartitioned_df = PATIENTS.raw(spark, folders["awkward"]).repartition(4)
    repartitioned_df.write.parquet(PATIENTS.path(str(tmp_path)))
    actual_df = exports.format_round_trip(
        spark, str(tmp_path), f"{tmp_path}/out", single_file
    )
    assert_matches_sql(actual_df, FORMAT_ROUND_TRIP, folders["awkward"])
    n_csv, n_parquet = (
        len(list(tmp_path.glob(f"out/{fmt}/part-*"))) for fmt in ("csv", "parquet")
    )
    assert n_csv == (1 if single_file else n_parquet)


def test_word_frequency_part_files_are_globally_sorted_by_rank(
    spark, folders, tmp_path, as_if_large
):
    n_words = corpus.word_frequency_table(
        spark, folders["sample"], f"{tmp_path}/out"
    ).count()
    files = sorted(tmp_path.glob("out/part-*"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, n_words + 1))


def test_search_report_combines_correlations_quantiles_and_gap_stats(spark, data_dir):
    expected_sql = f"""
        SELECT period, 'corr' AS measure, col_a || ':' || col_b AS subject, r AS result
        FROM (FROM ({searches_sql.PERIOD_CORR})
              UNION ALL SELECT 'all', * FROM ({searches_sql.PAIRWISE_CORR}))
        UNION ALL
        SELECT 'post', unnest(['n_greater', 'max_gap', 'mean_reverse_gap']), 'gap',
               unnest([n_sum_greater, max_sum_minus_focus, mean_focus_minus_sum])
        FROM ({searches_sql.SERIES_GAP_STATS})"""
    report_df = reports.search_trend_report(spark, data_dir)
    is_quantile = report_df.measure.isin("p25", "p50", "p90")
    assert_matches_sql(
        report_df.where(~is_quantile).drop("estimate"), expected_sql, data_dir
    )

    volumes = fetch_sql_rows(
        data_dir, f"WITH {SEARCHES_CTE} SELECT search_date, searches FROM searches"
    )
    quantiles = report_df.where(is_quantile).collect()
    assert len(quantiles) == 24
    for period, measure, term, result, estimate in quantiles:
        period_volumes = [
            row[term]
            for day, row in volumes
            if day and (day.year < 2020) == (period == "pre")
        ]
        values = [value for value in period_volumes if value is not None]
        assert result is None
        assert_approx_quantile(estimate, values, int(measure[1:]) / 100, 0.01)


def test_rerun_of_failed_study_writes_only_missing_outputs(
    spark, folders, tmp_path, monkeypatch
):
    data_dir = folders["awkward"]
    csv_dir = f"{tmp_path}/csv"
    output_dir = f"{tmp_path}/out"
    exports.export_csv(spark, data_dir, csv_dir)

    def fail_during_write(spark, _):
        return spark.range(8).where("id < 7 OR raise_error('executor lost') IS NULL")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setitem(reports.STUDY_OUTPUTS, "cohort_cooccurrence", fail_during_write)
        reports.run_outbreak_study(spark, csv_dir, output_dir)
    assert not (tmp_path / "out/cohort_cooccurrence").exists()
    committed_files = set(tmp_path.glob("out/[a-z]*/**/part-*"))

    correlations_df = reports.run_outbreak_study(spark, csv_dir, output_dir)
    assert_matches_sql(correlations_df, OUTBREAK_STUDY_REPORT, data_dir)
    changed_files = set(tmp_path.glob("out/[a-z]*/**/part-*")) ^ committed_files
    assert {file.parent.name for file in changed_files} == {"cohort_cooccurrence"}
    for name, analysis in reports.STUDY_OUTPUTS.items():
        assert_rows(
            spark.read.parquet(f"{output_dir}/{name}"),
            analysis(spark, data_dir).collect(),
        )


def test_study_outputs_share_source_scans(
    spark, folders, tmp_path, stored_plans, monkeypatch
):
    # Run sequentially because plan capture is not thread-safe.
    monkeypatch.setattr(
        reports, "run_together", lambda _, func, items: list(map(func, items))
    )
    exports.export_csv(spark, folders["awkward"], f"{tmp_path}/csv")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        reports.run_outbreak_study(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan_counts = Counter(re.findall(r"/sources/(\w+)\.parquet", "".join(stored_plans)))
    # The correlation plan has two identical search_trend scans, but Spark executes only one.
    assert scan_counts == {"patient_info": 2, "weather": 2, "search_trend": 5}


@pytest.mark.parametrize("n_copies", [0, 2])
def test_study_outputs_match_standalone_analyses_on_edge_cases(
    spark, tmp_path, n_copies
):
    cases = [("North", "2020-3-4"), ("North", " 2020-03-04"), ("north", "2020-03-04")]
    cases += [("North", "2020-03-05"), ("North", "2020-04-01"), ("", "2020-04-01")]
    cases += [("Undated", None), ("Unreadable", "soon"), ("North", "0001-1-1")]
    weather = [("North", "2020-03-04", value) for value in ("1", "1", "2", "n/a", None)]
    weather += [
        ("North", "2020-3-5", "9"),
        (None, "2020-03-05", "-3"),
        ("North", None, "99"),
    ]
    weather += [
        ("North", "2020-04-01", None),
        ("", "2020-04-01", "7"),
        ("West", "9999-12-31", ""),
    ]
    searches = [
        ("2020-03-04", "1", "2", "0", None),
        ("2020-3-4", "1.0", "2", "0", "n/a"),
    ]
    searches += [
        ("2020-03-04", "1e0", "2", "0", ""),
        ("2020-03-04", "0", "5", "5", "0.5"),
    ]
    searches += [
        ("2020-03-05", None, "0", "3", "4"),
        ("2020-04-01", "0", "0", "0", "0.1"),
    ]
    searches += [(None, "3", "3", "3", "3"), ("2018-01-01", "0", "0", "0", "0")]
    arrival_time = datetime(2020, 7, 1)
    tables = {
        "patient_info": [
            ("p", None, None, province, *[None] * 4, day, *[None] * 3, arrival_time)
            for province, day in cases
        ],
        "weather": [
            ("w", *reading, None, None, None, arrival_time) for reading in weather
        ],
        "search_trend": [(day, "North", None, *volumes) for day, *volumes in searches],
    }
    data_dir = write_tables(
        tmp_path, **{name: rows * n_copies for name, rows in tables.items()}
    )
    exports.export_csv(spark, data_dir, f"{tmp_path}/csv")
    reports.run_outbreak_study(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    for name, analysis in reports.STUDY_OUTPUTS.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert_rows(output_df, analysis(spark, data_dir).collect())


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = ["a,header", 'p1,,,North,,"bar, ""Zu""",,,2020-3-4,,,', "", "p2;cut short"]
    uploads = [
        (7, line_no, datetime(2020, 7, 1), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    patients.ingest_uploads(
        create_df(spark, UPLOADS.schema, uploads), f"{tmp_path}/out"
    )
    cases_df = spark.read.parquet(f"{tmp_path}/out/cases")
    expected = [(2, None, 'bar, "Zu"', date(2020, 3, 4))]
    assert_rows(
        cases_df.select("line_no", "sex", "infection_case", "confirmed_date"), expected
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), [(7, 4, "p2;cut short")]
    )


def test_registry_upsert_is_idempotent(spark, folders, tmp_path, at_any_size):
    data_dir = folders["awkward"]
    merged_df = patients.patient_upsert(spark, data_dir, str(tmp_path))
    assert_matches_sql(merged_df, PATIENT_UPSERT, data_dir)
    registry = patients.PatientRegistry(spark, str(tmp_path))
    rows_before = registry.read().collect()
    registry.merge_uploads(UPLOADS.raw(spark, data_dir))
    assert_rows(registry.read(), rows_before)
    assert spark.read.parquet(str(tmp_path)).count() == len(rows_before)


def test_registry_upsert_uses_one_shuffle_per_step(
    spark, folders, tmp_path, stored_plans, at_any_size
):
    patients.patient_upsert(spark, folders["awkward"], str(tmp_path))
    assert [len(re.findall(r"\bExchange\b", plan)) for plan in stored_plans] == [
        1,
        1,
        1,
    ]


def test_registry_handles_skewed_duplicate_and_missing_ids(
    spark, tmp_path, monkeypatch, at_any_size
):
    monkeypatch.setattr(patients, "REGISTER_SHARD_ROWS", 4)
    versions = [("busy", "AB"[day % 2], day // 2) for day in range(2, 30)] * 2
    versions += [(None, "A", 1)] * 9 + [("", None, 3), ("", "", 3), ("calm", "A", 9)]
    versions += [(f"p{i}", "A", 5) for i in range(40)]
    patient_rows = [
        (patient_id, None, None, province, *[None] * 8, datetime(2020, 7, day))
        for patient_id, province, day in versions
    ]
    updates = [
        ("busy", 2),
        ("calm", 9),
        ("new", 1),
        ("new", 1),
        ("", 20),
        ("p1", 4),
        ("p2", 6),
    ]
    upload_rows = [
        (file_id, 2, datetime(2020, 7, day), f"{patient_id},,,C{file_id},,,,,,,,")
        for file_id, (patient_id, day) in enumerate(updates)
    ]
    data_dir = write_tables(
        tmp_path / "in", patient_info=patient_rows, patient_uploads=upload_rows
    )
    original_setting = spark.conf.get(patients.OPEN_FILES_SETTING)
    assert_matches_sql(
        patients.patient_upsert(spark, data_dir), PATIENT_UPSERT, data_dir
    )
    assert spark.conf.get(patients.OPEN_FILES_SETTING) == original_setting


@pytest.mark.parametrize("kind", [patients.PatientRegistry, patients.PatientHistory])
def test_single_line_upload_rewrites_one_bucket(spark, folders, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.load_reports(PATIENTS.raw(spark, folders["awkward"]))
    files_before = set(tmp_path.glob("**/part-*"))
    upload = (1, 2, datetime(2020, 9, 1), "p0,,,Elsewhere,,,,,,,,")
    table.merge_uploads(create_df(spark, UPLOADS.schema, [upload]))
    changed_files = files_before ^ set(tmp_path.glob("**/part-*"))
    assert (
        len({file.parent.name for file in changed_files}) == 1 < len(files_before) / 10
    )
    assert table.read().where("province = 'Elsewhere'").count() == 1


def test_history_merge_is_idempotent(spark, folders, tmp_path, as_if_large):
    data_dir = folders["awkward"]
    patients.patient_history(spark, data_dir, str(tmp_path))
    history = patients.PatientHistory(spark, str(tmp_path))
    history.merge_uploads(UPLOADS.raw(spark, data_dir))
    assert_matches_sql(history.read(), PATIENT_HISTORY, data_dir)


def test_history_uses_one_shuffle_per_table(spark, folders, tmp_path, stored_plans):
    patients.patient_history(spark, folders["awkward"], str(tmp_path))
    assert [plan.count("Exchange") for plan in stored_plans] == [1, 1, 0, 1, 1]
    files = list(tmp_path.glob("*/bucket=*/part-*"))
    assert len(files) == len({file.parent for file in files})


def test_history_handles_patients_exceeding_shard_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fevertrace.operators.reshape.ROWS_PER_SHARD", 10)
    versions = [("busy", "AAB"[day % 3], day) for day in range(1, 30, 2)] * 2
    versions += [("calm", "A", 1), ("calm", "A", 9)]
    patient_rows = [
        (patient_id, None, None, province, *[None] * 8, datetime(2020, 7, day))
        for patient_id, province, day in versions
    ]
    upload_rows = [
        (day, 2, datetime(2020, 7, day), f"{patient_id},,,C,,,,,,,,")
        for patient_id, day in [("busy", 2), ("busy", 7), ("calm", 4)]
    ]
    data_dir = write_tables(
        tmp_path / "in", patient_info=patient_rows, patient_uploads=upload_rows
    )
    assert_matches_sql(
        patients.patient_history(spark, data_dir), PATIENT_HISTORY, data_dir
    )


def test_weather_reload_overwrites_previous_load(spark, tmp_path):
    table = readings.ValidatedWeather(spark, str(tmp_path))
    valid_row = ("w", "North", "2020-3-4", " 30 ", 1)
    out_of_range_row = ("w", "North", "2020-3-5", "3.1e1", 1)
    table.load(
        create_weather_df(
            spark, valid_row, out_of_range_row, ("w", "North", "2020-04-01", "9", 1)
        )
    )
    table.load(create_weather_df(spark, valid_row, out_of_range_row))
    published_df, quarantine_df = map(
        spark.read.parquet, (table.published.path, table.quarantine.path)
    )
    assert [folder.name for folder in tmp_path.glob("published/[a-z]*")] == [
        "year_month=2020-03"
    ]
    assert_rows(
        published_df.select("weather_date", "max_temp"), [(date(2020, 3, 4), 30.0)]
    )
    assert {file.split("/")[-2] for file in published_df.inputFiles()} == {
        "year_month=2020-03"
    }
    assert_rows(quarantine_df.select("avg_temp", "status"), [("3.1e1", "out_of_range")])


def test_incremental_batch_modifies_only_affected_month_partitions(spark, tmp_path):
    table = readings.MonthlyTemperatures(spark, str(tmp_path))
    table.apply(
        create_weather_df(
            spark, *[("w", "North", f"2020-{n}-1", "1", 5) for n in range(1, 6)]
        )
    )
    corrections_df = create_weather_df(
        spark,
        ("w", "North", "2020-02-01", "8", 6),
        ("w", "North", "2020-03-01", "n/a", 6),
        ("w", "South", "2020-04-01", "1", 6),
        ("w", "North", "2020-05-01", "99", 4),
        ("w", "North", "2020-05-02", "3", 4),
    )
    expected = [("North", "2020-01", 1, 1.0), ("North", "2020-02", 1, 8.0)]
    expected += [("South", "2020-04", 1, 1.0), ("North", "2020-05", 2, 2.0)]
    january_files = set(tmp_path.glob("*/year_month=2020-01/part-*"))
    for _ in range(2):
        table.apply(corrections_df)
        means_df = table.means.read()
        assert_rows(means_df, expected)
        assert_rows(
            spark.read.parquet(table.means.path).select(means_df.columns), expected
        )
    assert set(tmp_path.glob("*/year_month=2020-01/part-*")) == january_files != set()

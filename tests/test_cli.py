"""Tests for the command-line interface. All file contents are synthetic."""

import pytest

from fevertrace import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_analysis_descriptions(run):
    assert "key_overlap: The number of provinces" in run("list")


def test_list_omits_shared_tables_from_settings(run):
    assert "daily_mean_corr: Whether" in run("list")


def test_run_writes_result_to_output_path(spark, run, folders, tmp_path):
    assert "search_trend" in run(
        "run", "row_count", folders["empty"], "--output", tmp_path / "out"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_settings_are_cast_to_type_of_default(run, folders):
    output = run("run", "filter_by_date", folders["awkward"], "cutoff=2019-03-09")
    assert output.count("|Early") == 2


@pytest.mark.parametrize(
    ("name", "setting"),
    [
        ("first_words", "depth=3"),
        ("first_words", "k=many"),
        ("format_round_trip", "single_file="),
    ],
)
def test_rejects_invalid_settings(run, folders, name, setting):
    with pytest.raises(SystemExit):
        run("run", name, folders["awkward"], setting)


def test_top_words_ranks_words_in_text_files(run, tmp_path):
    (tmp_path / "book.txt").write_text("ka zu ka\nka zu bé\n", encoding="utf-8")
    (tmp_path / "stop.txt").write_text("ka\n")
    output = run(
        "top-words", tmp_path / "book.txt", "--stop-list", tmp_path / "stop.txt"
    )
    assert output.replace(" ", "").splitlines()[3:5] == ["|zu|2|1|", "|bé|1|2|"]


@pytest.mark.parametrize("flags", [[], ["--no-line-breaks"]])
def test_search_report_reads_csv_input(run, tmp_path, flags):
    (tmp_path / "search_trend").mkdir()
    (tmp_path / "search_trend/export.csv").write_text(
        "search_date,cold,flu,pneumonia,coronavirus\n2020-01-01,1,2,3,4\n2020-01-02,2,4,1,9\n"
    )
    output = run("search-report", tmp_path, tmp_path / "out", *flags).replace(" ", "")
    assert "|post|max_gap|gap|2.0|NULL|" in output


def test_run_reads_csv_with_column_mapping(run, tmp_path):
    (tmp_path / "cases.txt").write_text("date,region\n2020-3-4,North\n")
    source = ["--csv", f"patient_info={tmp_path}/cases.txt"]
    mapping = [
        "--column=patient_info.confirmed_date=date",
        "--column=patient_info.province=region",
    ]
    assert "|North   |2020-03-04" in run(
        "run", "epidemic_curve", tmp_path, *source, *mapping
    )
    with pytest.raises(SystemExit):
        run("run", "epidemic_curve", tmp_path, "--column", "patient_info.date=date")

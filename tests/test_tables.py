"""Test that analyses agree across raw, typed and CSV tables and report missing columns."""

import re

import pytest

from fevertrace.jobs import reports
from fevertrace.plans import cases, searches, studies, transmission
from fevertrace.sources import folders as shared
from fevertrace.sources.files import write_csv
from fevertrace.sources.tables import SEARCHES, STUDY_TABLES, Source
from fevertrace.streaming import backfills
from tests.support import assert_matches_sql, get_physical_plan, sql_beside


@pytest.fixture(scope="module")
def forms(spark, folders, tmp_path_factory):
    """Write the edge-case tables as typed Parquet, CSV, and CSV with renamed, reordered columns."""
    root = tmp_path_factory.mktemp("forms")
    renamed_sources = {}
    reports.typed_store_bulletin(spark, folders["awkward"], f"{root}/store")
    for table in STUDY_TABLES:
        raw_df = table.raw(spark, folders["awkward"])
        write_csv(raw_df, f"{root}/csv/{table.name}.csv")
        column_map = {table.dated_by: "date", "province": "admin. region"}
        renamed_sources[table.name] = Source(
            f"{root}/theirs/{table.name}", "csv", column_map
        )
        write_csv(
            raw_df.select(raw_df.columns[::-1]).withColumnsRenamed(column_map),
            renamed_sources[table.name].path,
        )
    return {
        "typed": f"{root}/store/tables",
        "csv": f"{root}/csv",
        "renamed": renamed_sources,
    }


@pytest.mark.parametrize("form", ["typed", "csv", "renamed"])
@pytest.mark.parametrize(
    "analysis",
    [cases.epidemic_curve, studies.area_month_corr, backfills.stream_daily_case_counts],
)
def test_results_are_independent_of_storage_format(
    spark, folders, forms, form, analysis
):
    assert_matches_sql(
        analysis(spark, forms[form]), sql_beside(analysis), folders["awkward"]
    )


@pytest.mark.parametrize("name", reports.BULLETIN_OUTPUTS)
def test_typed_store_outputs_match_raw_table_results(spark, folders, forms, name):
    output_df = spark.read.parquet(forms["typed"].removesuffix("tables") + name)
    assert_matches_sql(
        output_df, sql_beside(reports.BULLETIN_OUTPUTS[name]), folders["awkward"]
    )


def test_typed_table_skips_parsing_and_pushes_down_filters(spark, forms):
    plan = get_physical_plan(searches.series_gap_stats(spark, forms["typed"]))
    assert "RLIKE" not in plan
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(search_date,2020-01-01\)", plan
    )


def test_missing_column_or_source_raises_only_when_required(
    spark, folders, forms, tmp_path
):
    renamed_df = SEARCHES.raw(spark, folders["awkward"]).withColumnRenamed(
        "search_date", "date"
    )
    renamed_df.write.parquet(SEARCHES.path(str(tmp_path)))
    assert searches.pairwise_corr(spark, str(tmp_path)).count() == 6
    with pytest.raises(ValueError, match="no column 'search_date'"):
        searches.series_gap_stats(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no source .* weather"):
        studies.search_weather_corr(
            spark, {SEARCHES.name: forms["renamed"][SEARCHES.name]}
        )


def test_outbreak_clusters_cleans_up_intermediate_files(spark, folders):
    scratch_dir = shared.get_shared_folder(spark)
    before = set(shared.list_folder(spark, scratch_dir))
    result_files = transmission.outbreak_clusters(
        spark, folders["awkward"]
    ).inputFiles()
    new_folders = set(shared.list_folder(spark, scratch_dir)) - before
    assert new_folders == {path.split("/")[-2] for path in result_files}

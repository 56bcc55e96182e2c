"""End-to-end report jobs that read CSV or raw tables and write Parquet.

Pass ``line_breaks=False`` if there are no multiline values, so large files can be split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit

from fevertrace.functions.generators import explode_records
from fevertrace.jobs.exports import export_csv
from fevertrace.jobs.steps import run_together, write_if_absent
from fevertrace.operators.comparison import summarise_gap
from fevertrace.operators.correlation import pairwise_correlations
from fevertrace.operators.reshape import union_by_name, union_with_labels
from fevertrace.plans import audits, cases, cohorts, searches, studies, surveillance
from fevertrace.plans.definitions import FOCUS_TERM, OTHER_TERMS, in_outbreak
from fevertrace.sources.files import read_csv, store_parquet, write_csv
from fevertrace.sources.folders import new_temp_path, scratch_folder
from fevertrace.sources.tables import (
    PATIENTS,
    SEARCHES,
    STUDY_TABLES,
    TERMS,
    WEATHER,
    DataLocation,
    Source,
    Table,
)

# Maps report measure names to statistics of the gap between the focus term and the other terms.
GAP_MEASURES = {
    "n_greater": "n_sum_greater",
    "max_gap": "max_sum_minus_focus",
    "mean_reverse_gap": "mean_focus_minus_sum",
}


def run_search_report(
    spark: SparkSession, input_dir: str, output_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Write and return one table of search term correlations, quantiles and gap statistics.

    Exact values are in the ``result`` column and approximate quantiles are in ``estimate``.
    """
    raw_df = read_csv(spark, f"{input_dir}/{SEARCHES.name}", line_breaks=line_breaks)
    typed_df = SEARCHES.parse(raw_df, "search_date", *TERMS)
    with scratch_folder(spark, "search-report") as temp_dir:
        # Four analyses read the volumes, so materialise them to parse the CSV only once.
        volumes_df = store_parquet(typed_df, f"{temp_dir}/volumes")
        return store_parquet(_build_search_report(volumes_df), output_dir)


def _build_search_report(volumes_df: DataFrame) -> DataFrame:
    overall_df = pairwise_correlations(volumes_df, TERMS).withColumn(
        "period", lit("all")
    )
    correlations_df = union_by_name(
        [overall_df, searches.correlations_by_period(volumes_df)]
    ).select(
        "period",
        lit("corr").alias("measure"),
        concat_ws(":", "col_a", "col_b").alias("subject"),
        col("r").alias("result"),
    )
    quantiles_df = searches.quantiles_by_period(volumes_df).select(
        "period",
        format_string("p%.0f", col("prob") * 100).alias("measure"),
        col("column_name").alias("subject"),
        col("quantile").alias("estimate"),
    )
    gap_df = summarise_gap(
        volumes_df.where(in_outbreak("search_date")), OTHER_TERMS, FOCUS_TERM
    ).select(
        lit("post").alias("period"),
        lit("gap").alias("subject"),
        explode_records(
            {"measure": measure, "result": col(statistic).cast("double")}
            for measure, statistic in GAP_MEASURES.items()
        ),
    )
    return union_by_name([correlations_df, quantiles_df, gap_df])


def study_correlations(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    tallies: studies.SourceAggregates | None = None,
) -> DataFrame:
    """Return the pairwise correlations of searches, cases and temperature, one row per ``study``."""
    results = {
        "search_temperature": studies.daily_mean_corr(spark, data_dir, tallies=tallies),
        "search_cases": studies.daily_count_corr(spark, data_dir, tallies=tallies),
        "cases_temperature": studies.area_month_corr(spark, data_dir, tallies=tallies),
    }
    return union_with_labels(results, "study")


STUDY_OUTPUTS = {
    "key_overlap": audits.key_overlap,
    "key_difference": audits.key_difference,
    "null_audit": audits.null_audit,
    "date_coverage": audits.date_coverage,
    "cohort_set_counts": cohorts.cohort_set_counts,
    "cohort_date_ranges": cohorts.cohort_date_ranges,
    "cohort_cooccurrence": cohorts.cohort_cooccurrence,
    "correlations": study_correlations,
}
# Columns required by the study outputs. All other source columns are pruned on load.
STUDY_COLUMNS = {
    PATIENTS.name: ["province", "confirmed_date"],
    WEATHER.name: ["province", "weather_date", "avg_temp"],
    SEARCHES.name: SEARCHES.exported,
}


def run_outbreak_study(
    spark: SparkSession, input_dir: str, output_dir: str, line_breaks: bool = True
) -> DataFrame:
    """Write the audits, cohort tables and correlations to subfolders, and return the correlations.

    Each CSV source is converted to Parquet once, then pre-aggregated once for reuse across outputs.
    Sources and results are written atomically, so rerunning after a failure writes only what is
    missing.
    """
    loaded_dir = f"{output_dir}/sources"

    def read_source(table: Table) -> DataFrame:
        raw_df = read_csv(spark, f"{input_dir}/{table.name}", line_breaks=line_breaks)
        return raw_df.select(STUDY_COLUMNS[table.name])

    def load_table(table: Table) -> None:
        write_if_absent(spark, table.path(loaded_dir), lambda: read_source(table))

    def write_output(name: str) -> None:
        path = f"{output_dir}/{name}"
        write_if_absent(
            spark,
            path,
            lambda: _build_study_output(spark, name, loaded_dir, tallies, members),
        )

    run_together(spark, load_table, STUDY_TABLES)
    tallies, members = _preaggregate_sources(spark, loaded_dir)
    run_together(spark, write_output, STUDY_OUTPUTS)
    return spark.read.parquet(f"{output_dir}/correlations")


def _preaggregate_sources(
    spark: SparkSession, loaded_dir: str
) -> tuple[studies.SourceAggregates, DataFrame]:
    """Materialise and return the case and reading aggregates, and the searches in any cohort."""
    members = cohorts.filter_to_cohorts(SEARCHES.stored(spark, loaded_dir))
    reduced_dfs = studies.aggregate_sources(spark, loaded_dir)._asdict() | {
        "cohort_members": members
    }
    stored_dfs = {}

    def materialise_table(name: str) -> None:
        path = f"{loaded_dir}/reduced/{name}"
        write_if_absent(spark, path, lambda: reduced_dfs[name])
        stored_dfs[name] = spark.read.schema(reduced_dfs[name].schema).parquet(path)

    run_together(spark, materialise_table, reduced_dfs)
    return (
        studies.SourceAggregates(stored_dfs["cases"], stored_dfs["readings"]),
        stored_dfs["cohort_members"],
    )


@dataclass(frozen=True, kw_only=True)
class _PreaggregatedSource(Source):
    """A source backed by pre-aggregated or filtered rows, for analyses that need only those."""

    rows: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows


def _build_study_output(
    spark: SparkSession,
    name: str,
    loaded_dir: str,
    tallies: studies.SourceAggregates,
    members: DataFrame,
) -> DataFrame:
    """Build the named study output from the smallest tables that contain the data it needs."""
    analysis = STUDY_OUTPUTS[name]
    aggregated_tables = (PATIENTS, WEATHER)
    match name:
        case "key_overlap" | "key_difference":
            overrides = zip(aggregated_tables, tallies.monthly(), strict=True)
        case "date_coverage":
            overrides = [
                (table, df.withColumnRenamed(studies.DATE_COLUMN, table.dated_by))
                for table, df in zip(aggregated_tables, tallies, strict=True)
            ]
        case "cohort_set_counts" | "cohort_date_ranges" | "cohort_cooccurrence":
            overrides = [(SEARCHES, members)]
        case "correlations":
            return analysis(spark, loaded_dir, tallies=tallies)
        case _:
            return analysis(spark, loaded_dir)
    sources = {table.name: table.source(spark, loaded_dir) for table in STUDY_TABLES}
    sources |= {
        table.name: _PreaggregatedSource(table.path(loaded_dir), rows=df)
        for table, df in overrides
    }
    return analysis(spark, sources)


def search_trend_report(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Export the search table to CSV and run the search report on the export."""
    with scratch_folder(spark, "search-csv") as csv_dir:
        export_csv(spark, data_dir, csv_dir, [SEARCHES])
        return run_search_report(spark, csv_dir, new_temp_path(spark, "search-report"))


def outbreak_study_report(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Export the three study tables to CSV and run the outbreak study on the export."""
    with scratch_folder(spark, "study-csv") as csv_dir:
        export_csv(spark, data_dir, csv_dir)
        return run_outbreak_study(
            spark, csv_dir, new_temp_path(spark, "outbreak-study")
        )


def mapped_csv_study(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Run ``search_weather_corr`` on CSV files with columns renamed to ``date`` and ``region``.

    Demonstrates how to run any analysis on external files by passing a ``Source`` for each table.
    """
    with scratch_folder(spark, "renamed-csv") as csv_dir:
        sources = {}

        def export_table(table: Table) -> None:
            column_mapping = {table.dated_by: "date", "province": "region"}
            sources[table.name] = Source(
                f"{csv_dir}/{table.name}", "csv", column_mapping
            )
            renamed_df = table.raw(spark, data_dir, *table.exported).withColumnsRenamed(
                column_mapping
            )
            write_csv(renamed_df, sources[table.name].path)

        run_together(spark, export_table, [SEARCHES, WEATHER])
        correlations_df = studies.search_weather_corr(spark, sources)
        return store_parquet(correlations_df, new_temp_path(spark, "search-weather"))


BULLETIN_OUTPUTS = {
    "epidemic_curve": cases.epidemic_curve,
    "area_month_corr": studies.area_month_corr,
    "period_corr": searches.period_corr,
    "bulletin": surveillance.weekly_bulletin,
}


def typed_store_bulletin(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Store the three sources as typed tables, write the standard outputs, and return the bulletin.

    Later analyses can use the ``tables`` subfolder as their data directory, which avoids parsing
    and enables data skipping on date filters. Rerunning after a failure writes what is missing.
    """
    base_dir = output_dir or new_temp_path(spark, "typed-store")
    tables_dir = f"{base_dir}/tables"

    def load_table(table: Table) -> None:
        typed_df = table.typed(spark, data_dir)
        write_if_absent(
            spark,
            table.path(tables_dir),
            lambda: typed_df.sortWithinPartitions(table.dated_by),
        )

    def write_output(name: str) -> None:
        write_if_absent(
            spark,
            f"{base_dir}/{name}",
            lambda: BULLETIN_OUTPUTS[name](spark, tables_dir),
        )

    run_together(spark, load_table, STUDY_TABLES)
    run_together(spark, write_output, BULLETIN_OUTPUTS)
    return spark.read.parquet(f"{base_dir}/bulletin")

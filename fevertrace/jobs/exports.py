"""Jobs that export the study tables to CSV and Parquet.

Each job reads its output back, so the result reflects what a downstream consumer sees. If
``output_dir`` is omitted, files are written to a new directory under ``spark.checkpoint.dir``.
A job fails if its output already exists.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if

from fevertrace.functions.parsing import blank_to_null
from fevertrace.jobs.steps import run_together
from fevertrace.operators.profiling import describe_columns
from fevertrace.operators.reshape import union_with_labels
from fevertrace.plans.audits import run_audit_per_table
from fevertrace.plans.studies import daily_panel
from fevertrace.plans.totals import cases_per_day
from fevertrace.sources.files import (
    read_csv,
    read_csv_sections,
    store_parquet,
    write_csv,
    write_single_csv,
)
from fevertrace.sources.folders import new_temp_path
from fevertrace.sources.tables import (
    PATIENTS,
    SEARCHES,
    STUDY_TABLES,
    WEATHER,
    DataLocation,
    Table,
)


def export_csv(
    spark: SparkSession,
    data_dir: DataLocation,
    output_dir: str,
    tables: Iterable[Table] = STUDY_TABLES,
) -> None:
    """Write each table as CSV to ``output_dir/<name>``, omitting its arrival timestamp."""

    def export_table(table: Table) -> None:
        write_csv(
            table.raw(spark, data_dir, *table.exported), f"{output_dir}/{table.name}"
        )

    run_together(spark, export_table, tables)


def table_profile(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Return the schema and row count of each study table when loaded from CSV."""
    path = output_dir or new_temp_path(spark, "study-csv")
    export_csv(spark, data_dir, path)
    return run_audit_per_table(
        lambda table: describe_columns(read_csv(spark, f"{path}/{table.name}"))
    )


def search_csv_export(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export the raw search table to CSV. All values are read back unchanged, as strings."""
    path = output_dir or new_temp_path(spark, "search-csv")
    export_csv(spark, data_dir, path, [SEARCHES])
    return read_csv(spark, f"{path}/{SEARCHES.name}")


def typed_patient_csv_export(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export the case reports to CSV with normalised dates.

    CSV is untyped, so the dates are read back as ISO strings.
    """
    path = output_dir or new_temp_path(spark, "patient-csv")
    write_csv(PATIENTS.typed(spark, data_dir, *PATIENTS.exported), path)
    return read_csv(spark, path)


def daily_cases_csv_export(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export national daily case counts to a single CSV file.

    There is only one row per day, so the file stays small.
    """
    path = output_dir or new_temp_path(spark, "daily-cases-csv")
    counts = cases_per_day(spark, data_dir)
    write_single_csv(counts, path)
    return read_csv(spark, path, counts.schema.toDDL())


def typed_patient_export(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export the case reports to Parquet with typed dates, so downstream jobs can skip parsing."""
    path = output_dir or new_temp_path(spark, "typed-patients")
    return store_parquet(PATIENTS.typed(spark, data_dir), path)


def typed_weather_export(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export the weather readings to Parquet with typed date and numeric columns."""
    path = output_dir or new_temp_path(spark, "typed-weather")
    return store_parquet(WEATHER.typed(spark, data_dir), path)


def province_day_panel(
    spark: SparkSession, data_dir: DataLocation, output_dir: str | None = None
) -> DataFrame:
    """Export cases, temperature and searches per province and day as one Parquet table."""
    path = output_dir or new_temp_path(spark, "province-day-panel")
    return store_parquet(daily_panel(spark, data_dir), path)


def format_round_trip(
    spark: SparkSession,
    data_dir: DataLocation,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Compare the case reports' types and non-null counts after CSV and Parquet round trips.

    By default the CSV is a single file, for use in spreadsheets. Pass ``single_file=False`` if the
    table is too large for one writer and the output is not on a mounted file system.
    """
    path = output_dir or new_temp_path(spark, "patient-formats")
    raw_df = PATIENTS.raw(spark, data_dir)
    cleaned_df = raw_df.select(
        *[blank_to_null(col(name)).alias(name) for name in PATIENTS.exported]
    )
    typed_df = PATIENTS.parse(cleaned_df)
    observation = Observation()
    observed_df = typed_df.observe(
        observation, _count_multiline_rows(typed_df).alias("n_line_breaks")
    )
    parquet_df = store_parquet(observed_df, f"{path}/parquet")
    write = write_single_csv if single_file else write_csv
    sections = write(parquet_df, f"{path}/csv")
    has_line_breaks = observation.get["n_line_breaks"] > 0
    if sections and has_line_breaks:
        csv_df = read_csv_sections(spark, f"{path}/csv", sections)
    else:
        csv_df = read_csv(spark, f"{path}/csv", line_breaks=has_line_breaks)
    profiles = {
        "csv": describe_columns(csv_df, count_values=True),
        "parquet": describe_columns(parquet_df, count_values=True),
    }
    return union_with_labels(profiles, "file_format").drop("column_no")


def _count_multiline_rows(df: DataFrame) -> Column:
    """Count rows with a multiline value. If there are none, the CSV is splittable at any line."""
    text = concat_ws(
        "", *[name for name, data_type in df.dtypes if data_type == "string"]
    )
    return count_if(text.contains("\n") | text.contains("\r"))

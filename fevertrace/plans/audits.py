"""Data quality checks for the three study tables, to run before any analysis."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from fevertrace.functions.generators import explode_records
from fevertrace.functions.parsing import is_blank
from fevertrace.functions.text import spelling_key
from fevertrace.operators import keys, profiling
from fevertrace.operators.cohorts import label_rows_by_condition
from fevertrace.operators.ranking import top_k
from fevertrace.operators.reshape import union_by_name, union_with_labels
from fevertrace.sources.folders import materialise
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    SEARCHES,
    STUDY_TABLES,
    WEATHER,
    DataLocation,
    Table,
    parse_columns,
)


def run_audit_per_table(
    audit: Callable[[Table], DataFrame], tables: Iterable[Table] = STUDY_TABLES
) -> DataFrame:
    """Run an audit on each table and union the results, labelled by ``table_name``."""
    return union_with_labels(
        {table.name: audit(table) for table in tables}, "table_name"
    )


def row_count(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the rows in each source, including duplicate and incomplete rows."""
    n_rows = F.count("*").alias("n_rows")
    return run_audit_per_table(
        lambda table: table.source(spark, data_dir).read(spark).agg(n_rows)
    )


def null_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the rows each source would lose by dropping those with a null raw date."""
    return run_audit_per_table(
        lambda table: profiling.count_missing(
            table.stored(spark, data_dir, table.dated_by), table.dated_by
        )
    )


def date_coverage(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the first and last date of each source, to check how their date ranges overlap."""

    def get_coverage(table: Table) -> DataFrame:
        return profiling.get_date_range(
            table.typed(spark, data_dir, table.dated_by), table.dated_by
        )

    return run_audit_per_table(get_coverage)


def global_mean(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the count, sum and mean of each weather and search measure, skipping non-numeric values."""

    def compute_totals(table: Table) -> DataFrame:
        return profiling.compute_column_totals(
            table.typed(spark, data_dir, *table.numbers), table.numbers
        )

    return run_audit_per_table(compute_totals, [WEATHER, SEARCHES])


def column_profile(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Profile each raw text column: null, blank and distinct counts, maximum length and mode."""
    return run_audit_per_table(
        lambda table: profiling.profile_text(table.raw(spark, data_dir), table.exported)
    )


def cast_loss_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the dates and numbers silently cast to null, with the most common invalid value."""

    def count_cast_failures(table: Table) -> DataFrame:
        return profiling.count_parse_failures(
            table.raw(spark, data_dir), table.dates, table.numbers
        )

    return run_audit_per_table(count_cast_failures)


def grain_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Check whether each source has one row per natural key, and whether duplicates conflict.

    Date columns in the key are compared as parsed dates, and all other columns as raw text. The
    arrival timestamp is ignored.
    """

    def check_table_grain(table: Table) -> DataFrame:
        key_date_cols = [name for name in table.natural_key if name in table.dates]
        raw_df = table.raw(spark, data_dir).select(*table.exported)
        return keys.check_grain(
            parse_columns(raw_df, key_date_cols, "date"), table.natural_key
        )

    return run_audit_per_table(check_table_grain)


def key_overlap(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """The number of provinces in the patient table, in the weather table and in both."""
    cases_df, weather_df = (
        table.raw(spark, data_dir, "province") for table in (PATIENTS, WEATHER)
    )
    return keys.count_shared_keys(cases_df, weather_df, "province")


def key_difference(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the provinces that appear only in the patient table or only in the weather table."""
    cases_df, weather_df = (
        table.raw(spark, data_dir, "province") for table in (PATIENTS, WEATHER)
    )
    return keys.find_unmatched_keys(
        cases_df, weather_df, "province", (PATIENTS.name, WEATHER.name)
    )


def province_spelling_map(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Map each province spelling to its most frequent equivalent, to standardise join keys."""
    provinces_df = union_by_name(
        table.raw(spark, data_dir, "province") for table in STUDY_TABLES
    )
    spellings_df = materialise(
        provinces_df.where(~is_blank(col("province")))
        .groupBy("province")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("meaning", spelling_key("province"))
    )
    most_frequent_df = top_k(
        spellings_df, [desc("n_rows"), "province"], 1, by=["meaning"]
    )
    canonical_df = most_frequent_df.select(
        "meaning", col("province").alias("standard_province")
    )
    return spellings_df.join(canonical_df, "meaning").select(
        "province", "standard_province", "n_rows"
    )


def patient_date_order_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return one row for each inconsistent pair of dates in a case report."""
    cases_df = PATIENTS.typed(
        spark, data_dir, "patient_id", ARRIVAL_TIME_COLUMN, *PATIENTS.dates
    )
    onset, confirmed, released, deceased = map(col, PATIENTS.dates)
    checks = {
        "onset_after_confirmed": (onset > confirmed, onset, confirmed),
        "released_before_confirmed": (released < confirmed, released, confirmed),
        "deceased_before_confirmed": (deceased < confirmed, deceased, confirmed),
        "released_and_deceased": (
            released.isNotNull() & deceased.isNotNull(),
            released,
            deceased,
        ),
    }
    labelled_conditions = [
        (
            condition,
            {"problem": name, "days_apart": F.abs(datediff(left_date, right_date))},
        )
        for name, (condition, left_date, right_date) in checks.items()
    ]
    return label_rows_by_condition(cases_df, labelled_conditions).select(
        "patient_id", ARRIVAL_TIME_COLUMN, "problem", "days_apart"
    )


def join_loss_audit(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count, per province, the cases a join to daily temperature would keep or drop, by reason.

    The join itself is never run: both tables are counted per province and day in one aggregation.
    """
    cases_df = PATIENTS.typed(spark, data_dir, "province", "confirmed_date").toDF(
        "province", "day"
    )
    weather_df = WEATHER.typed(spark, data_dir, "province", "weather_date", "avg_temp")
    readings_df = weather_df.withColumnRenamed("weather_date", "day").withColumn(
        "reading", lit(True)
    )
    daily_counts_df = (
        union_by_name([cases_df, readings_df])
        .groupBy("province", "day")
        .agg(
            count_if(isnull("reading")).alias("n_cases"),
            F.count("reading").alias("n_readings"),
            F.count("avg_temp").alias("n_temperatures"),
        )
    )

    def count_cases_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_cases")))

    has_province = isnotnull("province")
    has_join_keys = has_province & isnotnull("day")
    has_reading = col("n_readings") > 0
    has_temperature = col("n_temperatures") > 0
    has_weather = bool_or(has_reading)
    outcome_counts = {
        "no_province": count_cases_where(~has_province),
        "no_date": count_cases_where(has_province & ~has_join_keys),
        "unknown_province": when(~has_weather, count_cases_where(has_join_keys)),
        "no_reading": when(
            has_weather, count_cases_where(has_join_keys & ~has_reading)
        ),
        "no_temperature": count_cases_where(
            has_join_keys & has_reading & ~has_temperature
        ),
        "joined": count_cases_where(has_join_keys & has_temperature),
    }
    outcome_records = explode_records(
        {"fate": outcome, "n_cases": count} for outcome, count in outcome_counts.items()
    )
    return (
        daily_counts_df.groupBy("province")
        .agg(outcome_records)
        .where(col("n_cases") > 0)
    )

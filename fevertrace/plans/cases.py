"""Epidemiological analyses of the case reports. Duplicate reports are counted unless stated otherwise."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from fevertrace.functions.dates import year_month
from fevertrace.functions.generators import explode_records
from fevertrace.functions.moments import weighted_mean
from fevertrace.models.logistic import fit_logistic
from fevertrace.models.survival import cumulative_incidence
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.panels import count_per_key
from fevertrace.operators.quantiles import quantile_from_cumulative_counts
from fevertrace.operators.ranking import get_max_row_per_key
from fevertrace.operators.sampling import sample_per_group
from fevertrace.operators.series import compute_daily_counts, add_prior_mean
from fevertrace.operators.sketches import approx_distinct_rollup
from fevertrace.plans.definitions import CLOSED_OUTCOMES, case_end_date
from fevertrace.sources.folders import materialise
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    WEATHER,
    DataLocation,
)

AGE_BANDS = [f"{age}s" for age in range(0, 101, 10)]
# Start and end date columns for each stage of a case.
STAGES = {
    "to_confirmation": ("symptom_onset_date", "confirmed_date"),
    "to_release": ("confirmed_date", "released_date"),
    "to_death": ("confirmed_date", "deceased_date"),
}


def epidemic_curve(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return gap-filled daily case counts per province, with a running total and 7-day moving average."""
    cases_df = PATIENTS.typed(spark, data_dir, "province", "confirmed_date")
    return compute_daily_counts(
        cases_df, ["province"], "confirmed_date", mean_days=7
    ).withColumnsRenamed(
        {"n": "n_cases", "running_total": "total_cases", "moving_mean": "mean_7d"}
    )


def case_weather_exposure(
    spark: SparkSession, data_dir: DataLocation, n_days: int = 14
) -> DataFrame:
    """Enrich each report with its province's mean temperature over the ``n_days`` before confirmation."""
    cases_df = PATIENTS.typed(
        spark, data_dir, "patient_id", "province", "confirmed_date"
    )
    weather_df = WEATHER.typed(spark, data_dir, "province", "weather_date", "avg_temp")
    readings_df = weather_df.withColumnRenamed("weather_date", "confirmed_date")
    exposure_df = add_prior_mean(
        cases_df, readings_df, "avg_temp", ["province"], "confirmed_date", n_days
    )
    return exposure_df.withColumnRenamed("prior_mean", "mean_temp")


def case_duration_stats(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Summarise the days to confirmation, release and death per province, with an exact median.

    Negative durations are recording errors and are excluded.
    """
    cases_df = PATIENTS.typed(spark, data_dir, "province", *PATIENTS.dates)
    durations = explode_records(
        {"stage": stage, "days": datediff(end, start)}
        for stage, (start, end) in STAGES.items()
    )
    days, n = col("days"), col("n")
    histogram_df = (
        cases_df.select("province", durations)
        .where(days >= 0)
        .groupBy("province", "stage", "days")
        .agg(count("*").alias("n"))
    )
    # The date range bounds the number of distinct durations, so each window partition stays small.
    stage_window = Window.partitionBy("province", "stage")
    cumulative_df = histogram_df.withColumns(
        {
            "n_through": F.sum(n).over(stage_window.orderBy(days)),
            "n_group": F.sum(n).over(stage_window),
        }
    )
    return cumulative_df.groupBy("province", "stage").agg(
        F.sum(n).alias("n"),
        weighted_mean(days, n).alias("mean_days"),
        quantile_from_cumulative_counts(
            days, col("n_through"), col("n_group"), 0.5
        ).alias("median_days"),
        F.max(days).alias("max_days"),
    )


def approx_distinct_patients(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate distinct patient counts per province and month, per province, and overall.

    A null ``year_month`` or ``province`` marks a rollup total. The typical error is below 1%.
    """
    cases_df = PATIENTS.typed(
        spark, data_dir, "patient_id", "province", "confirmed_date"
    )
    monthly_df = cases_df.withColumn("year_month", trunc("confirmed_date", "month"))
    return (
        approx_distinct_rollup(monthly_df, "patient_id", ["province", "year_month"])
        .withColumn("year_month", year_month(col("year_month")))
        .withColumnRenamed("n_distinct", "n_patients")
    )


def province_case_sample(
    spark: SparkSession, data_dir: DataLocation, size: int = 20
) -> DataFrame:
    """Return a reproducible random sample of each province's reports, for manual spot checks."""
    columns = ["province", "patient_id", "confirmed_date", ARRIVAL_TIME_COLUMN]
    cases_df = PATIENTS.raw(spark, data_dir, *columns)
    return sample_per_group(cases_df, ["province"], size).withColumnRenamed(
        "n_group", "n_province"
    )


def fatality_risk_model(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate fatality risk by logistic regression on closed cases with a valid age band and sex."""
    closed_cases_df = PATIENTS.raw(spark, data_dir, "age", "sex", "outcome").where(
        col("outcome").isin("released", "deceased")
        & col("sex").isin("female", "male")
        & col("age").isin(AGE_BANDS)
    )
    counts_df = materialise(
        closed_cases_df.groupBy("age", "sex").agg(
            count("*").alias("n_cases"),
            count_if(col("outcome") == "deceased").alias("n_deceased"),
        )
    )
    decade = array_position(lit(AGE_BANDS), col("age")) - 1
    is_male = (col("sex") == "male").cast("int")
    return counts_df.withColumn(
        "risk", fit_logistic(counts_df, [decade, is_male], "n_cases", "n_deceased")
    )


def case_outcome_curve(
    spark: SparkSession, data_dir: DataLocation, as_of: date = date(2020, 6, 30)
) -> DataFrame:
    """Compute the cumulative incidence of release and death by age and days since confirmation.

    Reports are deduplicated to the latest per patient. Using only closed cases would underestimate
    durations, so cases still open on ``as_of`` are right-censored at that date. The earlier of
    release and death is the outcome, with ties resolved as death. End dates before confirmation
    are treated as missing.

    ``n_untimed`` counts the patients in each age band with a closed ``outcome`` but no valid end
    date. They are excluded from the daily counts. The shares account for them by upweighting the
    dated cases with the same age and outcome, assuming the same distribution of durations.
    """
    columns = ["patient_id", "age", *PATIENTS.dates[1:], "outcome", ARRIVAL_TIME_COLUMN]
    reports_df = drop_incomplete_rows(
        PATIENTS.typed(spark, data_dir, *columns), "patient_id", "confirmed_date"
    )
    end_date, outcome = col("end"), col("outcome")
    resolved_outcome = (
        when(col("deceased_date") == end_date, "deceased")
        .when(end_date.isNotNull(), "released")
        .when(outcome.isin(*CLOSED_OUTCOMES), outcome)
    )
    versions_df = reports_df.withColumn("end", case_end_date()).withColumn(
        "ending", resolved_outcome
    )
    order_cols = [ARRIVAL_TIME_COLUMN, "confirmed_date", "end", "ending", "age"]
    follow_up_days = datediff(least(end_date, lit(as_of)), "confirmed_date")
    is_untimed = end_date.isNull() & isnotnull("ending")
    counts_df = (
        get_max_row_per_key(versions_df, ["patient_id"], order_cols)
        .where(col("age").isin(AGE_BANDS) & (col("confirmed_date") <= as_of))
        .groupBy(
            "age",
            "ending",
            when(is_untimed, 0).otherwise(follow_up_days).alias("n_days"),
            when(end_date <= as_of, col("ending")).alias("seen_ending"),
        )
        .agg(count_if(~is_untimed).alias("n"), count_if(is_untimed).alias("n_untimed"))
    )
    outcome_window = Window.partitionBy("age", "ending")
    untimed_ratio = try_divide(
        F.sum("n_untimed").over(outcome_window), F.sum("n").over(outcome_window)
    )
    weighted_df = counts_df.withColumns(
        {
            "weight": col("n") * (1 + zeroifnull(untimed_ratio)),
            "n_untimed": F.sum("n_untimed").over(Window.partitionBy("age")),
        }
    )
    curves_df = cumulative_incidence(
        weighted_df, "n_days", "seen_ending", CLOSED_OUTCOMES, ["age", "n_untimed"]
    )
    return curves_df.select(*curves_df.drop("n_untimed").columns, "n_untimed")


def reporting_delays(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the cumulative distribution of days from confirmation to report arrival, per province.

    This shows how many recent days of an epidemic curve are undercounted due to late-arriving reports.
    """
    cases_df = PATIENTS.typed(
        spark, data_dir, "province", "confirmed_date", ARRIVAL_TIME_COLUMN
    )
    delay_days = datediff(col(ARRIVAL_TIME_COLUMN).cast("date"), "confirmed_date")
    counts_df = count_per_key(
        cases_df.withColumn("n_days", delay_days), ["province", "n_days"], "n_reports"
    )
    province_window = Window.partitionBy("province")
    report_sum = F.sum("n_reports")
    cumulative_share = report_sum.over(
        province_window.orderBy("n_days")
    ) / report_sum.over(province_window)
    return counts_df.withColumn("share_arrived", cumulative_share)

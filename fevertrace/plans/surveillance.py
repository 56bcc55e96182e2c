"""Outbreak surveillance metrics: active caseload, growth and search-based early warnings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    extract,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    stddev_samp,
    try_divide,
    unix_date,
    weekday,
    weekofyear,
    when,
    zeroifnull,
)

from fevertrace.functions.dates import DAYS_PER_WEEK, week_start
from fevertrace.functions.generators import explode_records
from fevertrace.functions.moments import mean, varies
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.panels import count_per_key
from fevertrace.operators.ranking import get_max_row_per_key, add_running_totals
from fevertrace.operators.reshape import union_by_name, fill_missing_groups
from fevertrace.operators.series import fill_missing_dates
from fevertrace.plans.definitions import (
    CLOSED_OUTCOMES,
    FOCUS_TERM,
    HIGH_VOLUME_THRESHOLD,
    OUTBREAK_START,
    LOCATION_COLUMNS,
    case_end_date,
    in_outbreak,
)
from fevertrace.sources.folders import materialise, materialise_with_metrics
from fevertrace.sources.tables import (
    ARRIVAL_TIME_COLUMN,
    PATIENTS,
    SEARCHES,
    TERMS,
    WEATHER,
    DataLocation,
)

REQUIRED_CASE_COLUMNS = ("patient_id", "province", "confirmed_date")
EVENT_DATE_COLUMNS = {
    f"n_{event}": f"{event}_date" for event in ("confirmed", *CLOSED_OUTCOMES)
}


def _materialise_with_max_date(cases_df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialise ``cases_df`` and return it with its maximum ``confirmed_date``."""
    max_date_metric = zeroifnull(F.max(unix_date("confirmed_date"))).alias("last_day")
    materialised_df, metrics = materialise_with_metrics(cases_df, max_date_metric)
    return materialised_df, date_from_unix_date(lit(metrics.last_day))


def active_case_census(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count patients in isolation per province and day, measuring caseload rather than new cases.

    Reports are deduplicated to the latest per patient. A case is active from confirmation until the
    day before it ends. Closed cases without a valid end date are counted separately in
    ``n_untimed``. Each province's series spans its first case to the latest confirmation overall.
    """
    columns = [
        *REQUIRED_CASE_COLUMNS,
        "released_date",
        "deceased_date",
        "outcome",
        ARRIVAL_TIME_COLUMN,
    ]
    reports_df = drop_incomplete_rows(
        PATIENTS.typed(spark, data_dir, *columns), *REQUIRED_CASE_COLUMNS
    )
    order_columns = [
        ARRIVAL_TIME_COLUMN,
        "confirmed_date",
        "end",
        "province",
        "outcome",
    ]
    patients_df = get_max_row_per_key(
        reports_df.withColumn("end", case_end_date()), ["patient_id"], order_columns
    )
    is_closed_without_date = (
        col("outcome").isin(*CLOSED_OUTCOMES) & isnull("end")
    ).eqNullSafe(True)
    stays_df = patients_df.groupBy("province", "confirmed_date", "end").agg(
        count_if(~is_closed_without_date).alias("n_active"),
        count_if(is_closed_without_date).alias("n_untimed"),
    )
    stays_df, max_date = _materialise_with_max_date(stays_df)

    n_active = col("n_active")
    n_untimed = col("n_untimed")
    start_event = {
        "census_date": col("confirmed_date"),
        "n_active": n_active,
        "n_untimed": n_untimed,
    }
    end_event = {"census_date": col("end"), "n_active": -n_active, "n_untimed": 0}
    deltas_df = (
        stays_df.select("province", explode_records([start_event, end_event]))
        .where(col("census_date") <= max_date)
        .groupBy("province", "census_date")
        .agg(F.sum(n_active).alias("n_active"), F.sum(n_untimed).alias("n_untimed"))
    )
    cumulative_window = Window.partitionBy("province").orderBy("census_date")
    return fill_missing_dates(deltas_df, ["province"], "census_date", max_date).select(
        "province",
        "census_date",
        F.sum(n_active).over(cumulative_window).alias("n_active"),
        F.sum(n_untimed).over(cumulative_window).alias("n_untimed"),
    )


def reproduction_number(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate the reproduction number (secondary infections per case) per province and week.

    Reports are deduplicated to the latest per patient. The serial interval distribution is
    estimated from the days between the confirmations of linked patients. Convolving daily cases
    with it gives ``pressure``: the expected case count if each case infected exactly one other.
    """
    reports_df = PATIENTS.typed(
        spark, data_dir, *REQUIRED_CASE_COLUMNS, "infected_by", ARRIVAL_TIME_COLUMN
    )
    order_columns = [ARRIVAL_TIME_COLUMN, "confirmed_date", "province", "infected_by"]
    latest_df = get_max_row_per_key(
        drop_incomplete_rows(reports_df, *REQUIRED_CASE_COLUMNS),
        ["patient_id"],
        order_columns,
    )
    patients_df, max_date = _materialise_with_max_date(
        latest_df.drop(ARRIVAL_TIME_COLUMN)
    )

    infectors_df = patients_df.select("patient_id", "confirmed_date").toDF(
        "infected_by", "source_date"
    )
    linked_df = Lookup(infectors_df, ["infected_by"], is_stored=True).attach(
        drop_incomplete_rows(patients_df)
    )
    intervals_df = linked_df.select(
        datediff("confirmed_date", "source_date").alias("days")
    )
    # Safe to collect: the number of distinct intervals is bounded by the date range.
    interval_counts = dict(
        intervals_df.where("days > 0").groupBy("days").count().collect()
    ) or {1: 0}
    exploded_intervals = explode(
        map_from_arrays(lit([*interval_counts]), lit([*interval_counts.values()]))
    )

    daily_df = count_per_key(patients_df, ["province", "confirmed_date"], "n_cases")
    secondary_case_date = date_add("confirmed_date", "days")
    pressure_df = (
        daily_df.select("*", exploded_intervals.alias("days", "n_links"))
        .where(secondary_case_date <= max_date)
        .groupBy("province", week_start(secondary_case_date).alias("week_start"))
        .agg(F.sum(col("n_cases") * col("n_links").cast("double")).alias("weighted"))
    )
    week_start_col = week_start(col("confirmed_date")).alias("week_start")
    weekly_df = daily_df.groupBy("province", week_start_col).agg(
        F.sum("n_cases").alias("n_cases")
    )
    all_weeks_df = fill_missing_dates(weekly_df, ["province"], "week_start").where(
        weekday("week_start") == 0
    )
    n_cases = zeroifnull("n_cases")
    pressure = zeroifnull("weighted") / max(sum(interval_counts.values()), 1)
    return all_weeks_df.join(pressure_df, ["province", "week_start"], "left").select(
        "province",
        "week_start",
        n_cases.alias("n_cases"),
        pressure.alias("pressure"),
        try_divide(n_cases, pressure).alias("reproduction"),
    )


def search_warning_backtest(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Backtest each term's high search volumes as an early warning of case surges.

    A province-day is labelled a surge if the next week has over twice the cases of the week ending
    that day, and is scored by its maximum volume. ``auc`` is the probability that a surge day
    scores higher than a non-surge day.
    """
    reports_df = PATIENTS.typed(spark, data_dir, "province", "confirmed_date")
    case_counts_df = reports_df.groupBy(*reports_df.columns).agg(
        count("*").alias("n_cases")
    )
    cases_df, max_date = _materialise_with_max_date(case_counts_df)
    volumes_df = SEARCHES.typed(spark, data_dir, "province", "search_date", *TERMS)
    has_full_horizon = col("search_date") <= date_sub(max_date, DAYS_PER_WEEK)
    searches_df = volumes_df.where(in_outbreak("search_date") & has_full_horizon)
    epoch_day = unix_date(coalesce("confirmed_date", "search_date")).alias("day")
    daily_df = (
        union_by_name([drop_incomplete_rows(cases_df), searches_df])
        .groupBy("province", epoch_day)
        .agg(
            F.sum("n_cases").alias("n_cases"),
            *[F.max(term).alias(term) for term in TERMS],
        )
    )

    def sum_cases_between(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("province")
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )
        return zeroifnull(F.sum("n_cases").over(window))

    flags = {
        "is_surge": sum_cases_between(1, DAYS_PER_WEEK)
        > 2 * sum_cases_between(1 - DAYS_PER_WEEK, 0),
        "has_cases": sum_cases_between(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        > 0,
    }
    score_counts_df = materialise(
        daily_df.withColumns(flags)
        .where("has_cases")
        .select(
            "is_surge",
            explode_records({"term": term, "score": col(term)} for term in TERMS),
        )
        .where(isnotnull("score"))
        .groupBy("term", "score")
        .agg(
            count_if("is_surge").alias("surges"),
            count_if(~col("is_surge")).alias("calm"),
        )
    )
    metrics_df = _compute_warning_metrics(
        add_running_totals(score_counts_df, ["term", "score"], "calm")
    )
    count_columns = ["n_observations", "n_surges", "n_warnings", "n_hits"]
    return fill_missing_groups(metrics_df, ["term"], zip(TERMS)).fillna(
        0, count_columns
    )


def _compute_warning_metrics(score_counts_df: DataFrame) -> DataFrame:
    """Compute per-term metrics. ``before`` counts non-surge days of lower scores or prior terms."""
    positives = col("surges")
    negatives = col("calm")
    is_warning = col("score") >= HIGH_VOLUME_THRESHOLD
    positives_decimal = positives.cast("decimal(38, 0)")
    twice_u_statistic = F.sum(
        positives_decimal * (2 * col("before") + negatives)
    ) - 2 * F.min("before") * F.sum(positives_decimal)
    return score_counts_df.groupBy("term").agg(
        F.sum(positives + negatives).alias("n_observations"),
        F.sum(positives).alias("n_surges"),
        F.sum(when(is_warning, positives + negatives)).alias("n_warnings"),
        F.sum(when(is_warning, positives)).alias("n_hits"),
        try_divide(
            twice_u_statistic.cast("double"), 2.0 * F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
    )


def excess_searches(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compare each city's weekly outbreak searches with the same ISO week of earlier years.

    ``excess_z`` is the z-score against that baseline, which distinguishes the outbreak from normal
    winter seasonality. It is null unless the baseline volumes vary.
    """
    search_date = col("search_date")
    volumes_df = drop_incomplete_rows(
        SEARCHES.typed(spark, data_dir), *LOCATION_COLUMNS, "search_date"
    )
    is_baseline = extract(lit("YEAROFWEEK"), search_date) < OUTBREAK_START.year
    # Baseline years get a null week_start, so they aggregate into one group per week number.
    week_start_col = when(~is_baseline, week_start(search_date)).alias("week_start")
    term_stats = explode_records(
        {
            "term": term,
            "n": count(term),
            "observed": mean(col(term)),
            "spread": when(varies(col(term)), stddev_samp(term)),
        }
        for term in TERMS
    )
    weekly_df = (
        volumes_df.where(is_baseline | in_outbreak("search_date"))
        .groupBy(
            *LOCATION_COLUMNS, weekofyear(search_date).alias("week_no"), week_start_col
        )
        .agg(term_stats)
    )

    def get_baseline(column: str) -> Column:
        same_week_window = Window.partitionBy(*LOCATION_COLUMNS, "week_no", "term")
        return F.max(when(isnull("week_start"), col(column))).over(same_week_window)

    return weekly_df.select(
        *LOCATION_COLUMNS,
        "term",
        "week_start",
        "observed",
        zeroifnull(get_baseline("n")).alias("n_baseline"),
        get_baseline("observed").alias("expected"),
        try_divide(
            col("observed") - get_baseline("observed"), get_baseline("spread")
        ).alias("excess_z"),
    ).where(isnotnull("week_start") & isnotnull("observed"))


def weekly_bulletin(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Summarise case events, temperature and searches per province and outbreak week.

    Reports are not deduplicated, and each confirmation, release or death counts in the week of its
    own date. ``growth`` is the ratio of confirmations to those of the previous calendar week.
    Weeks with none of the three events are omitted.
    """
    cases_df = PATIENTS.typed(spark, data_dir, "province", *EVENT_DATE_COLUMNS.values())
    events = explode_records(
        {"event": name, "day": col(date_col)}
        for name, date_col in EVENT_DATE_COLUMNS.items()
    )
    measure_dfs = [
        table.typed(spark, data_dir, "province", table.dated_by, name).toDF(
            "province", "day", name
        )
        for table, name in [(WEATHER, "avg_temp"), (SEARCHES, FOCUS_TERM)]
    ]
    weekly_df = (
        union_by_name([cases_df.select("province", events), *measure_dfs])
        .where(isnotnull("province") & in_outbreak("day"))
        .groupBy("province", week_start(col("day")).alias("week_start"))
        .agg(
            *[
                count_if(col("event") == name).alias(name)
                for name in EVENT_DATE_COLUMNS
            ],
            mean(col("avg_temp")).alias("mean_temp"),
            mean(col(FOCUS_TERM)).alias("mean_search"),
        )
        .where(greatest(*EVENT_DATE_COLUMNS) > 0)
    )
    province_window = Window.partitionBy("province").orderBy(unix_date("week_start"))
    previous_week_confirmed = first("n_confirmed").over(
        province_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    growth = try_divide("n_confirmed", previous_week_confirmed).alias("growth")
    return weekly_df.select(
        "province",
        "week_start",
        *EVENT_DATE_COLUMNS,
        growth,
        "mean_temp",
        "mean_search",
    )

"""Daily time series: gaps and islands, running totals and moving averages.

Rows are aggregated to one per series and day before any window is applied, so each window
partition is bounded by the number of days, regardless of how many rows a series has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from fevertrace.functions.generators import explode_records
from fevertrace.operators.joins import Lookup
from fevertrace.operators.missing import drop_incomplete_rows
from fevertrace.operators.panels import count_per_key


def days_until_next_row(by: Sequence[str], date_col: str) -> Column:
    """Return the days until the next row, or null for the last. Expects one row per series and day."""
    return datediff(
        lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)), date_col
    )


def fill_missing_dates(
    daily_df: DataFrame,
    by: Sequence[str],
    date_col: str,
    through: date | Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each date missing from a series, up to its last date or ``through``.

    The added ``days_silent`` column is the number of days since the last observed row.
    """
    days_left = lit(None) if through is None else datediff(lit(through), date_col) + 1
    span = coalesce(days_until_next_row(by, date_col), greatest(days_left, lit(1)))
    day_offset = col("days_silent")
    measures = [name for name in daily_df.columns if name not in (*by, date_col)]
    return (
        daily_df.withColumn("_span", span)
        .withColumn("days_silent", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *by,
            date_add(date_col, day_offset).alias(date_col),
            *[when(day_offset == 0, col(name)).alias(name) for name in measures],
            day_offset,
        )
    )


def find_gaps(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Return each range of missing dates between two observed dates of a series."""
    observed_dates_df = drop_incomplete_rows(df.select(*by, date_col)).distinct()
    return (
        observed_dates_df.withColumn("n_days", days_until_next_row(by, date_col) - 1)
        .where(col("n_days") > 0)
        .select(
            *by,
            date_add(date_col, 1).alias("gap_start"),
            date_add(date_col, "n_days").alias("gap_end"),
            "n_days",
        )
    )


def find_episodes(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    date_col: str,
    threshold: float,
) -> DataFrame:
    """Return each run of consecutive days a column is at or above ``threshold``, with its first peak."""
    any_meets_threshold = greatest(
        lit(False), *[col(name) >= threshold for name in columns]
    )
    episode_days_df = (
        drop_incomplete_rows(df, *by, date_col)
        .where(any_meets_threshold)
        .groupBy(*by, date_col)
        .agg(
            explode_records(
                {"column_name": name, "value": F.max(name)} for name in columns
            )
        )
        .where(col("value") >= threshold)
    )
    series_keys = [*by, "column_name"]
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_id = unix_date(date_col) - row_number().over(
        Window.partitionBy(*series_keys).orderBy(date_col)
    )
    first_peak = F.min(
        struct((-col("value")).alias("depth"), col(date_col).alias("day"))
    )
    return (
        episode_days_df.withColumn("_run", run_id)
        .groupBy(*series_keys, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max("value").alias("peak"),
            first_peak["day"].alias("peak_date"),
        )
        .drop("_run")
    )


def compute_daily_counts(
    df: DataFrame, by: Sequence[str], date_col: str, mean_days: int
) -> DataFrame:
    """Count rows per series and day as ``n``, zero-filling gaps between the first and last date.

    ``running_total`` is the cumulative sum. ``moving_mean`` is the average over the trailing
    ``mean_days`` days, treating days before the start of the series as 0.
    """
    filled_df = fill_missing_dates(
        count_per_key(df, [*by, date_col], "n"), by, date_col
    ).fillna({"n": 0})
    series_window = Window.partitionBy(*by).orderBy(date_col)
    return filled_df.drop("days_silent").withColumns(
        {
            "running_total": F.sum("n").over(
                series_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "moving_mean": F.sum("n").over(series_window.rowsBetween(1 - mean_days, 0))
            / mean_days,
        }
    )


def add_prior_mean(
    events_df: DataFrame,
    readings_df: DataFrame,
    value_col: str,
    by: Sequence[str],
    date_col: str,
    n_days: int,
) -> DataFrame:
    """Add ``n_readings`` and ``prior_mean`` of each event's series over the preceding ``n_days``.

    A range join would pair every event with every reading. Instead, each daily total is exploded
    to the dates whose lookback window includes it, and events are equi-joined on their own date.
    """
    keys = [*by, date_col]
    daily_df = (
        drop_incomplete_rows(readings_df, *keys, value_col)
        .groupBy(*keys)
        .agg(count("*").alias("n"), F.sum(value_col).alias("total"))
    )
    lookback_df = (
        daily_df.withColumn("_delay", explode(sequence(lit(1), lit(n_days))))
        .groupBy(*by, date_add(date_col, "_delay").alias(date_col))
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("prior_mean"),
        )
    )
    return (
        Lookup(lookback_df, keys)
        .attach(events_df, "left")
        .select(
            *events_df.columns,
            zeroifnull("n_readings").alias("n_readings"),
            "prior_mean",
        )
    )

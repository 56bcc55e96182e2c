"""Week-ahead forecasts of daily cases per province.

A forecast is a level multiplied by a growth factor. The level is the province's latest known weekly
case total, distributed by the national day-of-week pattern; it is far less noisy than a daily count.
The growth factor comes from a single ridge regression, pooled across provinces, on recent changes
in cases, searches and temperature.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, try_divide, zeroifnull

from fevertrace.functions.numeric import clamp
from fevertrace.functions.parsing import finite_or_null
from fevertrace.models.least_squares import fit_ridge
from fevertrace.operators.series import fill_missing_dates
from fevertrace.sources.folders import materialise

HORIZON_DAYS = 7
# Maximum lookback of any feature.
LOOKBACK_DAYS = 28
# The power of ten with the lowest validation error on April and May, training on earlier dates.
RIDGE_PENALTY = 0.01
# Additive smoothing for the numerator and denominator, to damp ratios of small numbers.
NATIONAL_CASES_PRIOR = 10
PROVINCE_CASES_PRIOR = 20
SEARCH_PRIOR = 1
TARGET_PRIOR = 0.5
# Scales temperature changes to roughly the range of the other features, which are log ratios.
DEGREES_PER_UNIT = 10
# Features and predicted log growth are clipped to this absolute value.
MAX_LOG_CHANGE = 3.0


def forecast_cases(panel: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return ``n_cases``, ``baseline`` (cases a week earlier) and ``forecast`` per province and day.

    ``panel`` has ``province, panel_date, n_cases, mean_search, mean_temp``. The model is trained
    on dates before ``start_date`` and covers the provinces with a case in that period. Each
    forecast uses only features dated at least a week before its forecast date.
    """
    history_df = materialise(_build_lagged_history(panel, start_date, end_date))
    case_cols = [name for name in history_df.columns if name.startswith("cases_")]
    national_df = history_df.groupBy("panel_date").agg(
        *[F.sum(name).alias(f"all_{name}") for name in case_cols],
        *[avg(name).alias(f"all_{name}") for name in ("search_3d", "search_3d_before")],
    )
    weekday_share = (col("all_cases_1d") + 1) / (col("all_cases_7d") + 7)
    features = _build_features()
    features_df = history_df.join(national_df, "panel_date").withColumns(
        {"level": col("cases_7d") * weekday_share}
        | {name: _clip_log_change(feature) for name, feature in features.items()}
    )

    coefficients = fit_ridge(
        features_df.where(col("panel_date") < start_date),
        list(features),
        target=_log_ratio("n_cases", "level", TARGET_PRIOR),
        # Inverse-variance weighting: the variance of a log count is about 1 / count.
        weight=col("level"),
        penalty=RIDGE_PENALTY,
    )
    log_growth = sum(
        col(name) * coefficient for name, coefficient in coefficients.items()
    )
    return features_df.where(
        col("had_cases") & (col("panel_date") >= start_date)
    ).select(
        "province",
        col("panel_date").alias("forecast_date"),
        "n_cases",
        col("cases_1d").alias("baseline"),
        F.round(col("level") * exp(_clip_log_change(log_growth)), 4).alias("forecast"),
    )


def _build_lagged_history(
    panel: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute rolling aggregates per province and day, lagged by the forecast horizon."""
    daily_df = panel.where(col("panel_date") <= end_date).select(
        "province", "panel_date", "n_cases", "mean_search", "mean_temp"
    )
    # Trim long gaps (e.g. after a mistyped year): they add no training signal once all features are 0.
    is_relevant = (col("days_silent") <= LOOKBACK_DAYS) | (
        col("panel_date") >= start_date
    )
    calendar_df = fill_missing_dates(daily_df, ["province"], "panel_date", end_date)
    filled_df = calendar_df.where(is_relevant).fillna({"n_cases": 0})
    province_window = Window.partitionBy("province").orderBy("panel_date")

    def lagged_agg(
        agg_func: Callable[[str], Column], name: str, n_days: int, extra_lag: int = 0
    ) -> Column:
        end = -HORIZON_DAYS - extra_lag
        return agg_func(name).over(province_window.rowsBetween(end - n_days + 1, end))

    def lagged_cases(n_days: int, extra_lag: int = 0) -> Column:
        return zeroifnull(lagged_agg(F.sum, "n_cases", n_days, extra_lag))

    has_training_case = (col("n_cases") > 0) & (col("panel_date") < start_date)
    return filled_df.withColumns(
        {
            "had_cases": F.max(has_training_case).over(province_window),
            "cases_1d": lagged_cases(1),
            "cases_3d": lagged_cases(3),
            "cases_3d_week_before": lagged_cases(3, extra_lag=7),
            "cases_7d": lagged_cases(7),
            "cases_7d_before": lagged_cases(7, extra_lag=7),
            "cases_7d_two_before": lagged_cases(7, extra_lag=14),
            "search_3d": lagged_agg(avg, "mean_search", 3),
            "search_3d_before": lagged_agg(avg, "mean_search", 3, extra_lag=3),
            "search_7d": lagged_agg(avg, "mean_search", 7),
            "search_7d_before": lagged_agg(avg, "mean_search", 7, extra_lag=7),
            "temp_7d": lagged_agg(avg, "mean_temp", 7),
            "temp_7d_before": lagged_agg(avg, "mean_temp", 7, extra_lag=7),
        }
    )


def _build_features() -> dict[str, Column]:
    def national_log_ratio(current_col: str, previous_col: str) -> Column:
        return _log_ratio(
            f"all_{current_col}", f"all_{previous_col}", NATIONAL_CASES_PRIOR
        )

    return {
        "national_growth": national_log_ratio("cases_7d", "cases_7d_before"),
        "latest_national_growth": national_log_ratio(
            "cases_3d", "cases_3d_week_before"
        ),
        "earlier_national_growth": national_log_ratio(
            "cases_7d_before", "cases_7d_two_before"
        ),
        "national_search_growth": _log_ratio(
            "all_search_3d", "all_search_3d_before", SEARCH_PRIOR
        ),
        "own_growth": _log_ratio("cases_7d", "cases_7d_before", PROVINCE_CASES_PRIOR),
        "own_search_growth": _log_ratio("search_7d", "search_7d_before", SEARCH_PRIOR),
        "warming": (col("temp_7d") - col("temp_7d_before")) / DEGREES_PER_UNIT,
    }


def _log_ratio(numerator_col: str, denominator_col: str, prior: float) -> Column:
    return log(try_divide(col(numerator_col) + prior, col(denominator_col) + prior))


def _clip_log_change(change: Column) -> Column:
    """Clip a log change, treating null or non-finite values (e.g. no search or weather data) as 0."""
    return clamp(zeroifnull(finite_or_null(change)), -MAX_LOG_CHANGE, MAX_LOG_CHANGE)

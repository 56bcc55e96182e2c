"""Definitions shared by the analyses, such as the outbreak start, focus term and high-volume threshold."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, least, when

OUTBREAK_START = date(2020, 1, 1)
FOCUS_TERM = "coronavirus"
OTHER_TERMS = ("cold", "flu", "pneumonia")
HIGH_VOLUME_THRESHOLD = 1.0
# City names are not unique across provinces, so a search series is keyed by both columns.
LOCATION_COLUMNS = ("province", "city")
CLOSED_OUTCOMES = ("released", "deceased")
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def is_high(term: str) -> Column:
    """Return whether a term's search volume meets the high-volume threshold, or null if it is null."""
    return col(term) >= HIGH_VOLUME_THRESHOLD


def in_outbreak(date_col: str) -> Column:
    """Return whether a date is on or after the outbreak start, or null if it is null."""
    return col(date_col) >= OUTBREAK_START


def case_end_date() -> Column:
    """Return the earlier of a typed report's release and death dates, ignoring any before confirmation."""
    end_dates = [col(f"{outcome}_date") for outcome in CLOSED_OUTCOMES]
    return least(
        *[when(end_date >= col("confirmed_date"), end_date) for end_date in end_dates]
    )

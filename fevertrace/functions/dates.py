"""Column expressions for grouping dates by month, week and period."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, date_sub, lit, lpad, weekday, when

PERIODS = ("pre", "post")
DAYS_PER_WEEK = 7


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    year = lpad(F.year(day).cast("string"), 4, "0")
    month = lpad(F.month(day).cast("string"), 2, "0")
    # Avoid date_format, which converts every row to a timestamp in the session time zone.
    return concat(year, lit("-"), month)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(day, weekday(day))


def period(day: Column, cutoff: date) -> Column:
    """Label a date ``pre`` before the cutoff and ``post`` on or after it. Nulls stay null."""
    pre_label, post_label = PERIODS
    return when(day < cutoff, pre_label).when(day >= cutoff, post_label)

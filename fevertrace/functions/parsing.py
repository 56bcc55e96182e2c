"""Strict date and number parsers for exported text. Invalid input returns null and never raises.

Spark's casts are too lenient: they accept ``2020`` and ``2020-03-04 or so`` as dates, and ``7d``
and ``0x1p3`` as numbers. Each parser therefore validates the format before casting. A regex is more
expensive than the cast itself, so the common format is matched by a fast path that avoids one.

The parsers are written as SQL expressions because nearly every plan uses several, and building
their many predicates through individual JVM calls would noticeably slow down small queries.
"""

import math
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, trim, when

DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d? *\z"
DECIMAL_CHARS_PATTERN = r"^[-+.0-9eE ]+\z"


def parse_date(column: str) -> Column:
    """Parse a valid ``yyyy-M-d`` date in the years 0001 to 9999, ignoring surrounding spaces."""
    col = quote_identifier(column)
    day_suffixes = ", ".join(f"'-{day:02}'" for day in range(1, 32))
    fast_path = f"{col} >= '0001' AND instr({col}, '-') = 5 AND substr({col}, 8) IN ({day_suffixes})"
    return _try_cast_if(f"{fast_path} OR {col} RLIKE r'{DATE_PATTERN}'", col, "DATE")


def parse_number(column: str) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    col = quote_identifier(column)
    has_no_leading_space = f"{col} >= '+'"
    ends_with_digit = " OR ".join(f"endswith({col}, '{digit}')" for digit in digits)
    is_hexadecimal = f"contains({col}, 'x') OR contains({col}, 'X')"
    fast_path = (
        f"{has_no_leading_space} AND ({ends_with_digit}) AND NOT ({is_hexadecimal})"
    )
    has_valid_format = f"{fast_path} OR {col} RLIKE r'{DECIMAL_CHARS_PATTERN}'"
    return finite_or_null(_try_cast_if(has_valid_format, col, "DOUBLE"))


def quote_identifier(column: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + column.replace("`", "``") + "`"


def _try_cast_if(condition: str, expr: str, data_type: str) -> Column:
    return F.expr(f"CASE WHEN {condition} THEN try_cast({expr} AS {data_type}) END")


def finite_or_null(number: Column) -> Column:
    """Return the number as a double, or null if it is NaN or infinite."""
    # x % inf is x for finite x and NaN otherwise, so an expensive argument is evaluated only once.
    return nanvl(number % math.inf, lit(None))


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces; null for null input."""
    return trim(text) == ""


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null, leaving other strings untrimmed."""
    return when(~is_blank(text), text)

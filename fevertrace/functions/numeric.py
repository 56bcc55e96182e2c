"""Row-wise arithmetic and casts that return null instead of failing on out-of-range values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    isnan,
    least,
    length,
    regexp_replace,
    substring_index,
    when,
)

# The sum of two squared integers up to this magnitude fits in 64 bits.
MAX_SMALL_SIDE = 2**31 - 1


def clamp(number: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a number to ``[low, high]``, preserving null and NaN."""
    if low > high:
        raise ValueError(f"the lower bound {low} lies above the upper bound {high}")
    exceeds_high = (number > high) & ~isnan(number)
    return when(number < low, low).when(exceeds_high, high).otherwise(number)


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero; null for NaN, infinities and values outside the 32-bit range."""
    return number.try_cast("int")


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip decimal string, such as ``7.0`` or ``2.5E9``.

    Before version 19, Java prints extra digits for some doubles in scientific notation
    (``1.9999999999999998E23`` for 2e23), so long strings are reformatted at lower precision.
    """
    text = number.cast("string")
    abs_value = F.abs(number)
    mantissa, exponent = (substring_index(text, "E", count) for count in (1, -1))
    candidates = [
        format_string("%.14E", abs_value),
        format_string("%.15E", abs_value),
        # The spacing of doubles is twice as wide above a power of two, so rounding up may also
        # round-trip.
        concat_ws("E", ceil(F.abs(mantissa.cast("decimal(20, 19)")), 15), exponent),
        format_string("%.16E", abs_value),
    ]
    shortest = coalesce(*[when(c.cast("double") == abs_value, c) for c in candidates])
    sign = when(number < 0, "-").otherwise("")
    formatted = concat(sign, regexp_replace(shortest, r"(?<=\d)0*E\+?(-?)0*", "E$1"))
    return when(text.contains("E") & (length(text) > 17), formatted).otherwise(text)


def is_right_triangle(a: Column, b: Column, hypotenuse: Column) -> Column:
    """Return whether ``a**2 + b**2 == hypotenuse**2``. Exact for all 64-bit integers."""
    sides = (a, b, hypotenuse)
    fits_bigint = (least(*sides) >= -MAX_SMALL_SIDE) & (
        greatest(*sides) <= MAX_SMALL_SIDE
    )

    def check_with_type(data_type: str) -> Column:
        a2, b2, c2 = (side.cast(data_type) * side.cast(data_type) for side in sides)
        # The difference of two 38-digit squares always fits in a decimal; their sum may overflow.
        return a2 == c2 - b2

    return when(fits_bigint, check_with_type("bigint")).otherwise(
        check_with_type("decimal(19, 0)")
    )

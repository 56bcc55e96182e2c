"""Record-level expressions for strict CSV parsing and row fingerprinting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

# An RFC 4180 field: either fully quoted with inner quotes doubled, or without quotes and commas.
# Possessive quantifiers keep matching linear in the line length.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Split a CSV line into unquoted, untrimmed fields.

    Returns null unless the line has exactly ``n_fields`` well-formed fields. ``from_csv`` silently
    repairs stray quotes, so it cannot identify the lines to reject.
    """
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    has_no_quotes = ~line.contains('"')
    is_well_formed = line.rlike(
        rf"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return when(has_no_quotes, when(n_commas == n_fields - 1, split(line, ","))).when(
        is_well_formed, transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits. Unlike plain ``xxhash64``, null positions affect the hash."""
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])

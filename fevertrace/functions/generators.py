"""Generator expressions, which emit rows. A ``select`` or ``agg`` can contain only one."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, named_struct


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per record of columns, aggregates or literals, without rescanning the input."""
    cached_lit = cache(lit)
    structs = [
        named_struct(
            *[arg for key in record for arg in (cached_lit(key), lit(record[key]))]
        )
        for record in records
    ]
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a plain expression into every filter and join condition that references it, so
    a parser would run two or three times. Even a single-row generator is an optimisation barrier.
    """
    return explode(array(expr))

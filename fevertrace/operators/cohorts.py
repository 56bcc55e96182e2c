"""Operations on cohorts: subsets of one table, each defined by a condition.

A null condition is treated as false. Because the cohorts come from the same table, set operations
on them need only one scan and no join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from fevertrace.functions.generators import explode_records


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def count_set_operations(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Count the rows in two cohorts and in their ``union``, ``intersect`` and ``subtract``.

    As with those methods, the union keeps duplicates and the other two count distinct rows.
    """
    a, b = col("_in_a"), col("_in_b")
    members = df.withColumns(
        {"_in_a": null_to_false(in_a), "_in_b": null_to_false(in_b)}
    ).where(a | b)
    # Only rows in A need deduplicating; the rest collapse into one group before the shuffle.
    dedup_cols = [when(a, col(name)) for name in df.columns]
    row_counts = members.groupBy(a, b, *dedup_cols).agg(count("*").alias("_copies"))
    n_a, n_b = (zeroifnull(F.sum(when(flag, col("_copies")))) for flag in (a, b))
    return row_counts.agg(
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        (n_a + n_b).alias("n_union_all"),
        count_if(a & b).alias("n_intersect"),
        count_if(a & ~b).alias("n_a_only"),
    )


def get_set_operation_rows(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Return the rows counted by ``count_set_operations``.

    Each is labelled with a ``set_name`` of union_all, intersect or a_only.
    """
    union_all = label_rows_by_condition(
        df, [(condition, {"set_name": "union_all"}) for condition in (in_a, in_b)]
    )
    set_name = when(in_b, "intersect").otherwise("a_only").alias("set_name")
    return union_all.union(df.where(in_a).distinct().select(set_name, "*"))


def get_cohort_date_ranges(
    df: DataFrame, date_col: str, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Return the earliest and latest date of each named cohort."""
    cohort_dates = {
        name: when(condition, col(date_col)) for name, condition in cohorts.items()
    }
    return df.agg(
        explode_records(
            {"cohort": name, "min_date": F.min(dates), "max_date": F.max(dates)}
            for name, dates in cohort_dates.items()
        )
    )


def label_rows_by_condition(
    df: DataFrame, conditions: Sequence[tuple[Column, Mapping[str, object]]]
) -> DataFrame:
    """Return each row once per matching condition, with that condition's label columns first."""
    matches = explode_records(
        {**labels, "_met": condition} for condition, labels in conditions
    )
    return df.select(matches, "*").where("_met").drop("_met")

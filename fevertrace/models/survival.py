"""Competing-risks survival analysis of case outcomes with right censoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)


def cumulative_incidence(
    cases: DataFrame,
    duration_col: str,
    outcome_col: str,
    outcomes: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the Aalen-Johansen estimate of each outcome's cumulative incidence by day.

    Each row represents ``n`` cases with a combined ``weight`` in the estimate. Cases with a null
    ``outcome_col`` are censored at ``duration_col`` days and count as at risk (``n_open``) until
    then. Window functions run on aggregates with one row per group and day.
    """

    def sum_for_outcome(name: str, value_col: str) -> Column:
        return F.sum(when(col(outcome_col) == name, col(value_col)).otherwise(0))

    daily_df = cases.groupBy(*by, duration_col).agg(
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        *[sum_for_outcome(name, "n").alias(f"n_{name}") for name in outcomes],
        *[sum_for_outcome(name, "weight").alias(f"weight_{name}") for name in outcomes],
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(duration_col)
    at_risk_window = group_window.orderBy(desc(duration_col))
    hazards = {
        name: zeroifnull(try_divide(f"weight_{name}", "weight_open"))
        for name in outcomes
    }
    survival_product = product(1 - sum(hazards.values()))
    lagged_survival = survival_product.over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incidences = {
        f"share_{name}": F.sum(col("share_open") * hazard).over(cumulative_window)
        for name, hazard in hazards.items()
    }
    return (
        daily_df.withColumns(
            {
                f"{measure}_open": F.sum(measure).over(at_risk_window)
                for measure in ("n", "weight")
            }
        )
        .withColumn("share_open", coalesce(lagged_survival, lit(1.0)))
        .withColumns(incidences)
        .select(
            *by,
            duration_col,
            "n_open",
            *[f"n_{name}" for name in outcomes],
            *incidences,
        )
    )

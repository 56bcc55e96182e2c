"""Compare one focus series with the sum of several others."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if


def add_gap_columns(
    df: DataFrame, other_cols: Sequence[str], focus_col: str
) -> DataFrame:
    """Add ``sum_others``, ``sum_minus_focus`` and the 0/1 flag ``sum_greater``.

    Columns are summed left to right, a tie sets the flag to 0, and nulls propagate to the result.
    """
    total = reduce(add, map(col, other_cols))
    return df.withColumns(
        {
            "sum_others": total,
            "sum_minus_focus": total - col(focus_col),
            "sum_greater": (total > col(focus_col)).cast("int"),
        }
    )


def summarise_gap(
    df: DataFrame, other_cols: Sequence[str], focus_col: str
) -> DataFrame:
    """Summarise the difference between the sum of ``other_cols`` and ``focus_col``.

    Reports how often the sum is greater, the maximum of sum minus focus, and the mean of focus
    minus sum.
    """
    gap = col("sum_minus_focus")
    return add_gap_columns(df, other_cols, focus_col).agg(
        count("*").alias("n_rows"),
        count(gap).alias("n_complete"),
        count_if(col("sum_greater") == 1).alias("n_sum_greater"),
        F.max(gap).alias("max_sum_minus_focus"),
        avg(-gap).alias("mean_focus_minus_sum"),
    )

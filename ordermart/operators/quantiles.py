"""Exact percentiles from a distributed histogram, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ranking import with_running_totals


def cumulative_counts(
    df: DataFrame, value_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and the inclusive running count `rows_up_to` per group and value.

    `rows_up_to_end` is the group size. This avoids Spark's exact `percentile`, which holds all of
    a group's values in one task's memory.
    """
    histogram_df = df.groupBy(*within, value_column).agg(
        F.count("*").alias("row_count")
    )
    totals = {"rows_up_to": F.col("row_count")}
    return with_running_totals(histogram_df, [F.col(value_column)], totals, within)


def percentile(value_column: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate for the output of `cumulative_counts`."""
    return F.expr(
        f"min(if(rows_up_to * 100 >= rows_up_to_end * {percent}, {value_column}, NULL))"
    )

"""Top-N, running totals and global aggregates that avoid moving a table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize

# The largest window group limit that Spark pushes down below the shuffle.
GROUP_LIMIT = 1_000


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows of a total ordering, with a leading `row_no` column.

    Each partition contributes only its local top N, and rows are numbered after the limit.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(row_number.alias("row_no"), *df.columns)
    )


def top_rows_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return `top_rows` ordered by a unique key, optimized for expensive rows or large limits.

    A key-only first pass finds the smallest keys in each hash bucket. If it yields at least
    `limit` keys, their maximum is an upper bound for the result. The bound is applied as a plain
    filter, which Spark pushes down through joins and aggregations into the scans.
    """
    bucket = F.pmod(F.hash(key), F.lit(2 * limit // GROUP_LIMIT + 1))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(key))
    key_count, upper_bound = (
        df.select(key, row_number.alias("position"))
        .filter(F.col("position") <= min(limit, GROUP_LIMIT))
        .agg(F.count("*"), F.max(key))
        .first()
    )
    if key_count >= limit:
        df = df.filter(F.col(key) <= upper_bound)
    return top_rows(df, [F.col(key)], limit)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum per group for each expression in `totals`.

    Values must not be null. Also adds the group total as `<name>_end`.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned by
    the sort order, summed within each partition, and offset by the preceding partitions' totals.
    The partitions are materialized first because range boundaries are sampled and could change on
    recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.struct(*within, F.spark_partition_id().alias("_number"))
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*(f"_range.{name}" for name in within)).orderBy(
        "_range._number"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_range",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_start")
                for name in totals
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_end") for name in totals),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (F.col(f"{name}_start") + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    ]
    group_totals = [f"{name}_end" for name in totals]
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, *running_totals, *group_totals
    )

"""Serving queries over reports and order documents, for dashboards and API endpoints."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.text import words
from ordermart.operators.ranking import top_rows_by_key, top_rows
from ordermart.plans.reports import period_order, revenue_order


@dataclass(frozen=True)
class RevenueSlice:
    """A filter on the monthly revenue report. Unset fields match any value."""

    state: str | None = None
    year: int | None = None
    month: int | None = None

    def matches(self) -> Column:
        """Return a predicate that selects the report rows in this slice."""
        condition = F.lit(True)
        for column, value in asdict(self).items():
            if value is not None:
                condition &= F.col(column) == value
        return condition


def first_documents(documents_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` documents by order ID, with row numbers.

    The ordering is deterministic, so a smaller limit returns a prefix of the same result.
    """
    return top_rows_by_key(documents_df, "order_id", limit)


def orders_by_state(documents_df: DataFrame, state: str, limit: int) -> DataFrame:
    """Return the first `limit` documents whose customer state exactly matches `state`."""
    return first_documents(documents_df.filter(F.col("customer_state") == state), limit)


def search_documents(documents_df: DataFrame, field: str, text: str) -> DataFrame:
    """Return unranked documents whose `field` contains any whole word in `text`, ignoring case."""
    return documents_df.filter(
        F.arrays_overlap(words(F.col(field)), words(F.lit(text)))
    )


def top_n_categories(categories_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` categories by revenue, with row numbers."""
    return top_rows(categories_df, revenue_order("category"), n)


def seller_lookup(seller_performance_df: DataFrame, seller_id: str) -> DataFrame:
    """Return one seller's report row. Revenue share remains relative to all sellers."""
    return seller_performance_df.filter(F.col("seller_id") == seller_id)


def seller_ranking(seller_performance_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` sellers by revenue. Ties share a rank."""
    top_sellers_df = top_rows(seller_performance_df, revenue_order("seller_id"), n)
    rank = F.min("row_no").over(Window.partitionBy("total_revenue"))
    return top_sellers_df.select(
        rank.alias("revenue_rank"), *seller_performance_df.columns
    )


def revenue_slices(
    revenue_df: DataFrame, slices: Mapping[str, RevenueSlice]
) -> DataFrame:
    """Compute named slices of the monthly report in one pass, each numbered in report order.

    Sorting each slice in a single task is safe: its size is bounded by the number of two-letter
    state codes and months, not the number of orders.
    """
    slice_names = F.array_compact(
        F.array(*(F.when(s.matches(), name) for name, s in slices.items()))
    )
    row_number = F.row_number().over(
        Window.partitionBy("slice_name").orderBy(*period_order())
    )
    return revenue_df.withColumn("slice_name", F.explode(slice_names)).select(
        "slice_name", row_number.cast("bigint").alias("row_no"), *revenue_df.columns
    )

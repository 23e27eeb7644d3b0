"""Denormalized order documents for export to the search index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import ITEMS, ORDERS, PAYMENTS
from ordermart.functions.measures import MONEY_TOTAL_TYPE
from ordermart.operators.joins import union_all
from ordermart.plans.mart import Mart
from ordermart.schemas import DOCUMENT_TYPES
from ordermart.sources.lake import Tables

# The legacy export joined payments to items before aggregating, so join fan-out multiplied each
# total by the other side's row count. Maps each total column to that count column.
FAN_OUT_MULTIPLIERS = {
    "total_payment": "item_count",
    "total_item_value": "payment_count",
}


def order_documents(mart: Mart, fan_out: bool = False) -> DataFrame:
    """Build one document per order; `fan_out` reproduces the legacy export's inflated totals."""
    if not fan_out:
        return mart.order_totals(*DOCUMENT_TYPES)
    df = mart.order_totals(*DOCUMENT_TYPES, *FAN_OUT_MULTIPLIERS.values())
    return df.withColumns(
        {total: _fan_out_total(total) for total in FAN_OUT_MULTIPLIERS}
    ).select(*DOCUMENT_TYPES)


def filter_affected_documents(documents_df: DataFrame, raw: Tables) -> DataFrame:
    """Return documents whose order ID appears in the raw orders, items or payments."""
    order_ids_df = union_all(
        raw[feed].select("order_id") for feed in (ORDERS, ITEMS, PAYMENTS)
    )
    return documents_df.join(order_ids_df.distinct(), "order_id")


def fan_out_comparison(mart: Mart) -> DataFrame:
    """Return correct and legacy totals, for reconciling an index populated by the legacy export."""
    count_columns = ["payment_count", "item_count"]
    df = mart.order_totals("order_id", *count_columns, *FAN_OUT_MULTIPLIERS).fillna(
        0, count_columns
    )
    return df.withColumns(
        {f"legacy_{total}": _fan_out_total(total) for total in FAN_OUT_MULTIPLIERS}
    )


def document_coverage(documents_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return one row with counts of documents, orders, and missing and orphaned documents."""
    combined_df = union_all(
        [
            documents_df.selectExpr("order_id", "1 AS is_document"),
            orders_df.selectExpr("order_id", "1 AS is_order"),
        ]
    )
    counts_df = combined_df.groupBy("order_id").agg(
        F.count("is_document").alias("documents"), F.count("is_order").alias("orders")
    )
    return counts_df.selectExpr(
        "coalesce(sum(documents), 0) AS document_count",
        "coalesce(sum(orders), 0) AS warehouse_orders",
        "count_if(documents = 0) AS missing_documents",
        "count_if(orders = 0) AS stray_documents",
    )


def _fan_out_total(total_column: str) -> Column:
    return (
        F.col(total_column) * F.greatest(FAN_OUT_MULTIPLIERS[total_column], F.lit(1))
    ).try_cast(MONEY_TOTAL_TYPE)

"""The three revenue reports, and the order in which each is read.

Each has its own meaning of revenue: payments, price plus freight, and price alone. None looks at
the order's status, so canceled orders count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import month_name
from ordermart.functions.measures import (
    MONEY_TOTAL_TYPE,
    exact_mean,
    mean_from_sum,
    safe_percent,
)
from ordermart.operators.ranking import scalar_aggregate
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize


def with_purchase_month(rows: DataFrame) -> DataFrame:
    """The rows that have a `purchase_date`, with its `year` and `month`."""
    dated = rows.filter("purchase_date IS NOT NULL")
    return dated.selectExpr(
        "*", "year(purchase_date) AS year", "month(purchase_date) AS month"
    )


def revenue_by_state(mart: Mart) -> DataFrame:
    """Payments by customer state and purchase month. `avg_order_value` is the mean per payment."""
    orders = mart.order_totals(
        "customer_state", "purchase_date", "total_payment", "valued_payment_count"
    )
    revenue = F.sum("total_payment").cast(MONEY_TOTAL_TYPE)
    return (
        with_purchase_month(orders.filter("valued_payment_count IS NOT NULL"))
        .groupBy(F.col("customer_state").alias("state"), "year", "month")
        .agg(
            month_name(F.col("month")).alias("month_name"),
            F.count("*").alias("total_orders"),
            revenue.alias("total_revenue"),
            mean_from_sum(revenue, F.sum("valued_payment_count")).alias(
                "avg_order_value"
            ),
        )
    )


def top_categories(mart: Mart) -> DataFrame:
    """Orders, line totals, mean price and freight of every translated category."""
    return (
        _orders_and_amounts(
            mart, "category_name_en", "price", "freight_value", "total_value"
        )
        .filter("category_name_en IS NOT NULL")
        .groupBy(F.col("category_name_en").alias("category"))
        .agg(
            F.count_distinct(mart.order_link).alias("total_orders"),
            F.sum("total_value").alias("total_revenue"),
            exact_mean("price").alias("avg_price"),
            F.sum("freight_value").alias("total_freight"),
        )
    )


def seller_performance(mart: Mart) -> DataFrame:
    """Orders, items, revenue without freight, and share of all revenue, per seller with sales."""
    sales = (
        _orders_and_amounts(mart, mart.seller_link, "price", "freight_value")
        .groupBy(mart.seller_link)
        .agg(
            F.count_distinct(mart.order_link).alias("total_orders"),
            F.count_if("has_amounts").alias("total_items_sold"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight_charged"),
            exact_mean("price").alias("avg_item_price"),
        )
    )
    sales = materialize(sales, "seller-sales")
    share = safe_percent(
        F.col("total_revenue"), scalar_aggregate(sales, F.sum("total_revenue"))
    )
    columns = dict.fromkeys(
        (mart.seller_link, "seller_id", "seller_city", "seller_state")
    )
    shares = sales.withColumn("revenue_share_pct", share)
    return mart.sellers(*columns).join(shares, mart.seller_link).drop("seller_key")


REPORTS = {
    "revenue_by_state": revenue_by_state,
    "top_categories": top_categories,
    "seller_performance": seller_performance,
}


def revenue_order(tie_breaker: str) -> list[Column]:
    """Highest revenue first. An unknown revenue leads, where it gets noticed."""
    return [F.desc_nulls_first("total_revenue"), F.asc_nulls_last(tie_breaker)]


def period_order() -> list[Column]:
    """The order of the monthly report: by month, then by revenue."""
    return [F.asc("year"), F.asc("month"), *revenue_order("state")]


def _orders_and_amounts(mart: Mart, group: str, *amounts: str) -> DataFrame:
    """Every item as two rows of its group: one has only its order, the other `has_amounts`.

    Counting different orders shuffles a row per group and order. Kept apart from the orders, the
    amounts are summed per group before that shuffle, instead of travelling with each such row.
    """
    has_amounts = F.col("has_amounts")
    return (
        mart.items(group, mart.order_link, *amounts)
        .withColumn("has_amounts", F.explode(F.lit([False, True])))
        .withColumn(mart.order_link, F.when(~has_amounts, F.col(mart.order_link)))
        .withColumns({amount: F.when(has_amounts, F.col(amount)) for amount in amounts})
    )

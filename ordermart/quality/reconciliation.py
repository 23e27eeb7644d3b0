"""Reconcile payments with order totals, and staged amounts with reported revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import ITEMS, PAYMENTS
from ordermart.functions.measures import MONEY_TOTAL_TYPE, line_total, zero_if_null
from ordermart.operators.joins import lookup_join, union_all
from ordermart.plans.mart import Mart


def find_unbalanced_orders(mart: Mart) -> DataFrame:
    """Return orders whose payment total and item total (with freight) differ, or either is null."""
    paid = F.col("total_payment")
    owed = F.col("total_item_value")
    finding = (
        F.when(paid.isNull() & owed.isNull(), "no_amounts")
        .when(paid.isNull(), "no_payment")
        .when(owed.isNull(), "no_items")
        .when(paid > owed, "overpaid")
        .when(paid < owed, "underpaid")
    )
    difference = (zero_if_null(paid) - zero_if_null(owed)).cast(MONEY_TOTAL_TYPE)
    return (
        mart.order_totals(
            "order_id", "order_status", "total_payment", "total_item_value"
        )
        .withColumns({"difference": difference, "finding": finding})
        .filter("finding IS NOT NULL")
    )


def revenue_bridge(mart: Mart) -> DataFrame:
    """Aggregate staged rows by `report` and `fate`: `reported`, or the first exclusion reason.

    Each bridge uses its report's measure: payments, price plus freight, or price. The `reported`
    amount therefore equals the report's total revenue, and all outcomes sum to the staging total.
    """
    sellers = mart.sellers("seller_id").withColumn("seller", F.lit(True))
    products = mart.products("product_id", "category_name_en").withColumn(
        "product", F.lit(True)
    )
    total = line_total(F.col("price"), F.col("freight_value"))
    items = mart.staged(ITEMS).withColumn("total", total)
    items = lookup_join(
        lookup_join(items, sellers, "seller_id", "left"), products, "product_id", "left"
    )
    missing_dim_expr = "CASE WHEN product IS NULL THEN 'no_product' WHEN seller IS NULL THEN 'no_seller' END"
    items = items.withColumn("unknown", F.expr(missing_dim_expr))
    payments = mart.staged(PAYMENTS).selectExpr(
        "order_id", "payment_value", "true AS is_payment"
    )
    orders = mart.orders("order_id", "purchase_date").withColumn(
        "known_order", F.lit(True)
    )
    # Unpivot to one row per report: whether it applies, the amount, and any other exclusion reason.
    stack_expr = """stack(3,
        'revenue_by_state', is_payment, payment_value,
            if(purchase_date IS NULL, 'no_purchase_date', NULL),
        'top_categories', is_payment IS NULL, total,
            coalesce(unknown, if(category_name_en IS NULL, 'no_translation', NULL)),
        'seller_performance', is_payment IS NULL, price, unknown
    ) AS (report, applies, amount, obstacle)"""
    outcome_expr = "if(known_order, coalesce(obstacle, 'reported'), 'no_order') AS fate"
    return (
        lookup_join(union_all([items, payments]), orders, "order_id", "left")
        .selectExpr("known_order", stack_expr)
        .filter("applies")
        .groupBy("report", F.expr(outcome_expr))
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )


def untranslated_revenue(mart: Mart) -> DataFrame:
    """Aggregate products and sales per untranslated category, which the category report omits."""
    category_columns = ("category_name_pt", "category_name_en")
    products = mart.products(*category_columns, "product_id")
    sales = mart.items(*category_columns, "order_id", "total_value")
    return (
        union_all([products, sales])
        .filter("category_name_en IS NULL")
        .groupBy("category_name_pt")
        .agg(
            F.count("product_id").alias("product_count"),
            F.count("order_id").alias("item_count"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_value").alias("total_revenue"),
        )
    )

"""Transformations for the three fact tables: join staged rows to parents and compute measures.

Orphaned rows are dropped. Results keep all input columns, so the caller controls whether a parent
table supplies its surrogate key, its attributes, or only an existence check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import measures
from ordermart.functions.dates import date_key
from ordermart.operators.joins import lookup_join

# Maps each of an order's four role-playing date keys to its staged timestamp column.
DATE_ROLES = {
    "purchase_date_key": "order_purchase_timestamp",
    "approved_date_key": "order_approved_at",
    "delivered_date_key": "order_delivered_customer_date",
    "estimated_delivery_date_key": "order_estimated_delivery_date",
}


def orders(staged_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Join orders to customers and add delivery delay and approval time."""
    purchased_at, approved_at, delivered_at, estimated_delivery = map(
        F.col, DATE_ROLES.values()
    )
    enriched_df = staged_df.withColumns(
        {
            "delivery_delay_days": measures.delivery_delay_days(
                delivered_at, estimated_delivery
            ),
            "approval_time_hours": measures.approval_time_hours(
                approved_at, purchased_at
            ),
        }
    )
    return lookup_join(enriched_df, customers_df, "customer_id")


def with_calendar_keys(staged_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Look up the four date keys in a stored calendar; dates missing from it get a null key."""
    for key, ts_column in DATE_ROLES.items():
        dates_df = calendar_df.selectExpr("full_date", f"date_id AS {key}")
        staged_df = staged_df.join(
            dates_df, F.expr(f"full_date = date({ts_column})"), "left"
        ).drop("full_date")
    return staged_df


def with_contiguous_calendar_keys(
    staged_df: DataFrame, span_df: DataFrame
) -> DataFrame:
    """Add the four date keys and `purchase_date` without a join, assuming a gap-free calendar."""
    bounds = span_df.select(F.struct("first_day", "last_day")).scalar()
    in_range_template = (
        "if({day} >= _span.first_day AND {day} <= _span.last_day, {day}, NULL)"
    )
    date_exprs = {
        key: F.expr(in_range_template.format(day=f"date({ts_column})"))
        for key, ts_column in DATE_ROLES.items()
    }
    key_exprs = {key: date_key(date_expr) for key, date_expr in date_exprs.items()}
    return (
        staged_df.withColumn("_span", bounds)
        .withColumns({**key_exprs, "purchase_date": date_exprs["purchase_date_key"]})
        .drop("_span")
    )


def order_lines(
    staged_df: DataFrame, products_df: DataFrame, sellers_df: DataFrame
) -> DataFrame:
    """Join items to sellers and products and add the line total, without checking the order exists.

    Sellers are joined first: they are more likely to be broadcast, which avoids shuffling their IDs.
    """
    return _with_line_total(
        lookup_join(
            lookup_join(staged_df, sellers_df, "seller_id"), products_df, "product_id"
        )
    )


def items(
    staged_df: DataFrame,
    orders_df: DataFrame,
    products_df: DataFrame,
    sellers_df: DataFrame,
) -> DataFrame:
    """Join items to orders, products and sellers and add the line total."""
    lines_df = order_lines(staged_df, products_df, sellers_df).drop("total_value")
    return _with_line_total(lookup_join(lines_df, orders_df, "order_id"))


def payments(staged_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Join payments to orders, dropping orphaned payments."""
    renamed_df = staged_df.withColumnRenamed("payment_installments", "installments")
    return lookup_join(renamed_df, orders_df, "order_id")


def _with_line_total(lines_df: DataFrame) -> DataFrame:
    """Add `total_value`. Apply after joins to avoid shuffling it along with price and freight."""
    total = measures.line_total(F.col("price"), F.col("freight_value"))
    return lines_df.withColumn("total_value", total)

"""Reports based on load history: stale records, status changes and late-arriving parents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.feeds import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS, Feed
from ordermart.operators.joins import union_all
from ordermart.plans.mart import Mart
from ordermart.plans.staging import first_versions, latest_versions, typed_rows

# The parent feeds of each child feed, by foreign key name. The join key is the parent's id column.
PARENT_FEEDS = {
    ORDERS: {"order_customer": CUSTOMERS},
    ITEMS: {"item_order": ORDERS, "item_product": PRODUCTS, "item_seller": SELLERS},
    PAYMENTS: {"payment_order": ORDERS},
}


def find_stale_orders(raw_orders: DataFrame, mart: Mart) -> DataFrame:
    """Return warehouse orders whose latest valid version has a different status or delivery time.

    The warehouse keeps the first version of an order, so later updates leave it stale.
    """
    latest_df = latest_versions(typed_rows(raw_orders, ORDERS), ORDERS).selectExpr(
        "order_id",
        "order_status AS latest_status",
        "order_delivered_customer_date AS latest_delivered_at",
        "loaded_at AS latest_loaded_at",
    )
    stored_df = mart.orders(
        "order_id", "order_status", "order_delivered_customer_date"
    ).toDF("order_id", "stored_status", "stored_delivered_at")
    is_unchanged = "stored_status <=> latest_status AND stored_delivered_at <=> latest_delivered_at"
    return (
        stored_df.join(latest_df, "order_id")
        .filter(f"NOT ({is_unchanged})")
        .select(
            "order_id",
            "stored_status",
            "latest_status",
            "stored_delivered_at",
            "latest_delivered_at",
            "latest_loaded_at",
        )
    )


def find_stale_dimension_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the dimension attributes that differ between a key's first and latest versions."""
    versions = typed_rows(raw_df, feed)
    stored_df = first_versions(versions, feed).selectExpr(
        feed.id_column, "struct(*) AS stored"
    )
    latest_df = latest_versions(versions, feed).selectExpr(
        feed.id_column, "struct(*) AS latest"
    )
    stack_args = [
        f"'{name}', string(stored.{name}), string(latest.{name})"
        for name in feed.attributes
    ]
    return (
        stored_df.join(latest_df, feed.id_column)
        .filter("latest.loaded_at > stored.loaded_at")
        .selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.id_column} AS record_id",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, stored_value, latest_value)",
            "latest.loaded_at AS latest_loaded_at",
        )
        .filter("NOT stored_value <=> latest_value")
    )


def build_status_history(raw_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status, with validity periods based on load time.

    Rows are first deduplicated by order and load, so each window partition holds at most one row
    per load.
    """
    per_load_df = first_versions(
        typed_rows(raw_orders, ORDERS), ORDERS, within=("loaded_at",)
    )
    window = Window.partitionBy("order_id").orderBy("loaded_at")
    is_unchanged = (F.row_number().over(window) > 1) & F.col("order_status").eqNullSafe(
        F.lag("order_status").over(window)
    )
    return (
        per_load_df.withColumn("continues", is_unchanged)
        .filter("NOT continues")
        .select(
            "order_id",
            F.row_number().over(window).alias("version_no"),
            "order_status",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(window).alias("valid_to"),
        )
    )


def count_late_arrivals(mart: Mart) -> DataFrame:
    """Count staged rows with a missing or late-arriving parent, per foreign key and load month."""
    children = union_all(
        _unpivot_foreign_keys(mart.staged(feed), fks)
        for feed, fks in PARENT_FEEDS.items()
    )
    parents = union_all(
        mart.staged(feed).selectExpr(
            f"'{feed.name}' AS parent",
            f"{feed.id_column} AS id",
            "date(loaded_at) AS parent_day",
        )
        for feed in (ORDERS, CUSTOMERS, PRODUCTS, SELLERS)
    )
    return (
        children.join(parents, ["id", "parent"], "left")
        .withColumn("wait_days", F.expr("greatest(datediff(parent_day, load_day), 0)"))
        .groupBy("link", F.trunc("load_day", "month").alias("load_month"))
        .agg(
            F.count("*").alias("child_rows"),
            F.count_if(F.isnull("parent_day")).alias("orphan_rows"),
            F.count_if(F.col("wait_days") > 0).alias("waiting_rows"),
            F.sum("wait_days").alias("total_wait_days"),
            F.max("wait_days").alias("max_wait_days"),
        )
    )


def _unpivot_foreign_keys(
    staged_df: DataFrame, foreign_keys: dict[str, Feed]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', '{feed.name}', {feed.id_column}"
        for name, feed in foreign_keys.items()
    )
    return staged_df.selectExpr(
        "date(loaded_at) AS load_day",
        f"stack({len(foreign_keys)}, {stack_args}) AS (link, parent, id)",
    )

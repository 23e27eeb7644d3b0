"""Audit incremental warehouse loads: which run added each row, and any side effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import ITEMS, PAYMENTS, TRANSLATIONS
from ordermart.operators.joins import lookup_join, union_all
from ordermart.plans.mart import StoredMart
from ordermart.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, FACT_PAYMENTS
from ordermart.sources.lake import Lake
from ordermart.sources.layer import Snapshot
from ordermart.sources.scratch import materialize


def audit_customer_keys(lake: Lake, baseline: Snapshot) -> DataFrame:
    """Return stored customers with their current and `baseline` surrogate keys, which must match."""
    keys = baseline.read(DIM_CUSTOMERS.name).selectExpr(
        "customer_id", "customer_key AS earlier_key"
    )
    customers = lake.warehouse.read(DIM_CUSTOMERS.name).join(
        keys, "customer_id", "left"
    )
    return customers.select(
        "customer_key", "earlier_key", *DIM_CUSTOMERS.columns[1:], "run_no"
    )


def audit_products(lake: Lake) -> DataFrame:
    """Return stored products, flagging missing category translations that are now in staging."""
    translations = lake.staging.read(TRANSLATIONS.staged_table).selectExpr(
        "product_category_name AS category_name_pt",
        "product_category_name_english AS current_name",
    )
    products = lake.warehouse.read(DIM_PRODUCTS.name)
    return lookup_join(products, translations, "category_name_pt", "left").selectExpr(
        "product_key",
        "product_id",
        "category_name_pt",
        "category_name_en",
        "volume_cm3",
        "run_no",
        "category_name_en IS NULL AND current_name IS NOT NULL AS missed_translation",
    )


def audit_orders(lake: Lake) -> DataFrame:
    """Return stored orders with their customer ID and the run that inserted them."""
    columns = [
        "customer_id" if name == "customer_key" else name
        for name in FACT_ORDERS.columns
    ]
    return StoredMart(lake).orders(*columns, "run_no")


def audit_items(lake: Lake, incoming: DataFrame, offered_in_run: int) -> DataFrame:
    """Return stored items, flagging as `waited` those deferred by a late-arriving parent row."""
    value_columns = ("product_id", "seller_id", "price", "freight_value", "total_value")
    mart = StoredMart(lake)
    later_items = mart.items("item_key", *ITEMS.key, "run_no").filter(
        f"run_no > {offered_in_run}"
    )
    deferred = later_items.join(incoming, list(ITEMS.key), "semi").selectExpr(
        "item_key", "true AS waited"
    )
    return (
        mart.items("item_key", *ITEMS.key, *value_columns, "run_no")
        .join(materialize(deferred, "waited"), "item_key", "left")
        .withColumn("waited", F.col("waited").isNotNull())
    )


def compare_payment_duplicates(safe_lake: Lake, legacy_lake: Lake) -> DataFrame:
    """Count the copies of each payment in an idempotently loaded lake and a legacy-mode lake."""
    payments = union_all(
        lake.warehouse.read(FACT_PAYMENTS.name).withColumn(
            "legacy", F.lit(lake is legacy_lake)
        )
        for lake in (safe_lake, legacy_lake)
    )
    return payments.groupBy(*PAYMENTS.key, "payment_value").agg(
        F.min("run_no").alias("first_run_no"),
        F.expr("count_if(NOT legacy) AS safe_copies"),
        F.expr("count_if(legacy) AS legacy_copies"),
    )

"""Transformations for the four dimension tables. Surrogate keys are added at write time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import dates
from ordermart.functions.measures import product_volume
from ordermart.functions.regions import (
    CUSTOMER_REGIONS,
    SELLER_REGIONS,
    RegionMapping,
    state_to_region,
)
from ordermart.operators.joins import lookup_join
from ordermart.schemas import DIM_PRODUCTS

ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")


def calendar_span(orders_df: DataFrame) -> DataFrame:
    """Return one row with the earliest purchase (`first_day`) and latest end date (`last_day`).

    An order's end date is its delivery date, or its estimated delivery date if undelivered.
    """
    return orders_df.filter("order_purchase_timestamp IS NOT NULL").selectExpr(
        "date(min(order_purchase_timestamp)) AS first_day",
        "date(max(coalesce(order_delivered_customer_date, order_estimated_delivery_date)))"
        " AS last_day",
    )


def calendar(orders_df: DataFrame) -> DataFrame:
    """Build one row per day in the orders' date range (at most 3.7M, given four-digit years)."""
    date_range = dates.date_sequence(F.col("first_day"), F.col("last_day"))
    full_date = F.col("full_date")
    return (
        calendar_span(orders_df)
        .select(F.explode(date_range).alias("full_date"))
        .select(dates.date_key(full_date).alias("date_id"), full_date)
        .withColumns(dates.calendar_attributes(full_date))
    )


def customers(
    staged_df: DataFrame, regions: RegionMapping = CUSTOMER_REGIONS
) -> DataFrame:
    """Build the customer dimension, deriving the region from the state."""
    return _address_dimension(
        staged_df, "customer", ("customer_id", "customer_unique_id"), regions
    )


def sellers(staged_df: DataFrame, regions: RegionMapping = SELLER_REGIONS) -> DataFrame:
    """Build the seller dimension, deriving the region from the state."""
    return _address_dimension(staged_df, "seller", ("seller_id",), regions)


def products(staged_df: DataFrame, translations_df: DataFrame) -> DataFrame:
    """Build the product dimension with volume and English category, keeping untranslated rows."""
    lookup_df = translations_df.selectExpr(
        "product_category_name AS category_name_pt",
        "product_category_name_english AS category_name_en",
    )
    translated_df = lookup_join(
        untranslated_products(staged_df), lookup_df, "category_name_pt", "left"
    )
    return translated_df.select(*DIM_PRODUCTS.columns[1:])


def untranslated_products(staged_df: DataFrame) -> DataFrame:
    """Build `products` without the English category, avoiding the translation join."""
    size_columns = (
        F.col(f"product_{axis}_cm") for axis in ("length", "height", "width")
    )
    return staged_df.withColumn("volume_cm3", product_volume(*size_columns)).selectExpr(
        "product_id",
        "product_category_name AS category_name_pt",
        "product_name_lenght AS name_length",
        "product_description_lenght AS description_length",
        "product_photos_qty AS photos_qty",
        "product_weight_g AS weight_g",
        "volume_cm3",
    )


def _address_dimension(
    staged_df: DataFrame,
    prefix: str,
    id_columns: tuple[str, ...],
    regions: RegionMapping,
) -> DataFrame:
    addresses_df = staged_df.selectExpr(
        *id_columns, *(f"{prefix}_{name} AS {name}" for name in ADDRESS_COLUMNS)
    )
    return addresses_df.withColumn("region", state_to_region(F.col("state"), regions))

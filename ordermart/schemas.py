"""Schemas of the tables downstream of the feeds: the star schema, reports and documents."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from ordermart.feeds import ITEMS, ORDERS, PAYMENTS


@dataclass(frozen=True)
class StarTable:
    """A dimension or fact table. Its first column is its surrogate key."""

    name: str
    natural_key: tuple[str, ...] = field(repr=False)
    types: Mapping[str, str] = field(repr=False, compare=False)
    foreign_keys: Mapping[str, "StarTable"] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def surrogate_key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The DDL schema: the table's columns plus `run_no`, the load that inserted the row."""
        return (
            ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())
            + ", run_no int"
        )


DIM_DATE = StarTable(
    "dim_date",
    ("full_date",),
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

DIM_CUSTOMERS = StarTable(
    "dim_customers",
    ("customer_id",),
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_unique_id": "string",
        "zip_code_prefix": "string",
        "city": "string",
        "state": "string",
        "region": "string",
    },
)

DIM_SELLERS = StarTable(
    "dim_sellers",
    ("seller_id",),
    {
        "seller_key": "bigint",
        "seller_id": "string",
        "zip_code_prefix": "string",
        "city": "string",
        "state": "string",
        "region": "string",
    },
)

DIM_PRODUCTS = StarTable(
    "dim_products",
    ("product_id",),
    {
        "product_key": "bigint",
        "product_id": "string",
        "category_name_pt": "string",
        "category_name_en": "string",
        "name_length": "int",
        "description_length": "int",
        "photos_qty": "int",
        "weight_g": "decimal(10,2)",
        "volume_cm3": "decimal(12,2)",
    },
)

FACT_ORDERS = StarTable(
    "fact_orders",
    ("order_id",),
    {
        "order_key": "bigint",
        "order_id": "string",
        "customer_key": "bigint",
        "purchase_date_key": "int",
        "approved_date_key": "int",
        "delivered_date_key": "int",
        "estimated_delivery_date_key": "int",
        "order_status": "string",
        "delivery_delay_days": "int",
        "approval_time_hours": "decimal(8,2)",
    },
    {
        "customer_key": DIM_CUSTOMERS,
        "purchase_date_key": DIM_DATE,
        "approved_date_key": DIM_DATE,
        "delivered_date_key": DIM_DATE,
        "estimated_delivery_date_key": DIM_DATE,
    },
)

FACT_ITEMS = StarTable(
    "fact_order_items",
    ("order_id", "order_item_id"),
    {
        "item_key": "bigint",
        "order_id": "string",
        "order_item_id": "int",
        "order_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
        "total_value": "decimal(10,2)",
    },
    {"order_key": FACT_ORDERS, "product_key": DIM_PRODUCTS, "seller_key": DIM_SELLERS},
)

FACT_PAYMENTS = StarTable(
    "fact_payments",
    ("order_id", "payment_sequential"),
    {
        "payment_key": "bigint",
        "order_id": "string",
        "payment_sequential": "int",
        "order_key": "bigint",
        "payment_type": "string",
        "installments": "int",
        "payment_value": "decimal(10,2)",
    },
    {"order_key": FACT_ORDERS},
)

FACT_FEEDS = {FACT_ORDERS: ORDERS, FACT_ITEMS: ITEMS, FACT_PAYMENTS: PAYMENTS}
FACTS = tuple(FACT_FEEDS)
STAR_TABLES = (DIM_DATE, DIM_CUSTOMERS, DIM_SELLERS, DIM_PRODUCTS, *FACTS)

REPORT_SCHEMAS = {
    "revenue_by_state": (
        "state string, year int, month int, month_name string, total_orders bigint, "
        "total_revenue decimal(20,2), avg_order_value decimal(14,6)"
    ),
    "top_categories": (
        "category string, total_orders bigint, total_revenue decimal(20,2), "
        "avg_price decimal(14,6), total_freight decimal(20,2)"
    ),
    "seller_performance": (
        "seller_id string, seller_city string, seller_state string, total_orders bigint, "
        "total_items_sold bigint, total_revenue decimal(20,2), "
        "total_freight_charged decimal(20,2), avg_item_price decimal(14,6), "
        "revenue_share_pct decimal(9,4)"
    ),
}

# Each report's sort order for SQL clients. Null revenue sorts first so that it gets noticed.
REPORT_ORDER = {
    "revenue_by_state": "year, month, total_revenue DESC NULLS FIRST, state NULLS LAST",
    "top_categories": "total_revenue DESC NULLS FIRST, category NULLS LAST",
    "seller_performance": "total_revenue DESC NULLS FIRST, seller_id NULLS LAST",
}

DOCUMENTS_TABLE = "order_documents"
DOCUMENT_TYPES = {
    "order_id": "string",
    "order_status": "string",
    "customer_state": "string",
    "customer_city": "string",
    "purchase_date": "date",
    "total_payment": "decimal(20,2)",
    "total_item_value": "decimal(20,2)",
}
DOCUMENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in DOCUMENT_TYPES.items())

# Staging progress for each feed: counts of processed raw rows by source file and load timestamp.
INTAKE_SCHEMA = "origin string, loaded_at timestamp_ntz, raw_rows bigint"

FILE_LOG_TABLE = "landing_files"
FILE_LOG_SCHEMA = (
    "path string, stem string, feed string, status string, record_count bigint, "
    "size bigint, modified bigint, loaded_at timestamp_ntz"
)

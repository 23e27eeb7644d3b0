"""Schemas and natural keys of the seven marketplace feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from ordermart.functions.kinds import DECIMAL, INTEGER, TIMESTAMP, ColumnType, TextType


@dataclass(frozen=True)
class Feed:
    """A feed definition. The natural key is an id, plus a sequence number for order line feeds."""

    name: str
    key: tuple[str, ...] = field(repr=False)
    kinds: Mapping[str, ColumnType] = field(repr=False, compare=False)

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [column for column in self.kinds if column not in self.key]

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def number_column(self) -> str | None:
        return self.key[1] if len(self.key) > 1 else None

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staged_table(self) -> str:
        return f"stage_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def intake_table(self) -> str:
        return f"intake_{self.name}"

    @property
    def raw_schema(self) -> str:
        """String columns plus the load time and, for rows from files, the path and record number."""
        string_fields = ", ".join(f"{column} string" for column in self.kinds)
        return f"{string_fields}, loaded_at timestamp_ntz, source_path string, record_no bigint"

    @property
    def staged_schema(self) -> str:
        """Typed columns plus the load time of the record retained by deduplication."""
        typed_fields = ", ".join(
            f"{column} {dtype.sql_type}" for column, dtype in self.kinds.items()
        )
        return f"{typed_fields}, loaded_at timestamp_ntz"

    @property
    def quarantine_schema(self) -> str:
        """The raw schema plus an array of validation errors, one per invalid value."""
        return (
            f"{self.raw_schema}, "
            "violations array<struct<column_name: string, bad_value: string, reason: string>>"
        )


ID = TextType(50)

ORDERS = Feed(
    "orders",
    ("order_id",),
    {
        "order_id": ID,
        "customer_id": ID,
        "order_status": TextType(30),
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
)

ITEMS = Feed(
    "order_items",
    ("order_id", "order_item_id"),
    {
        "order_id": ID,
        "order_item_id": INTEGER,
        "product_id": ID,
        "seller_id": ID,
        "shipping_limit_date": TIMESTAMP,
        "price": DECIMAL,
        "freight_value": DECIMAL,
    },
)

PAYMENTS = Feed(
    "order_payments",
    ("order_id", "payment_sequential"),
    {
        "order_id": ID,
        "payment_sequential": INTEGER,
        "payment_type": TextType(30),
        "payment_installments": INTEGER,
        "payment_value": DECIMAL,
    },
)

CUSTOMERS = Feed(
    "customers",
    ("customer_id",),
    {
        "customer_id": ID,
        "customer_unique_id": ID,
        "customer_zip_code_prefix": TextType(10),
        "customer_city": TextType(100),
        "customer_state": TextType(2),
    },
)

SELLERS = Feed(
    "sellers",
    ("seller_id",),
    {
        "seller_id": ID,
        "seller_zip_code_prefix": TextType(10),
        "seller_city": TextType(100),
        "seller_state": TextType(2),
    },
)

# The "lenght" misspelling matches two headers in the source product feed.
PRODUCTS = Feed(
    "products",
    ("product_id",),
    {
        "product_id": ID,
        "product_category_name": TextType(100),
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": DECIMAL,
        "product_length_cm": DECIMAL,
        "product_height_cm": DECIMAL,
        "product_width_cm": DECIMAL,
    },
)

TRANSLATIONS = Feed(
    "category_translation",
    ("product_category_name",),
    {
        "product_category_name": TextType(100),
        "product_category_name_english": TextType(100),
    },
)

FEEDS = (ORDERS, ITEMS, PAYMENTS, CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS)

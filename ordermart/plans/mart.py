"""A common read interface for the star schema, stored in a lake or derived from raw tables.

Reports and analyses request the columns they need at a given grain, for example
`mart.items("price", "seller_state", "purchase_date")`, and do not join dimensions themselves.

- `customers`, `sellers` and `products` expose their dimension's columns. Address and region
  columns are prefixed with `customer_` or `seller_`.
- `orders` exposes the order fact, staged timestamps, `purchase_date` and customer columns.
- `items` exposes the item fact, `shipping_limit_date`, and order, product and seller columns.
- `payments` exposes the payment fact and order columns.
- `order_totals` exposes the `orders` columns plus per-order payment and item totals.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.feeds import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Feed,
)
from ordermart.functions.ids import pack_id, unpack_id
from ordermart.operators.joins import lookup_join, union_all
from ordermart.operators.merge import with_surrogate_key
from ordermart.plans import dimensions, facts
from ordermart.plans.staging import stage, typed_rows
from ordermart.sources.lake import Lake, RawTables, Tables
from ordermart.sources.scratch import materialize

LOCATION_COLUMNS = (*dimensions.ADDRESS_COLUMNS, "region")
CUSTOMER_COLUMNS = [
    f"customer_{name}" for name in ("key", "id", "unique_id", *LOCATION_COLUMNS)
]
SELLER_COLUMNS = [f"seller_{name}" for name in ("key", "id", *LOCATION_COLUMNS)]
PRODUCT_COLUMNS = schemas.DIM_PRODUCTS.columns
ORDER_COLUMNS = sorted(
    {*schemas.FACT_ORDERS.columns, *ORDERS.columns, "purchase_date", *CUSTOMER_COLUMNS}
)

PAYMENT_TOTALS = {
    "payment_count": "count(*)",
    "valued_payment_count": "count(payment_value)",
    "total_payment": "sum(payment_value)",
}
ITEM_TOTALS = {
    "item_count": "count(*)",
    "total_item_value": "sum(total_value)",
    "total_price": "sum(price)",
}


class Mart(ABC):
    """Interface for reading the star schema by grain and column."""

    # Join keys from facts to orders and sellers: the cheapest columns to group and count by.
    order_link: str
    seller_link: str

    @abstractmethod
    def staged(self, feed: Feed) -> DataFrame:
        """Return the staging table for a feed."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def dimension(
        self, table: schemas.StarTable, require_key: bool = True
    ) -> DataFrame:
        """Return the customer, seller or product dimension.

        The surrogate key may be omitted if `require_key` is false.
        """

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order with a matching customer."""

    @abstractmethod
    def items(self, *columns: str) -> DataFrame:
        """Return one row per item with a matching order, product and seller."""

    @abstractmethod
    def payments(self, *columns: str) -> DataFrame:
        """Return one row per payment with a matching order."""

    @abstractmethod
    def _order_children(self, feed: Feed) -> DataFrame:
        """Return the payments or items to aggregate, without checking that their order exists."""

    def customers(self, *columns: str) -> DataFrame:
        """Return one row per customer."""
        df = self.dimension(schemas.DIM_CUSTOMERS, "customer_key" in columns)
        return _with_prefix(df, "customer").select(*columns)

    def sellers(self, *columns: str) -> DataFrame:
        """Return one row per seller."""
        df = self.dimension(schemas.DIM_SELLERS, "seller_key" in columns)
        return _with_prefix(df, "seller").select(*columns)

    def products(self, *columns: str) -> DataFrame:
        """Return one row per product."""
        return self.dimension(schemas.DIM_PRODUCTS, "product_key" in columns).select(
            *columns
        )

    def order_totals(self, *columns: str) -> DataFrame:
        """Return one row per order. Payment or item aggregates are null if the order has none.

        Payments and items are aggregated separately before joining to avoid fan-out.
        """
        join_key = self.order_link
        df = self.orders(
            join_key,
            *_exclude_columns(columns, [join_key, *PAYMENT_TOTALS, *ITEM_TOTALS]),
        )
        for feed, totals in ((PAYMENTS, PAYMENT_TOTALS), (ITEMS, ITEM_TOTALS)):
            if requested := _intersect_columns(columns, totals):
                agg_exprs = (F.expr(f"{totals[name]} AS {name}") for name in requested)
                df = df.join(
                    self._order_children(feed).groupBy(join_key).agg(*agg_exprs),
                    join_key,
                    "left",
                )
        return df.select(*columns)


class DerivedMart(Mart):
    """A lazily evaluated mart equivalent to an initial load of the given raw tables.

    Tables are joined on natural keys. Surrogate keys are generated only on request, and are
    consistent only within the returned DataFrame.
    """

    order_link, seller_link = "order_id", "seller_id"

    def __init__(self, raw: Tables):
        self._raw = raw
        self._staged: dict[Feed, DataFrame] = {}

    def staged(self, feed: Feed) -> DataFrame:
        if feed not in self._staged:
            self._staged[feed] = stage(self._raw[feed], feed)
        return self._staged[feed]

    def calendar(self) -> DataFrame:
        return dimensions.calendar(self.staged(ORDERS))

    def dimension(
        self, table: schemas.StarTable, require_key: bool = True
    ) -> DataFrame:
        if table is schemas.DIM_CUSTOMERS:
            df = dimensions.customers(self.staged(CUSTOMERS))
        elif table is schemas.DIM_SELLERS:
            df = dimensions.sellers(self.staged(SELLERS))
        else:
            df = dimensions.products(self.staged(PRODUCTS), self.staged(TRANSLATIONS))
        return _select(df, table, table.columns) if require_key else df

    def customers(self, *columns: str) -> DataFrame:
        return (
            self._ids(CUSTOMERS)
            if columns == CUSTOMERS.key
            else super().customers(*columns)
        )

    def sellers(self, *columns: str) -> DataFrame:
        return (
            self._ids(SELLERS) if columns == SELLERS.key else super().sellers(*columns)
        )

    def products(self, *columns: str) -> DataFrame:
        if columns == PRODUCTS.key:
            return self._ids(PRODUCTS)
        if _intersect_columns(columns, ["product_key", "category_name_en"]):
            return super().products(*columns)
        return dimensions.untranslated_products(self.staged(PRODUCTS)).select(*columns)

    def orders(self, *columns: str) -> DataFrame:
        staged_df = self.staged(ORDERS)
        if _intersect_columns(columns, ["purchase_date", *facts.DATE_ROLES]):
            staged_df = facts.with_contiguous_calendar_keys(
                staged_df, dimensions.calendar_span(staged_df)
            )
        customers_df = self.customers(
            *_intersect_columns(CUSTOMER_COLUMNS, ["customer_id", *columns])
        )
        return _select(
            facts.orders(staged_df, customers_df), schemas.FACT_ORDERS, columns
        )

    def items(self, *columns: str) -> DataFrame:
        df = facts.items(
            self.staged(ITEMS),
            self.orders(*_intersect_columns(ORDER_COLUMNS, ["order_id", *columns])),
            self.products(
                *_intersect_columns(PRODUCT_COLUMNS, ["product_id", *columns])
            ),
            self.sellers(*_intersect_columns(SELLER_COLUMNS, ["seller_id", *columns])),
        )
        return _select(df, schemas.FACT_ITEMS, columns)

    def payments(self, *columns: str) -> DataFrame:
        orders_df = self.orders(
            *_intersect_columns(ORDER_COLUMNS, ["order_id", *columns])
        )
        df = facts.payments(self.staged(PAYMENTS), orders_df)
        return _select(df, schemas.FACT_PAYMENTS, columns)

    def _order_children(self, feed: Feed) -> DataFrame:
        if feed is PAYMENTS:
            return self.staged(PAYMENTS)
        return facts.order_lines(
            self.staged(ITEMS), self.products("product_id"), self.sellers("seller_id")
        )

    def _ids(self, feed: Feed) -> DataFrame:
        """Return the distinct staged IDs, which do not depend on which duplicate staging keeps."""
        return typed_rows(self._raw[feed], feed).select(feed.id_column).distinct()


class StoredMart(Mart):
    """A mart backed by a lake's warehouse. Tables are joined only when their columns are requested.

    Each fact also exposes `run_no`, the load that inserted the row. The star schema stores no
    timestamps, so they are read from staging and are null for rows no longer in staging.
    """

    order_link, seller_link = "order_key", "seller_key"

    def __init__(self, lake: Lake):
        self._staging = lake.staging.snapshot()
        self._warehouse = lake.warehouse.snapshot()
        self.last_run_no: int = self._warehouse.notes.get("run_no", 0)

    def staged(self, feed: Feed) -> DataFrame:
        return self._staging.read(feed.staged_table)

    def calendar(self) -> DataFrame:
        return self.dimension(schemas.DIM_DATE)

    def dimension(
        self, table: schemas.StarTable, require_key: bool = True
    ) -> DataFrame:
        return self._table(table).select(*table.columns)

    def orders(self, *columns: str) -> DataFrame:
        df = self._table(schemas.FACT_ORDERS)
        if "purchase_date" in columns:
            dates_df = self.calendar().selectExpr(
                "date_id AS purchase_date_key", "full_date AS purchase_date"
            )
            df = df.join(dates_df, "purchase_date_key", "left")
        if missing := _missing_columns(df, columns, CUSTOMER_COLUMNS):
            df = lookup_join(
                df, self.customers("customer_key", *missing), "customer_key"
            )
        if missing := _missing_columns(df, columns, ORDERS.columns):
            df = df.join(
                self.staged(ORDERS).select("order_id", *missing), "order_id", "left"
            )
        return df.select(*columns)

    def items(self, *columns: str) -> DataFrame:
        df = self._table(schemas.FACT_ITEMS)
        if "shipping_limit_date" in columns:
            shipping_limits_df = self.staged(ITEMS).select(
                *ITEMS.key, "shipping_limit_date"
            )
            df = df.join(shipping_limits_df, list(ITEMS.key), "left")
        if missing := _missing_columns(df, columns, SELLER_COLUMNS):
            df = lookup_join(df, self.sellers("seller_key", *missing), "seller_key")
        if missing := _missing_columns(df, columns, PRODUCT_COLUMNS):
            df = lookup_join(df, self.products("product_key", *missing), "product_key")
        return self._with_order(df, columns)

    def payments(self, *columns: str) -> DataFrame:
        return self._with_order(self._table(schemas.FACT_PAYMENTS), columns)

    def order_totals(self, *columns: str) -> DataFrame:
        if "order_id" not in columns or not _intersect_columns(
            columns, CUSTOMER_COLUMNS
        ):
            return super().order_totals(*columns)
        # Join order IDs last to keep them out of the customer join's shuffle.
        df = super().order_totals(
            "order_key", *_exclude_columns(columns, ["order_key", "order_id"])
        )
        ids_df = self.orders("order_key", "order_id").withColumn(
            "order_id", pack_id("order_id")
        )
        joined_df = df.join(ids_df, "order_key").withColumn(
            "order_id", unpack_id("order_id")
        )
        return joined_df.select(*columns)

    def _order_children(self, feed: Feed) -> DataFrame:
        return self._table(
            schemas.FACT_PAYMENTS if feed is PAYMENTS else schemas.FACT_ITEMS
        )

    def _with_order(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if missing := _missing_columns(df, columns, ORDER_COLUMNS):
            df = lookup_join(df, self.orders("order_key", *missing), "order_key")
        return df.select(*columns)

    def _table(self, table: schemas.StarTable) -> DataFrame:
        return self._warehouse.read(table.name)


class ChangedOrdersMart(StoredMart):
    """A stored mart with facts filtered to orders that have new fact rows after a given run."""

    def __init__(self, lake: Lake, after_run_no: int):
        super().__init__(lake)
        changed_keys_df = union_all(
            self._warehouse.read(table.name)
            .filter(f"run_no > {after_run_no}")
            .select("order_key")
            for table in schemas.FACTS
        )
        self._order_keys = materialize(changed_keys_df.distinct(), "changed-orders")

    def _table(self, table: schemas.StarTable) -> DataFrame:
        df = super()._table(table)
        return df.join(self._order_keys, "order_key") if table in schemas.FACTS else df


def open_mart(spark: SparkSession, location: str) -> Mart:
    """Open the stored warehouse at `location`, or derive a mart from raw tables if none exists."""
    lake = Lake(spark, location)
    return (
        StoredMart(lake)
        if lake.warehouse.version()
        else DerivedMart(RawTables(spark, location))
    )


def _with_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {column: f"{prefix}_{column}" for column in LOCATION_COLUMNS}
    )


def _intersect_columns(columns: Collection[str], allowed: Collection[str]) -> list[str]:
    return [column for column in columns if column in allowed]


def _exclude_columns(columns: Collection[str], excluded: Collection[str]) -> list[str]:
    return [column for column in columns if column not in excluded]


def _missing_columns(
    df: DataFrame, columns: Collection[str], available: Collection[str]
) -> list[str]:
    return _exclude_columns(_intersect_columns(columns, available), df.columns)


def _select(
    df: DataFrame, table: schemas.StarTable, columns: Sequence[str]
) -> DataFrame:
    """Select `columns`, generating and materializing a stable surrogate key if requested."""
    if table.surrogate_key not in columns:
        return df.select(*columns)
    return materialize(
        with_surrogate_key(df, table.surrogate_key).select(*columns), table.name
    )

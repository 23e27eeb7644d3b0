"""Entry points for reading and querying the data model's tables at a given location.

`location` is a lake or a directory of raw tables. Published tables are read from storage;
everything else is derived from the raw tables on the fly.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas
from ordermart.plans import documents, serving
from ordermart.plans.mart import open_mart
from ordermart.plans.reports import REPORTS
from ordermart.plans.serving import RevenueSlice
from ordermart.sources.lake import Lake

# Default dashboard filters: the largest market, the peak month and the flagship seller.
DEFAULT_STATE = "SP"
DEFAULT_SELLER_ID = "7c1e5a90d34b48f2a6e0b95d1f38c274"
DASHBOARD_SLICES = {
    "all": RevenueSlice(),
    "state": RevenueSlice(state=DEFAULT_STATE),
    "month": RevenueSlice(year=2023, month=11),
}


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the date dimension covering the orders' date range."""
    return open_mart(spark, location).calendar()


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer dimension with region and surrogate key."""
    return open_mart(spark, location).dimension(schemas.DIM_CUSTOMERS)


def dim_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Return the seller dimension with region and surrogate key."""
    return open_mart(spark, location).dimension(schemas.DIM_SELLERS)


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the product dimension with English category, volume and surrogate key."""
    return open_mart(spark, location).dimension(schemas.DIM_PRODUCTS)


def fact_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the order fact table with `customer_id` added."""
    columns = _insert_after(schemas.FACT_ORDERS.columns, "customer_key", "customer_id")
    return open_mart(spark, location).orders(*columns)


def fact_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the item fact table with `product_id` and `seller_id` added."""
    columns = _insert_after(
        schemas.FACT_ITEMS.columns, "seller_key", "product_id", "seller_id"
    )
    return open_mart(spark, location).items(*columns)


def fact_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return the payment fact table."""
    return open_mart(spark, location).payments(*schemas.FACT_PAYMENTS.columns)


def revenue_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly payment revenue by customer state."""
    return _read_or_build_report(spark, location, "revenue_by_state")


def top_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return order count, revenue, average price and total freight per translated category."""
    return _read_or_build_report(spark, location, "top_categories")


def seller_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return order count, item count, revenue and revenue share per seller with sales."""
    return _read_or_build_report(spark, location, "seller_performance")


def order_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return one document per order: customer location, purchase date, payment and item totals."""
    snapshot = Lake(spark, location).documents.snapshot()
    if snapshot.version:
        return snapshot.read(schemas.DOCUMENTS_TABLE)
    return documents.order_documents(open_mart(spark, location))


def order_documents_fan_out(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's correct totals alongside the legacy export's inflated totals."""
    return documents.fan_out_comparison(open_mart(spark, location))


def order_documents_capped(
    spark: SparkSession, location: str, limit: int = 50_000
) -> DataFrame:
    """Return a deterministic subset of at most `limit` order documents."""
    return serving.first_documents(order_documents(spark, location), limit)


def orders_by_state(
    spark: SparkSession, location: str, state: str = DEFAULT_STATE, limit: int = 20
) -> DataFrame:
    """Return the first `limit` orders by order ID for a customer state."""
    return serving.orders_by_state(order_documents(spark, location), state, limit)


def search_documents(
    spark: SparkSession,
    location: str,
    field: str = "customer_city",
    text: str = "PORTO, Ribeirão",
) -> DataFrame:
    """Return order documents whose `field` contains any word in `text`, ignoring case."""
    return serving.search_documents(order_documents(spark, location), field, text)


def top_n_categories(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """Return the top `n` categories by revenue."""
    return serving.top_n_categories(top_categories(spark, location), n)


def seller_lookup(
    spark: SparkSession, location: str, seller_id: str = DEFAULT_SELLER_ID
) -> DataFrame:
    """Return the performance metrics for one seller."""
    return serving.seller_lookup(seller_performance(spark, location), seller_id)


def seller_ranking(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    """Return the top `n` sellers ranked by revenue."""
    return serving.seller_ranking(seller_performance(spark, location), n)


def monthly_state_revenue(
    spark: SparkSession, location: str, slices: Mapping[str, RevenueSlice] | None = None
) -> DataFrame:
    """Return named slices of monthly revenue for the dashboard, each numbered in report order."""
    return serving.revenue_slices(
        revenue_by_state(spark, location), slices or DASHBOARD_SLICES
    )


def _read_or_build_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    snapshot = Lake(spark, location).reports.snapshot()
    return (
        snapshot.read(name)
        if snapshot.version
        else REPORTS[name](open_mart(spark, location))
    )


def _insert_after(columns: list[str], after: str, *new_columns: str) -> list[str]:
    position = columns.index(after) + 1
    return [*columns[:position], *new_columns, *columns[position:]]

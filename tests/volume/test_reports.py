import pytest

from ordermart import schemas
from ordermart.definitions import definition
from ordermart.plans.mart import StoredMart
from ordermart.plans.reports import REPORTS
from ordermart.sources.lake import Lake
from tests.support import assert_matches_sql, recorded_scans
from tests.volume.support import shuffled_bytes, populate_table

NUM_SALES = 40_000


@pytest.mark.parametrize("name", REPORTS)
def test_stored_orders_are_counted_without_scanning_order_id(
    spark, messy, messy_lake, name
):
    with recorded_scans(spark) as scans:
        assert_matches_sql(
            REPORTS[name](StoredMart(messy_lake)), definition(name), messy
        )
    assert scans and not [scan for scan, _ in scans if "order_id" in scan]


@pytest.fixture(scope="module")
def many_sales(spark, tmp_path_factory):
    """Build a mart with one customer, seller and product, and one item and payment per order."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("sales")))
    one_row_df = spark.range(1)
    sales_df = spark.range(1, NUM_SALES + 1, numPartitions=2)
    price, freight = (f"pmod(hash(id, {seed}), 1000000) / 100" for seed in (1, 2))
    amounts = {
        "price": price,
        "freight_value": freight,
        "total_value": f"{price} + {freight}",
    }
    foreign_keys = {"order_key": "id", "product_key": "1", "seller_key": "1"}
    populate_table(
        lake, schemas.DIM_DATE, one_row_df, date_id="1", full_date="DATE '2024-01-01'"
    )
    populate_table(
        lake, schemas.DIM_CUSTOMERS, one_row_df, customer_key="1", state="'SP'"
    )
    populate_table(lake, schemas.DIM_SELLERS, one_row_df, seller_key="1")
    populate_table(
        lake,
        schemas.DIM_PRODUCTS,
        one_row_df,
        product_key="1",
        category_name_en="'toys'",
    )
    populate_table(
        lake,
        schemas.FACT_ORDERS,
        sales_df,
        order_key="id",
        customer_key="1",
        purchase_date_key="1",
    )
    populate_table(lake, schemas.FACT_ITEMS, sales_df, **foreign_keys, **amounts)
    populate_table(
        lake, schemas.FACT_PAYMENTS, sales_df, order_key="id", payment_value=price
    )
    return StoredMart(lake)


@pytest.mark.parametrize(
    ("name", "bytes_per_sale"),
    [("revenue_by_state", 35), ("top_categories", 38), ("seller_performance", 12)],
)
def test_amounts_are_not_shuffled_to_count_orders(
    spark, many_sales, name, bytes_per_sale
):
    shuffle_size = shuffled_bytes(spark, lambda: REPORTS[name](many_sales).collect())
    assert shuffle_size / NUM_SALES < bytes_per_sale

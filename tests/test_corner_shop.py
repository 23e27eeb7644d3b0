"""End-to-end tests from CSV ingestion to bulk export, checked against hand-computed results."""

import json
from datetime import date
from pathlib import Path

from ordermart.feeds import CUSTOMERS, FEEDS, ITEMS
from ordermart.jobs.export import BULK_FILES
from ordermart.plans import queries
from ordermart.plans.documents import order_documents
from ordermart.plans.mart import StoredMart
from ordermart.plans.serving import RevenueSlice
from tests.support import rows


def as_text(df):
    return [
        "|".join("-" if value is None else str(value) for value in row)
        for row in rows(df)
    ]


def test_staging_deduplication_keeps_first_record_in_file(corner_lake):
    staged = corner_lake.staged_tables()
    assert [staged[feed].count() for feed in FEEDS] == [6, 6, 6, 3, 3, 3, 2]
    customers = staged[CUSTOMERS]
    items = staged[ITEMS]
    assert rows(customers.filter("customer_id = 'c1'"), "customer_state") == [("SP",)]
    assert rows(items.filter("order_id = 'o2'"), "product_id") == [("p1",)]


def test_date_dimension(corner_lake):
    date_rows = rows(corner_lake.warehouse.read("dim_date").drop("run_no"))
    assert len(date_rows) == 41
    assert date_rows[0][:2] == (20170101, date(2017, 1, 1))
    assert date_rows[0][2:] == (2017, 1, 1, "January  ", 52, 1, 0, "Sunday   ", True)
    assert date_rows[-1][1] == date(2017, 2, 10)


def test_seller_region_mapping_covers_fewer_states(corner_lake):
    read_table = corner_lake.warehouse.read
    assert as_text(read_table("dim_customers").select("state", "region")) == [
        "AC|Other",
        "DF|Central-West",
        "SP|Southeast",
    ]
    assert as_text(read_table("dim_sellers").select("state", "region")) == [
        "DF|Other",
        "PR|South",
        "SP|Southeast",
    ]


def test_product_dimension(corner_lake):
    products = corner_lake.warehouse.read("dim_products")
    assert as_text(
        products.select("product_id", "category_name_en", "weight_g", "volume_cm3")
    ) == [
        "p1|books|500.00|1000.00",
        "p2|games|250.51|1.95",
        "p3|-|100.00|-",
    ]


def test_reports(corner_lake):
    read_report = corner_lake.reports.read
    assert as_text(read_report("revenue_by_state")) == [
        "DF|2017|2|February |1|99.00|99.000000",
        "SP|2017|1|January  |2|195.00|65.000000",
    ]
    assert as_text(read_report("top_categories")) == [
        "books|2|110.00|65.000000|10.00",
        "games|1|55.00|50.000000|5.00",
    ]
    assert as_text(read_report("seller_performance")) == [
        "s1|campinas|SP|2|2|130.00|10.00|65.000000|65.0000",
        "s2|brasilia|DF|2|2|70.00|7.00|35.000000|35.0000",
    ]


def test_documents_with_and_without_fan_out(corner_lake):
    unaffected_rows = [
        "o2|delivered|SP|são paulo|2017-01-15|30.00|-",
        "o3|delivered|DF|brasilia|2017-02-01|99.00|22.00",
        "o4|canceled|AC|rio branco|2017-02-03|-|-",
        "o6|created|DF|brasilia|-|10.00|-",
    ]
    first_row_prefix = "o1|delivered|SP|são paulo|2017-01-01"
    stored_df = corner_lake.documents.read("order_documents")
    assert as_text(stored_df) == [f"{first_row_prefix}|165.00|165.00", *unaffected_rows]
    legacy_df = order_documents(StoredMart(corner_lake), fan_out=True)
    assert as_text(legacy_df) == [f"{first_row_prefix}|330.00|330.00", *unaffected_rows]


def test_bulk_files(corner_lake):
    (folder,) = corner_lake.documents.snapshot().paths(BULK_FILES)
    lines = [
        json.loads(line)
        for file in Path(folder).glob("part-*")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert len(lines) == 10
    assert lines[lines.index({"index": {"_index": "orders", "_id": "o6"}}) + 1] == {
        "order_id": "o6",
        "order_status": "created",
        "customer_state": "DF",
        "customer_city": "brasilia",
        "purchase_date": None,
        "total_payment": "10.00",
        "total_item_value": None,
    }


def test_lookup_queries_apply_parameters(spark, corner_lake):
    root = corner_lake.root
    assert rows(
        queries.orders_by_state(spark, root, "DF", 1), "row_no", "order_id"
    ) == [(1, "o3")]
    assert queries.orders_by_state(spark, root, "df").isEmpty()
    assert rows(queries.seller_lookup(spark, root, "s2"), "revenue_share_pct") == [
        (35,)
    ]
    assert rows(queries.top_n_categories(spark, root, 1), "category") == [("books",)]
    assert rows(queries.order_documents_capped(spark, root, 2), "order_id") == [
        ("o1",),
        ("o2",),
    ]
    assert rows(
        queries.search_documents(spark, root, text="BRANCO; sao"), "order_id"
    ) == [("o4",)]
    assert queries.search_documents(spark, root, text=" ,").isEmpty()
    february_df = queries.monthly_state_revenue(
        spark, root, {"february": RevenueSlice(month=2)}
    )
    assert rows(february_df, "slice_name", "row_no", "state") == [("february", 1, "DF")]

"""Tests for physical plan properties that affect performance on a large cluster."""

import os
import re
from datetime import datetime

import pytest

from ordermart.feeds import ITEMS, ORDERS, SELLERS, TRANSLATIONS
from ordermart.jobs.staging import extend_staging, rebuild_staging
from ordermart.plans.facts import with_calendar_keys
from ordermart.plans.staging import stage
from ordermart.registry import QUERIES
from ordermart.sources.lake import RawTables
from tests.shops import write_raw_file
from tests.support import executed_plan, raw, recorded_scans, rows, settings

LAZY_QUERIES = [
    "revenue_by_state",
    "top_categories",
    "order_documents",
    "check_domains",
    "check_foreign_keys",
    "late_arrival_report",
    "revenue_rollup",
    "top_products_per_category",
    "buyer_cohort_retention",
]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, messy, name):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast", physical_plan(QUERIES[name](spark, messy))
    )


def test_staging_shuffles_once_after_map_side_deduplication(spark, messy):
    plan = physical_plan(stage(RawTables(spark, messy)[ITEMS], ITEMS))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_calendar_date_range_reuses_orders_exchange(spark, messy):
    assert "ReusedExchange" in executed_plan(QUERIES["revenue_by_state"](spark, messy))


def test_document_pagination_pushes_order_id_filter_to_child_scans(spark, messy):
    plan = physical_plan(QUERIES["orders_by_state"](spark, messy, limit=3))
    for table in ("raw_order_items", "raw_order_payments"):
        (scan,) = find_scans(plan, table)
        assert "LessThanOrEqual(order_id," in scan


def test_staging_and_quarantine_scan_feed_once(spark, lake, messy):
    items = RawTables(spark, messy)[ITEMS]
    with recorded_scans(spark) as scans:
        rebuild_staging({ITEMS: items}, lake)
    assert [count for scan, count in scans if ITEMS.raw_table in scan] == [
        items.count()
    ]


@pytest.mark.parametrize("name", ["order_documents", "seller_performance"])
def test_translations_are_not_scanned_when_unused(spark, messy, name):
    with recorded_scans(spark) as scans:
        QUERIES[name](spark, messy).collect()
    assert scans and not [scan for scan, _ in scans if TRANSLATIONS.raw_table in scan]


def test_calendar_join_does_not_force_broadcast(messy_lake):
    orders = messy_lake.staged_tables()[ORDERS]
    calendar = messy_lake.warehouse.read("dim_date")
    assert "Broadcast" not in physical_plan(with_calendar_keys(orders, calendar))


def test_incremental_staging_skips_already_loaded_files(spark, lake, tmp_path):
    for day in (1, 2, 3):
        path = tmp_path / "raw_sellers.parquet" / f"{day}.parquet"
        write_raw_file(
            path, SELLERS, [(f"s{day}", None, None, None, datetime(2024, 1, day))]
        )
        os.utime(path, (day, day))
        with recorded_scans(spark) as scans:
            extend_staging({SELLERS: RawTables(spark, str(tmp_path))[SELLERS]}, lake)
        assert [
            count for scan, count in scans if "raw_sellers" in scan and "_city" in scan
        ] == [1]
    assert rows(lake.staged_tables()[SELLERS], "seller_id") == [
        ("s1",),
        ("s2",),
        ("s3",),
    ]


def test_incremental_staging_detects_new_loads_without_input_files(spark, lake):
    for loads in ([[("s1",)]], [[("s1",)], [("s2",)]]):
        extend_staging({SELLERS: raw(spark, SELLERS, *loads)}, lake)
    assert rows(lake.staged_tables()[SELLERS], "seller_id") == [("s1",), ("s2",)]


def test_warehouse_query_prunes_unused_tables_and_columns(spark, messy_lake):
    plan = physical_plan(QUERIES["payment_mix_by_month"](spark, messy_lake.root))
    assert not find_scans(plan, "dim_customers")
    (scan,) = find_scans(plan, "fact_orders")
    assert scan.endswith("struct<order_key:bigint,purchase_date_key:int>")

"""Reconcile totals across queries and check quality reports against hand-computed results."""

from decimal import Decimal

import pytest

from ordermart.feeds import CUSTOMERS, ITEMS, PAYMENTS, PRODUCTS, TRANSLATIONS
from ordermart.jobs.staging import reconcile_row_counts
from ordermart.plans.mart import DerivedMart
from ordermart.quality import checks, history, spelling
from ordermart.registry import QUERIES
from ordermart.sources.lake import RawTables
from tests.support import raw, rows


@pytest.fixture
def query(spark, messy_lake):
    return lambda name: QUERIES[name](spark, messy_lake.root)


def total(df, column):
    return df.selectExpr(f"sum({column})").first()[0]


def monthly_totals(df, column, year_expr="year", month_expr="month"):
    amounts = df.selectExpr(
        f"{year_expr} AS y", f"{month_expr} AS m", f"{column} AS amount"
    )
    return [row for row in rows(amounts.groupBy("y", "m").sum("amount")) if row[2]]


def test_daily_trend_and_payment_mix_match_monthly_revenue(query):
    expected = monthly_totals(query("revenue_by_state"), "total_revenue")
    daily_df = query("daily_revenue_trend")
    assert len(expected) > 12
    assert (
        monthly_totals(daily_df, "revenue", "year(full_date)", "month(full_date)")
        == expected
    )
    assert monthly_totals(query("payment_mix_by_month"), "total_revenue") == expected


def test_translated_and_untranslated_revenue_sum_to_line_totals(query):
    reports = map(query, ("top_categories", "untranslated_category_revenue"))
    expected = total(query("fact_order_items"), "total_value")
    assert sum(total(report, "total_revenue") for report in reports) == expected


def test_order_differences_sum_to_payments_minus_item_totals(query):
    paid = total(query("fact_payments"), "payment_value")
    owed = total(query("fact_order_items"), "total_value")
    assert total(query("order_payment_reconciliation"), "difference") == paid - owed


def test_duplicate_key_counts_match_dropped_duplicates(spark, messy, messy_lake):
    duplicates = QUERIES["check_unique_keys"](spark, messy).selectExpr(
        "feed", "row_count - 1 AS n"
    )
    row_counts = reconcile_row_counts(RawTables(spark, messy), messy_lake).filter(
        "repeat_rows > 0"
    )
    assert rows(duplicates.groupBy("feed").sum()) == rows(
        row_counts, "feed", "repeat_rows"
    )


@pytest.mark.parametrize(
    ("report", "feed", "measure"),
    [
        ("revenue_by_state", PAYMENTS, "payment_value"),
        ("top_categories", ITEMS, "try_cast(price + freight_value AS decimal(10,2))"),
        ("seller_performance", ITEMS, "price"),
    ],
)
def test_revenue_bridge_reconciles_staging_with_reports(
    query, messy_lake, report, feed, measure
):
    bridge = query("revenue_bridge").filter(f"report = '{report}'")
    reported = total(bridge.filter("fate = 'reported'"), "amount")
    assert reported == total(query(report), "total_revenue")
    staged = rows(messy_lake.staged_tables()[feed], "count(*)", f"sum({measure})")
    assert rows(bridge, "sum(row_count)", "sum(amount)") == staged


def test_revenue_bridge_edge_cases(spark, corner_lake):
    assert rows(QUERIES["revenue_bridge"](spark, corner_lake.root)) == [
        ("revenue_by_state", "no_order", 1, Decimal(44)),
        ("revenue_by_state", "no_purchase_date", 1, Decimal(10)),
        ("revenue_by_state", "reported", 4, Decimal(294)),
        ("seller_performance", "no_order", 1, Decimal(40)),
        ("seller_performance", "no_product", 1, Decimal(70)),
        ("seller_performance", "reported", 4, Decimal(200)),
        ("top_categories", "no_order", 1, Decimal(44)),
        ("top_categories", "no_product", 1, Decimal(77)),
        ("top_categories", "no_translation", 1, Decimal(22)),
        ("top_categories", "reported", 3, Decimal(165)),
    ]


def test_suggests_category_spelling_corrections(spark):
    # The misspellings are synthetic test data.
    names = [
        "cestos de feira",
        "cestos de feira",
        "Cesto-de-feira ",
        "cestas_da_feira",
        "livros",
    ]
    products = raw(spark, PRODUCTS, [(f"p{n}", name) for n, name in enumerate(names)])
    translations = raw(
        spark, TRANSLATIONS, [("cestos_de_feira", "baskets"), ("livros", "books")]
    )
    mart = DerivedMart({PRODUCTS: products, TRANSLATIONS: translations})
    assert rows(spelling.suggest_category_corrections(mart)) == [
        ("Cesto-de-feira ", "cestos_de_feira", "baskets", 1, 1),
        ("cestos de feira", "cestos_de_feira", "baskets", 0, 2),
    ]


def test_record_is_lost_only_if_no_valid_version_exists(spark):
    first_load = [
        ("mended", "1", "card", "1", "1,5"),
        ("lost", "01", "card", "one", "5"),
    ]
    payments = raw(spark, PAYMENTS, first_load, [("mended", "01", "card", "1", "1.5")])
    lost_df = checks.lost_records({PAYMENTS: payments})
    assert rows(lost_df, "feed", "record_id", "record_number") == [
        ("order_payments", "lost", 1)
    ]


def test_only_changed_dimension_values_are_stale(spark):
    initial = [("moved", "u", "1", "recife", "PE"), ("stayed", "u", "1", "natal", "RN")]
    customers = raw(
        spark, CUSTOMERS, initial, [("moved", "u", "1", "olinda", "PE"), initial[1]]
    )
    [stale_row] = rows(history.find_stale_dimension_values(customers, CUSTOMERS))
    assert stale_row[:5] == ("customers", "moved", "customer_city", "recife", "olinda")

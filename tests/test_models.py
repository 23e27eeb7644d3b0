"""Test holdout accuracy on generated data and output validity on dirty, edge-case and empty data."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from ordermart.definitions import build_standalone_query
from ordermart.feeds import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from ordermart.models import categories, queries
from ordermart.models.forecast import forecast_revenue
from ordermart.sources.literals import literal_rows
from tests.shops import LOAD_TIMES, generate_dirty_shop, write_raw_tables
from tests.support import data_folder, sort_rows, rows, run_sql

CUTOFF = f"DATE '{queries.PURCHASE_CUTOFF}'"

# Model name -> (prediction column, validity check, reference SQL for all other columns).
OUTPUTS = {
    "buyer_segments": (
        "segment",
        lambda segment: 0 <= segment < 5,
        """SELECT customer_unique_id, recency_days, order_count, total_paid
           FROM buyer_lifetime_value""",
    ),
    "late_delivery_risk": (
        "late_probability",
        lambda risk: 0 <= risk <= 1,
        f"""SELECT order_id, delivery_delay_days > 0
            FROM order_details WHERE purchase_date >= {CUTOFF}""",
    ),
    "freight_estimate": (
        "predicted_freight",
        lambda freight: 0 <= freight < math.inf,
        f"""SELECT order_id, order_item_id, freight_value
            FROM item_rows JOIN order_details USING (order_id) WHERE purchase_date >= {CUTOFF}""",
    ),
    "product_category_suggestion": (
        "suggested_category",
        bool,
        f"""SELECT product_id, product_category_name FROM stage_products
            WHERE ifnull(product_category_name, '') = '' OR product_id NOT IN (
                SELECT product_id FROM valid_products
                WHERE loaded_at < '{queries.CATALOG_CUTOFF}')""",
    ),
    "state_revenue_forecast": (
        "forecast_revenue",
        lambda revenue: 0 <= revenue < math.inf,
        """SELECT state, year, month, ifnull(total_revenue, 0)
           FROM (SELECT DISTINCT state, 2023 AS year, unnest([10, 11, 12]) AS month
                 FROM revenue_by_state r WHERE state IS NOT NULL AND (r.year, r.month) < (2023, 10))
           LEFT JOIN revenue_by_state USING (state, year, month)""",
    ),
}


@pytest.fixture(scope="module")
def large():
    return data_folder("sf0.1")


def run_reference_sql(sql, folder):
    return sort_rows(run_sql(build_standalone_query(sql), folder))


def purchases(folder):
    """Return the products each buyer purchased before the cutoff, and on or after it."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = f"""SELECT customer_unique_id, product_id, purchase_date < {CUTOFF}
              FROM item_rows JOIN buyer_orders USING (order_id)"""
    for buyer, product, is_before_cutoff in run_reference_sql(sql, folder):
        (train if is_before_cutoff else holdout)[buyer].add(product)
    return train, holdout


def checked_recommendations(spark, folder, train, n=5):
    recs = defaultdict(list)
    for buyer, rank, product in rows(
        queries.product_recommendations(spark, folder, n=n)
    ):
        recs[buyer].append(product)
        assert rank == len(recs[buyer])
    catalog = set().union(*train.values())
    assert set(recs) <= set(train)
    for buyer, purchased in train.items():
        valid = set(recs[buyer]) & catalog
        assert (
            len(recs[buyer])
            == len(valid - purchased)
            == min(n, len(catalog) - len(purchased))
        )
    return recs


@pytest.mark.parametrize("shop", ["messy", "empty"])
@pytest.mark.parametrize("name", OUTPUTS)
def test_every_row_has_valid_prediction(spark, request, name, shop):
    folder = request.getfixturevalue(shop)
    column, is_valid, sql = OUTPUTS[name]
    result = getattr(queries, name)(spark, folder)
    assert rows(result.drop(column)) == run_reference_sql(sql, folder)
    assert all(is_valid(value) for (value,) in rows(result, column))


@pytest.mark.parametrize(("shop", "n"), [("messy", 5), ("messy", 25), ("empty", 5)])
def test_returns_n_recommendations_unless_catalog_is_exhausted(spark, request, shop, n):
    folder = request.getfixturevalue(shop)
    checked_recommendations(spark, folder, purchases(folder)[0], n)


@pytest.mark.parametrize(
    "name", ["late_delivery_risk", "freight_estimate", "state_revenue_forecast"]
)
def test_holdout_labels_do_not_leak_into_predictions(spark, messy, tmp_path, name):
    holdout_ids = {
        row[0] for row in run_reference_sql(OUTPUTS["late_delivery_risk"][2], messy)
    }
    label_overrides = {
        ORDERS: (6, "2024-02-15"),
        ITEMS: (6, "777"),
        PAYMENTS: (4, "777"),
    }
    invalid = {
        value
        for (value,) in run_reference_sql("SELECT bad_value FROM invalid_values", messy)
    }
    shop = generate_dirty_shop()
    for feed, (col_index, label) in label_overrides.items():
        shop[feed] = [
            (
                (*row[:col_index], label, *row[col_index + 1 :])
                if row[0] in holdout_ids and row[col_index] not in invalid
                else row
            )
            for row in shop[feed]
        ]
    column = OUTPUTS[name][0]
    predictions = [
        [value for (value,) in rows(getattr(queries, name)(spark, folder), column)]
        for folder in (messy, write_raw_tables(tmp_path, shop))
    ]
    assert predictions[0] == pytest.approx(predictions[1])


@pytest.mark.parametrize("day", [date(2016, 1, 1), date(2017, 1, 12), date(2017, 2, 1)])
def test_models_handle_zero_one_or_two_training_orders(spark, corner_lake, day):
    for name in ("late_delivery_risk", "freight_estimate", "state_revenue_forecast"):
        column, is_valid, _ = OUTPUTS[name]
        predictions = rows(getattr(queries, name)(spark, corner_lake.root, day), column)
        assert all(is_valid(value) for (value,) in predictions)
        assert day.year == 2017 or set(predictions) <= {(0,)}


def test_models_handle_fewer_buyers_than_segments_and_no_category_labels(
    spark, corner_lake
):
    assert rows(queries.buyer_segments(spark, corner_lake.root), "segment") == [
        (0,),
        (1,),
    ]
    suggestions = queries.product_category_suggestion(spark, corner_lake.root)
    assert rows(suggestions, "suggested_category") == [(None,)] * 3


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, scale):
    buyers = queries.buyer_segments(spark, data_folder(scale)).toPandas()
    spend = buyers.total_paid.astype(float).clip(lower=0)
    features = np.column_stack(
        [buyers.recency_days, np.log(buyers.order_count), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [features[buyers.segment == label].mean(axis=0) for label in range(5)]
    )
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == buyers.segment).mean() >= 0.97


def test_late_delivery_risk_meets_auc_threshold(spark, large):
    orders = queries.late_delivery_risk(spark, large).dropna().toPandas()
    num_late = orders.is_late.sum()
    rank_sum = orders.late_probability.rank()[orders.is_late].sum()
    roc_auc = (rank_sum - num_late * (num_late + 1) / 2) / (
        num_late * (len(orders) - num_late)
    )
    assert roc_auc >= 0.65


def test_freight_estimate_beats_median_baseline(spark, large):
    ((median,),) = run_reference_sql(
        f"""SELECT median(freight_value::DOUBLE) FROM item_rows JOIN order_details USING (order_id)
            WHERE purchase_date < {CUTOFF}""",
        large,
    )
    mae_ratio = f"avg(abs(freight_value - predicted_freight)) / avg(abs(freight_value - {median}D))"
    ((relative_error,),) = rows(queries.freight_estimate(spark, large), mae_ratio)
    assert relative_error <= 0.75


def test_category_suggestions_meet_accuracy_threshold(spark, large):
    labeled_df = queries.product_category_suggestion(spark, large).where(
        "actual_category != ''"
    )
    ((accuracy,),) = rows(labeled_df, "avg(int(actual_category = suggested_category))")
    assert accuracy >= 0.5


def test_category_suggestions_are_independent_of_page_size(spark, messy, monkeypatch):
    expected = rows(queries.product_category_suggestion(spark, messy))
    monkeypatch.setattr(categories, "PAGE_SIZE", 1)
    assert rows(queries.product_category_suggestion(spark, messy)) == expected


def test_recommendations_beat_popularity_baseline(spark, large):
    train, holdout = purchases(large)
    recs = checked_recommendations(spark, large, train)
    popularity = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranking = sorted(popularity, key=lambda product: (-popularity[product], product))
    hits = baseline_hits = 0
    for buyer, purchased in train.items():
        best_sellers = islice(
            (product for product in ranking if product not in purchased), 5
        )
        hits += not holdout[buyer].isdisjoint(recs[buyer])
        baseline_hits += not holdout[buyer].isdisjoint(best_sellers)
    assert hits >= 1.3 * baseline_hits


def test_forecast_beats_historical_mean_baseline(spark, large):
    history_sql = (
        "FROM revenue_by_state WHERE state IS NOT NULL AND (year, month) < (2023, 10)"
    )
    num_months_sql = f"(SELECT 2023 * 12 + 10 - min(year * 12 + month) {history_sql})"
    mean_sql = f"ifnull(sum(total_revenue), 0) / {num_months_sql}"
    means = dict(
        run_reference_sql(
            f"SELECT state, {mean_sql} {history_sql} GROUP BY state", large
        )
    )
    result = queries.state_revenue_forecast(spark, large)
    forecasts = rows(result, "state", "forecast_revenue", "double(actual_revenue)")
    error = sum(abs(forecast - actual) for _, forecast, actual in forecasts)
    baseline_error = sum(abs(means[state] - actual) for state, _, actual in forecasts)
    assert error <= 0.8 * baseline_error


def test_forecast_captures_full_seasonal_peak(spark):
    history = [
        ("SP", year, month, Decimal(300 if month == 11 else 100))
        for year in range(2015, 2024)
        for month in range(1, 13)
    ]
    schema = "state string, year int, month int, total_revenue decimal(20,2)"
    forecast = forecast_revenue(
        literal_rows(spark, schema, history), queries.PURCHASE_CUTOFF
    )
    predictions = [
        revenue for _, revenue in rows(forecast, "month", "forecast_revenue")
    ]
    assert predictions == pytest.approx([100, 300, 100], rel=0.06)


def write_sales_shop(folder, sales, weights=None):
    """Write raw tables with one order per (buyer, product, day, freight) tuple in `sales`."""
    load_ts, weights = LOAD_TIMES[0], weights or {}
    shop = defaultdict(list, {SELLERS: [("s", None, None, "SP", load_ts)]})
    for n, (buyer, product, day, freight) in enumerate(sales):
        shop[ORDERS].append(
            (f"o{n}", buyer, "new", str(day), None, None, None, str(day), load_ts)
        )
        shop[ITEMS].append(
            (f"o{n}", "1", product, "s", None, "10", str(freight), load_ts)
        )
        shop[CUSTOMERS].append((buyer, buyer, None, None, "SP", load_ts))
        shop[PRODUCTS].append(
            (product, *[None] * 4, weights.get(product), *[None] * 3, load_ts)
        )
    return write_raw_tables(folder, shop)


def test_oldest_purchase_contributes_to_recommendations(spark, tmp_path):
    sales = [("loyal", f"p{n}", date(2023, 1, n + 1), 1) for n in range(30)]
    for buyer in "abc":
        sales += [
            (buyer, "p0", date(2023, 2, 1), 1),
            (buyer, "sequel", date(2023, 2, 2), 1),
        ]
    sales += [(f"passer-by {n}", "best seller", date(2023, 3, 1), 1) for n in range(9)]
    recs = queries.product_recommendations(
        spark, write_sales_shop(tmp_path, sales), n=1
    )
    assert rows(recs.where("customer_unique_id = 'loyal'"), "product_id") == [
        ("sequel",)
    ]


def test_freight_estimate_fits_free_shipping_and_extrapolates_by_weight(
    spark, tmp_path
):
    charges = {"100": 0, "1000": 2, "3000": 8, "9000": 30}
    sales = [
        ("b", grams, date(2023, 1, 1), charge) for grams, charge in charges.items()
    ] * 5
    sales += [("b", grams, date(2023, 11, 1), "") for grams in ("100", "15000")]
    folder = write_sales_shop(
        tmp_path, sales, {grams: grams for _, grams, _, _ in sales}
    )
    (light,), (heavy,) = rows(
        queries.freight_estimate(spark, folder), "predicted_freight"
    )
    assert light < 0.2 and heavy > 31

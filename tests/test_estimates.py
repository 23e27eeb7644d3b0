"""Check that approximate queries match exact results within their error bounds."""

import pytest

from ordermart.analytics.queries import (
    approx_delivery_quantiles,
    approx_distinct_buyers,
)
from ordermart.definitions import build_standalone_query
from tests.support import data_folder, sort_rows, rows, run_sql


@pytest.fixture(params=["sf0.1", "messy", "empty"])
def folder(request):
    name = request.param
    return data_folder(name) if name.startswith("sf") else request.getfixturevalue(name)


def run_reference_sql(sql, folder):
    return sort_rows(run_sql(build_standalone_query(sql), folder))


def assert_last_column_is_close(actual, expected):
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in expected
    ]


def test_distinct_buyers(spark, folder):
    sql = """
        SELECT ifnull(region, 'all'), coalesce(year_month, year::VARCHAR, 'all'),
               count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM buyer_orders)
        GROUP BY CUBE (region), ROLLUP (year, year_month) HAVING count(*) > 0"""
    assert_last_column_is_close(
        rows(approx_distinct_buyers(spark, folder)), run_reference_sql(sql, folder)
    )


def test_delivery_quantiles(spark, folder):
    sql = """
        SELECT state, list_sort(list(date_sub('second', p, d)))
        FROM order_details
        JOIN stage_orders o(order_id, customer, status, p, a, c, d) USING (order_id)
        WHERE d >= p GROUP BY ALL"""
    actual = rows(approx_delivery_quantiles(spark, folder))
    for (state, count, *estimates), (expected_state, durations) in zip(
        actual, run_reference_sql(sql, folder), strict=True
    ):
        assert (state, count) == (expected_state, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, value in enumerate(durations, 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )

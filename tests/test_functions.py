from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.feeds import ORDERS, SELLERS
from ordermart.functions import measures
from ordermart.functions.text import words
from ordermart.plans import dimensions
from ordermart.plans.staging import stage
from tests.support import raw, rows, settings


def evaluate(spark, function, sql_type, *arguments):
    columns = [F.lit(argument).cast(sql_type) for argument in arguments]
    value = spark.range(1).select(function(*columns)).first()[0]
    return str(value) if isinstance(value, Decimal) else value


def calendar(spark, purchased, delivered, estimated):
    order = ("o", "c", "delivered", purchased, None, None, delivered, estimated)
    return dimensions.calendar(stage(raw(spark, ORDERS, [order]), ORDERS))


@pytest.mark.parametrize(
    ("approved", "purchased", "hours"),
    [
        ("2023-01-01 00:00:18", "2023-01-01", "0.01"),
        ("2023-01-01 00:00:17.999999", "2023-01-01", "0.00"),
        ("2023-01-01", "2023-01-01 00:00:18", "-0.01"),
        ("2023-03-12 02:30:00", "2023-03-12 01:00:00", "1.50"),
        ("1900-01-01", "2023-01-01", None),
        ("9999-12-31", "0001-01-01", None),
        (None, "2023-01-01", None),
    ],
)
def test_approval_time(spark, approved, purchased, hours):
    timestamps = (approved, purchased)
    assert (
        evaluate(spark, measures.approval_time_hours, "timestamp_ntz", *timestamps)
        == hours
    )


def test_delivery_delay_counts_calendar_days(spark):
    timestamps = ("2017-01-09 15:00:00", "2017-01-10")
    assert (
        evaluate(spark, measures.delivery_delay_days, "timestamp_ntz", *timestamps)
        == -1
    )


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (measures.product_volume, ("0.50", "0.10", "0.10"), "0.01"),
        (measures.product_volume, ("9999", "9999", "9999"), None),
        (measures.line_total, ("99999999.99", "0.01"), None),
        (measures.line_total, ("1.00", None), None),
        (measures.safe_percent, ("0.01", "20000"), "0.0001"),
        (measures.safe_percent, ("-0.01", "20000"), "-0.0001"),
        (measures.safe_percent, ("5", "0"), None),
        (measures.safe_percent, ("5000", "0.01"), None),
    ],
)
def test_decimal_measures(spark, function, arguments, expected):
    assert evaluate(spark, function, "decimal(10,2)", *arguments) == expected


def test_exact_mean_avoids_floating_point_error(spark):
    amounts = spark.range(20_001).selectExpr(
        "if(id = 0, 99999999.99, 99999999.98) AS amount"
    )
    assert amounts.agg(measures.exact_mean("amount")).first()[0] == Decimal(
        "99999999.980000"
    )


def test_words_tokenizes_unicode_text(spark):
    text = "D'Água-RIO\u00a0sa\u0303o_9\n🚚"
    assert evaluate(spark, words, "string", text) == [
        "d",
        "água",
        "rio",
        "sa\u0303o",
        "9",
    ]


def test_calendar_matches_python_in_timezone_with_skipped_day(spark):
    days = [date(2008, 12, 25) + timedelta(offset) for offset in range(1_500)]
    expected = [
        (int(f"{d:%Y%m%d}"), d, d.year, (d.month + 2) // 3, d.month, f"{d:%B}".ljust(9))
        + (
            d.isocalendar().week,
            d.day,
            d.isoweekday() % 7,
            f"{d:%A}".ljust(9),
            d.weekday() > 4,
        )
        for d in days
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert rows(calendar(spark, str(days[0]), None, str(days[-1]))) == expected


@pytest.mark.parametrize(
    ("purchased", "delivered", "estimated", "days"),
    [
        ("2023-01-05", "2023-01-04", "2023-02-01", 0),
        ("2023-01-05", None, None, 0),
        (None, "2023-01-09", None, 0),
        ("2023-01-05 23:00", "2023-01-05 01:00", None, 1),
        ("0001-01-01", None, "9999-12-31", date.max.toordinal()),
    ],
)
def test_calendar_bounds(spark, purchased, delivered, estimated, days):
    assert calendar(spark, purchased, delivered, estimated).count() == days


def test_region_mapping_can_be_overridden(spark):
    raw_df = raw(spark, SELLERS, [("a", "1", "x", "AC"), ("b", "1", "x", "SP"), ("c",)])
    sellers = dimensions.sellers(stage(raw_df, SELLERS), {"North": ["AC"]})
    assert rows(sellers, "seller_id", "region") == [
        ("a", "North"),
        ("b", "Other"),
        ("c", "Other"),
    ]

"""Tests for staging validation, type casting and deduplication. Malformed values are synthetic."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from ordermart.feeds import CUSTOMERS, ITEMS, PAYMENTS, SELLERS
from ordermart.functions.kinds import DECIMAL, INTEGER, TIMESTAMP, TextType
from ordermart.plans.staging import quarantined_rows, stage
from ordermart.sources.literals import literal_rows
from tests.support import raw, rows, settings

INVALID = "invalid"

CASES = {
    INTEGER: {
        "01": 1,
        "+1": 1,
        " \t-7\r\n": -7,
        "000000000002147483647": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483648", "1.0", "1e2", " ", "+", "1 1"], INVALID),
        **dict.fromkeys(["١", "1\u00a0", "1\x00"], INVALID),
    },
    DECIMAL: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "\v.5 ": Decimal("0.50"),
        "5.": Decimal("5.00"),
        " 1.5E+2\n": Decimal("150.00"),
        "99999999.994": Decimal("99999999.99"),
        "0.00" + "4" + "9" * 60: Decimal("0.00"),
        "0e99": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(["99999999.995", "1e8", "1e2147483647"], INVALID),
        **dict.fromkeys(["12,50", "NaN", "1d", ".", "e1"], INVALID),
    },
    TIMESTAMP: {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01T00:00": datetime(1, 1, 1),
        " 9999-12-31 23:59:59.999999\n": datetime.max,
        "2023-03-12 02:30:00.5": datetime(2023, 3, 12, 2, 30, 0, 500_000),
        "1582-10-10": datetime(1582, 10, 10),
        **dict.fromkeys(["2023-02-29", "0000-01-01"], INVALID),
        **dict.fromkeys(["2018", "2018-1-2", "01/02/2018", "now"], INVALID),
        **{f"2018-01-02{rest}": INVALID for rest in ("T", " 10", " 24:00", "\u2028")},
        **{f"2018-01-02 10:00:{rest}": INVALID for rest in ("60", "00Z", "00.1234567")},
    },
    TextType(2): {"🚚🚚": "🚚🚚", " a": " a", "ab ": INVALID, "a\u0303o": INVALID},
}


def parse(spark, kind, texts):
    input_df = literal_rows(
        spark, "text string", [(text,) for text in texts]
    ).repartition(2)
    valid_df = input_df.filter(kind.accepts("text")).selectExpr(
        "text", kind.typed("text")
    )
    return dict.fromkeys(texts, INVALID) | dict(valid_df.collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.sql_type)
def test_column_types_validate_and_cast_values(spark, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse(spark, kind, CASES[kind]) == CASES[kind]


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("0159.e+- ", min_size=1, max_size=12), min_size=150
    )
)
def test_decimal_parsing_matches_python_decimal(spark, texts):
    def expected_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return INVALID
        if Decimal(text).copy_abs() >= Decimal("99999999.995"):
            return INVALID
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert parse(spark, DECIMAL, texts) == {
        text: expected_decimal(text) for text in texts
    }


def test_deduplication_keeps_earliest_valid_version(spark):
    raw_df = raw(
        spark,
        SELLERS,
        [("s1", "1", "first", "TOO LONG"), ("s2", "9", "first", "SP")],
        [("s1", "2", "corrected", "SP"), ("s2", "1", "moved", "RJ")],
    )
    assert rows(stage(raw_df, SELLERS), "seller_city", "day(loaded_at)") == [
        ("corrected", 2),
        ("first", 1),
    ]


def test_ties_are_broken_by_typed_values_with_nulls_last(spark):
    versions = [
        ("o", "1", "card", None),
        ("o", "01", "card", "10"),
        ("o", "+1", "card", "9"),
    ]
    staged_df = stage(
        raw(spark, PAYMENTS, [*versions, ("o", "1", None, "1")]), PAYMENTS
    )
    assert rows(staged_df, "payment_sequential", "payment_installments") == [(1, 9)]


def test_text_ties_are_broken_by_code_point(spark):
    raw_df = raw(spark, CUSTOMERS, [("c", "\U0001f69a"), ("c", "\uff21")])
    assert rows(stage(raw_df, CUSTOMERS), "customer_unique_id") == [("\uff21",)]


def test_rows_with_null_keys_are_neither_staged_nor_quarantined(spark):
    raw_df = raw(
        spark, ITEMS, [(None, "x"), ("o", None, "p" * 60), ("", "1"), ("o", "")]
    )
    assert rows(stage(raw_df, ITEMS), "order_id") == [("",)]
    assert rows(quarantined_rows(raw_df, ITEMS), "inline(violations)") == [
        ("order_item_id", "", "empty_key")
    ]


def test_quarantine_preserves_raw_row_and_lists_all_violations(spark):
    raw_df = raw(
        spark, ITEMS, [("o", "1.0", "p" * 51, "s", "2018-02-30", "abc", " 1 ")]
    )
    (row,) = quarantined_rows(raw_df, ITEMS).collect()
    assert row[:-1] == tuple(raw_df.first())
    assert [violation.reason for violation in row.violations] == [
        "bad_integer",
        "too_long",
        "bad_timestamp",
        "bad_decimal",
    ]

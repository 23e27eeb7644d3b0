"""Check the feeds against staging and warehouse constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import ITEMS, ORDERS, PAYMENTS, Feed
from ordermart.functions.kinds import INTEGER
from ordermart.operators.constraints import find_foreign_key_violations
from ordermart.operators.joins import union_all
from ordermart.operators.merge import filter_new_rows
from ordermart.plans.facts import DATE_ROLES
from ordermart.plans.mart import Mart
from ordermart.plans.staging import has_key, is_valid, quarantined_rows, typed_rows
from ordermart.sources.lake import Tables

# Identifies a record across feeds. The id comes first because sorts compare that column fastest.
RECORD_KEY_COLUMNS = ("record_id", "record_number", "feed")

# The nine foreign keys by child feed, as (name, parent, SQL for the child's value as a string).
DATE_FOREIGN_KEYS = (
    "purchase_date",
    "approved_date",
    "delivered_date",
    "estimated_date",
)
FOREIGN_KEYS = {
    ORDERS: [
        ("order_customer", "customer", "customer_id"),
        *(
            (name, "day", f"string(date({ts}))")
            for name, ts in zip(DATE_FOREIGN_KEYS, DATE_ROLES.values())
        ),
    ],
    ITEMS: [
        ("item_order", "order", "order_id"),
        ("item_product", "product", "product_id"),
        ("item_seller", "seller", "seller_id"),
    ],
    PAYMENTS: [("payment_order", "order", "order_id")],
}


def find_invalid_values(raw_tables: Tables) -> DataFrame:
    """Return each raw value that would fail a strict load, with its reason and occurrence count."""
    violations_df = union_all(
        quarantined_rows(df, feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.id_column} AS record_id",
            "inline(violations)",
        )
        for feed, df in raw_tables.items()
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("occurrences")
    )


def lost_records(raw_tables: Tables) -> DataFrame:
    """Return the keys that have only invalid versions and must be resent by the source.

    `record_number` is null if the item or payment number itself cannot be parsed.
    """
    invalid_dfs, valid_dfs = [], []
    for feed, df in raw_tables.items():
        invalid_dfs.append(
            quarantined_rows(df, feed).selectExpr(*_raw_key_exprs(feed), "loaded_at")
        )
        valid_dfs.append(
            df.filter(has_key(feed) & is_valid(feed)).selectExpr(*_raw_key_exprs(feed))
        )
    return (
        filter_new_rows(
            union_all(invalid_dfs), union_all(valid_dfs).distinct(), RECORD_KEY_COLUMNS
        )
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.count("*").alias("invalid_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select("feed", "record_id", "record_number", "invalid_rows", "last_loaded_at")
    )


def find_duplicate_keys(raw_tables: Tables) -> DataFrame:
    """Return the duplicate keys. A `version_count` above 1 means that the rows conflict."""
    return union_all(
        _duplicate_keys_for_feed(df, feed) for feed, df in raw_tables.items()
    )


def find_missing_parents(mart: Mart) -> DataFrame:
    """Return staged foreign keys with no parent, for which the warehouse loses a row or date key."""
    children = union_all(
        _unpivot_foreign_keys(mart.staged(feed), fks)
        for feed, fks in FOREIGN_KEYS.items()
    )
    parent_keys = {
        "day": mart.calendar().selectExpr("string(full_date)"),
        "customer": mart.customers("customer_id"),
        "seller": mart.sellers("seller_id"),
        "product": mart.products("product_id"),
        "order": mart.orders("order_id"),
    }
    parents = union_all(
        df.toDF("value").withColumn("parent", F.lit(parent))
        for parent, df in parent_keys.items()
    )
    violations_df = find_foreign_key_violations(
        children, parents, ["value", "parent"], per=["link"]
    )
    return violations_df.selectExpr(
        "link", "value AS missing_value", "row_count AS child_rows"
    )


def _raw_key_exprs(feed: Feed) -> list[str]:
    column = feed.number_column
    number_expr = (
        f"if({INTEGER.accepts(column)}, {INTEGER.typed(column)}, NULL)"
        if column
        else "0"
    )
    exprs = (feed.id_column, number_expr, f"'{feed.name}'")
    return [f"{expr} AS {name}" for expr, name in zip(exprs, RECORD_KEY_COLUMNS)]


def _duplicate_keys_for_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        typed_rows(raw_df, feed)
        .groupBy(
            F.col(feed.id_column).alias("record_id"),
            F.expr(f"{feed.number_column or 0} AS record_number"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*feed.attributes)).alias("version_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("row_count > 1")
        .selectExpr(f"'{feed.name}' AS feed", "*")
    )


def _unpivot_foreign_keys(
    staged_df: DataFrame, foreign_keys: list[tuple[str, str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', '{parent}', {expr}" for name, parent, expr in foreign_keys
    )
    return staged_df.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (link, parent, value)"
    )

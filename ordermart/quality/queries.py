"""Data-quality report entry points. `location` is a lake or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.feeds import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS, TRANSLATIONS
from ordermart.operators.joins import union_all
from ordermart.plans.mart import open_mart
from ordermart.quality import checks, history, reconciliation, spelling
from ordermart.sources.lake import RawTables


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    """Return every raw value that violates a staging type, length or key constraint."""
    return checks.find_invalid_values(RawTables(spark, location))


def lost_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the quarantined keys that have no valid version."""
    return checks.lost_records(RawTables(spark, location))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate natural keys and the number of distinct versions of each."""
    return checks.find_duplicate_keys(RawTables(spark, location))


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged values that violate one of the warehouse's nine foreign keys."""
    return checks.find_missing_parents(open_mart(spark, location))


def stale_order_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return warehouse orders that are stale because a later version was ignored."""
    return history.find_stale_orders(
        RawTables(spark, location)[ORDERS], open_mart(spark, location)
    )


def stale_dimension_values(spark: SparkSession, location: str) -> DataFrame:
    """Return address, product and translation updates that the warehouse ignores."""
    raw_tables = RawTables(spark, location)
    feeds = (CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS)
    return union_all(
        history.find_stale_dimension_values(raw_tables[feed], feed) for feed in feeds
    )


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's statuses with their validity periods."""
    return history.build_status_history(RawTables(spark, location)[ORDERS])


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Report how often parent rows arrive after their children, and by how many days."""
    return history.count_late_arrivals(open_mart(spark, location))


def order_payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders whose payments do not match their item prices plus freight."""
    return reconciliation.find_unbalanced_orders(open_mart(spark, location))


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile staged amounts with reported revenue, broken down by exclusion reason."""
    return reconciliation.revenue_bridge(open_mart(spark, location))


def category_spelling_fixes(spark: SparkSession, location: str) -> DataFrame:
    """Return unknown categories within edit distance 1 of a translated category."""
    return spelling.suggest_category_corrections(open_mart(spark, location))


def untranslated_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return the revenue excluded from the category report because of missing translations."""
    return reconciliation.untranslated_revenue(open_mart(spark, location))

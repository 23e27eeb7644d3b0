"""Entry points for the analytics queries. `location` is a lake or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics import baskets, buyers, fulfilment, revenue
from ordermart.feeds import ORDERS
from ordermart.plans.mart import open_mart
from ordermart.sources.scratch import materialize


def delivery_delay_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Return late delivery rates and delays by customer state and purchase month."""
    return fulfilment.compute_delay_by_state(open_mart(spark, location))


def approx_delivery_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate median, p90 and p99 delivery times per customer state."""
    return fulfilment.estimate_delivery_quantiles(open_mart(spark, location))


def approval_time_by_payment_type(spark: SparkSession, location: str) -> DataFrame:
    """Return exact median, p95 and max approval times by payment type and weekend flag."""
    return fulfilment.compute_approval_times(open_mart(spark, location))


def order_milestone_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly purchase-to-delivery funnel, with counts of out-of-sequence orders."""
    return fulfilment.compute_milestone_funnel(
        open_mart(spark, location).staged(ORDERS)
    )


def seller_shipping_limit_misses(spark: SparkSession, location: str) -> DataFrame:
    """Count each seller's missed shipping deadlines and those followed by a late delivery."""
    return fulfilment.count_shipping_limit_misses(open_mart(spark, location))


def open_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the backlog of undelivered orders by day and region."""
    return fulfilment.compute_open_order_backlog(open_mart(spark, location))


def freight_by_lane(spark: SparkSession, location: str) -> DataFrame:
    """Return freight, price and freight per kg for each seller-to-customer region lane."""
    return fulfilment.compute_freight_by_lane(open_mart(spark, location))


def payment_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue broken down by payment type."""
    return revenue.compute_payment_mix(open_mart(spark, location))


def revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue rolled up by region, state and city, with a grand total."""
    return revenue.rollup(open_mart(spark, location))


def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return daily revenue per region with rolling 7-day and year-to-date totals."""
    return revenue.compute_daily_trend(open_mart(spark, location))


def category_monthly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return revenue.compute_category_growth(open_mart(spark, location))


def top_products_per_category(
    spark: SparkSession, location: str, n: int = 5
) -> DataFrame:
    """Return the top `n` products by revenue in each category."""
    return revenue.get_top_products(open_mart(spark, location), n)


def seller_revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Return all sellers ranked by revenue, with their cumulative share."""
    return revenue.compute_seller_concentration(open_mart(spark, location))


def buyer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly buyer retention for cohorts defined by first purchase month."""
    return buyers.compute_cohort_retention(open_mart(spark, location))


def buyer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """Return each buyer's recency, order count, total spend and spend decile."""
    return buyers.compute_lifetime_value(open_mart(spark, location))


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers by region and period from materialized monthly sketches."""
    sketches = materialize(
        buyers.build_monthly_sketches(open_mart(spark, location)), "buyer-sketches"
    )
    return buyers.estimate_distinct_buyers(sketches)


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Return product pairs bought together in at least two orders."""
    return baskets.find_copurchase_pairs(
        baskets.build_baskets(open_mart(spark, location))
    )


def product_copurchase_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return groups of products connected by repeat co-purchases."""
    return baskets.find_copurchase_groups(
        baskets.build_baskets(open_mart(spark, location))
    )

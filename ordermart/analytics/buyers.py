"""Buyer analytics, keyed by `customer_unique_id` since most checkouts create a new customer id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.measures import zero_if_null
from ordermart.operators.joins import lookup_join
from ordermart.operators.quantiles import cumulative_counts
from ordermart.operators.ranking import scalar_aggregate
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"

# HyperLogLog sketches with 2^14 registers take 16 kB and have a standard error below 1%.
SKETCH_PRECISION = 14


def filter_known_buyers(df: DataFrame) -> DataFrame:
    """Keep rows that have both a non-empty buyer key and a purchase date."""
    return df.filter(f"{BUYER_KEY} != '' AND purchase_date IS NOT NULL")


def compute_cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first purchase month.

    Orders are pre-aggregated by buyer and month, so each window partition has at most one row per
    month.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_later")
    return (
        filter_known_buyers(mart.orders(BUYER_KEY, "purchase_date"))
        .groupBy(
            BUYER_KEY,
            F.expr("year(purchase_date) * 12 + month(purchase_date) - 1 AS month_no"),
        )
        .agg(F.count("*").alias("orders"))
        .withColumn("first_no", F.min("month_no").over(Window.partitionBy(BUYER_KEY)))
        .groupBy(
            F.expr("make_date(first_no div 12, first_no % 12 + 1, 1) AS cohort_month"),
            F.expr("month_no - first_no AS months_later"),
        )
        .agg(F.count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn("retention", F.expr("active_buyers / cohort_size"))
    )


def compute_buyer_totals(mart: Mart) -> DataFrame:
    """Compute each buyer's order count, first and last purchase dates, recency and total spend."""
    totals = materialize(
        filter_known_buyers(
            mart.order_totals(BUYER_KEY, "purchase_date", "total_payment")
        )
        .groupBy(BUYER_KEY)
        .agg(
            F.count("*").alias("order_count"),
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
            zero_if_null(F.sum("total_payment")).alias("total_paid"),
        ),
        "buyers",
    )
    recency = F.datediff(
        scalar_aggregate(totals, F.max("last_purchase_date")), "last_purchase_date"
    )
    return totals.select(
        *totals.columns[:-1], recency.alias("recency_days"), "total_paid"
    )


def compute_lifetime_value(mart: Mart) -> DataFrame:
    """Add each buyer's exact spend decile to `compute_buyer_totals`; ties share a decile."""
    buyers = compute_buyer_totals(mart)
    deciles = cumulative_counts(buyers, "total_paid").selectExpr(
        "total_paid",
        "int(1 + 10 * (rows_up_to - row_count) div rows_up_to_end) AS spend_decile",
    )
    return lookup_join(buyers, deciles, "total_paid").select(
        *buyers.columns, "spend_decile"
    )


def build_monthly_sketches(mart: Mart) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers per region and month, ready to persist."""
    return (
        filter_known_buyers(mart.orders(BUYER_KEY, "customer_region", "purchase_date"))
        .withColumn("month", F.trunc("purchase_date", "month"))
        .groupBy(F.col("customer_region").alias("region"), "month")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(BUYER_KEY, SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into order counts and approximate distinct buyer counts.

    Results are grouped by region (or `all`) and period (month, year or `all`).
    """
    periods = "array(left(string(month), 7), left(string(month), 4), 'all')"
    return (
        sketches.withColumn("region", F.expr("explode(array(region, 'all'))"))
        .withColumn("period", F.expr(f"explode({periods})"))
        .groupBy("region", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )

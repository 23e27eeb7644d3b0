"""Fulfilment metrics: speed and reliability of order approval, shipping and delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.analytics.daily_series import fill_missing_days, region_day_window
from ordermart.functions.dates import is_weekend
from ordermart.functions.measures import safe_divide, seconds_between
from ordermart.operators.quantiles import cumulative_counts, percentile
from ordermart.plans.mart import Mart
from ordermart.plans.reports import with_purchase_month

# Timestamp column for each order milestone, in expected chronological order.
MILESTONES = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def compute_delay_by_state(mart: Mart) -> DataFrame:
    """Compute the late delivery rate and mean and max delay by customer state and purchase month."""
    geo_renames = {"customer_state": "state", "customer_region": "region"}
    orders = mart.orders(*geo_renames, "purchase_date", "delivery_delay_days")
    late_count = F.count_if(F.col("delivery_delay_days") > 0)
    return (
        with_purchase_month(orders)
        .filter("delivery_delay_days IS NOT NULL")
        .withColumnsRenamed(geo_renames)
        .groupBy("state", "year", "month", "region")
        .agg(
            F.count("*").alias("delivered_orders"),
            late_count.alias("late_orders"),
            (late_count / F.count("*")).alias("late_share"),
            F.avg("delivery_delay_days").alias("avg_delay_days"),
            F.max("delivery_delay_days").alias("max_delay_days"),
        )
    )


def estimate_delivery_quantiles(mart: Mart, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, p90 and p99 delivery time per state; rank error is 1 / `accuracy`."""
    purchased_col = MILESTONES["purchased"]
    delivered_col = MILESTONES["delivered"]
    delivery_seconds = seconds_between(F.col(purchased_col), F.col(delivered_col)).cast(
        "bigint"
    )
    return (
        mart.orders("customer_state", purchased_col, delivered_col)
        .filter(f"{delivered_col} >= {purchased_col}")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(delivery_seconds, [0.5, 0.9, 0.99], accuracy).alias(
                "at"
            ),
        )
        .selectExpr(
            "state",
            "order_count",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def compute_approval_times(mart: Mart) -> DataFrame:
    """Compute exact median, p95 and max approval time by first payment type and weekend flag."""
    payments = mart.payments(
        "order_id",
        "payment_sequential",
        "payment_type",
        "purchase_date",
        "approval_time_hours",
    )
    orders = (
        payments.filter("purchase_date IS NOT NULL AND approval_time_hours IS NOT NULL")
        .groupBy(
            "order_id",
            is_weekend(F.col("purchase_date")).alias("is_weekend"),
            F.col("approval_time_hours").alias("hours"),
        )
        .agg(F.min_by("payment_type", "payment_sequential").alias("payment_type"))
    )
    group_cols = ["payment_type", "is_weekend"]
    return (
        cumulative_counts(orders, "hours", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("order_count"),
            F.expr("sum(if(hours < 0, row_count, 0)) AS negative_count"),
            percentile("hours", 50).alias("median_hours"),
            percentile("hours", 95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_milestone_funnel(staged_orders: DataFrame) -> DataFrame:
    """Count the orders that reached each milestone and all earlier ones, by purchase month.

    An order is out of sequence if a milestone is timestamped before any that should precede it.
    """
    timestamp_cols = list(MILESTONES.values())
    milestone_counts = [
        F.expr(f"count({', '.join(timestamp_cols[:step])}) AS {name}")
        for step, name in enumerate(MILESTONES, 1)
    ]
    out_of_sequence = " OR ".join(
        f"{timestamp_cols[index]} < array_max(array({', '.join(timestamp_cols[:index])}))"
        for index in range(1, len(timestamp_cols))
    )
    return (
        with_purchase_month(
            staged_orders.withColumn("purchase_date", F.to_date(timestamp_cols[0]))
        )
        .groupBy("year", "month")
        .agg(
            *milestone_counts,
            F.expr("count_if(order_status = 'canceled') AS canceled"),
            F.expr(f"count_if({out_of_sequence}) AS out_of_sequence"),
        )
    )


def count_shipping_limit_misses(mart: Mart) -> DataFrame:
    """Count each seller's orders shipped after the earliest deadline among that seller's items."""
    shipped_col = MILESTONES["shipped"]
    shipments = (
        mart.items(
            "order_id",
            "seller_id",
            "shipping_limit_date",
            shipped_col,
            "delivery_delay_days",
        )
        .dropna(subset=["shipping_limit_date", shipped_col])
        .groupBy("order_id", "seller_id")
        .agg(
            F.expr(f"bool_or({shipped_col} > shipping_limit_date) AS missed"),
            F.expr("bool_or(delivery_delay_days > 0) AS late"),
        )
    )
    return shipments.groupBy("seller_id").agg(
        F.count("*").alias("shipments"),
        F.count_if("missed").alias("missed_shipments"),
        (F.count_if("missed") / F.count("*")).alias("missed_share"),
        F.expr("count_if(missed AND late) AS missed_and_late"),
    )


def compute_open_order_backlog(mart: Mart) -> DataFrame:
    """Count new, open and overdue orders per day and region, excluding canceled orders.

    To avoid exploding an order into one row per open day, emit a +1 delta when it opens or becomes
    overdue and a -1 delta when it is delivered. Running totals of the deltas give the backlog.
    """
    delivered_col = MILESTONES["delivered"]
    estimated_col = "order_estimated_delivery_date"
    orders = (
        mart.orders(
            "customer_region",
            "order_status",
            "purchase_date",
            delivered_col,
            estimated_col,
        )
        .filter("purchase_date IS NOT NULL AND NOT order_status <=> 'canceled'")
        .selectExpr(
            "customer_region AS region",
            "purchase_date AS opened",
            f"if(date({delivered_col}) < purchase_date, purchase_date, date({delivered_col})) AS closed",
            f"if(date({estimated_col}) < purchase_date, purchase_date, date({estimated_col}) + 1) AS due",
        )
    )
    deltas = orders.selectExpr(
        "region",
        """stack(3,
            opened, 1, 1, 0,
            due, 0, 0, if(closed <= due, 0, 1),
            closed, 0, -1, if(closed > due, -1, 0)) AS (full_date, new, opening, falling_due)""",
    )
    daily_deltas = (
        deltas.filter("full_date IS NOT NULL")
        .groupBy("full_date", "region")
        .agg(*(F.sum(name).alias(name) for name in ("new", "opening", "falling_due")))
    )
    return (
        fill_missing_days(daily_deltas, mart.calendar())
        .withColumn("open_orders", F.sum("opening").over(region_day_window()))
        .withColumn("overdue_orders", F.sum("falling_due").over(region_day_window()))
        .filter("in_calendar")
        .selectExpr(
            "full_date", "region", "new AS new_orders", "open_orders", "overdue_orders"
        )
    )


def compute_freight_by_lane(mart: Mart) -> DataFrame:
    """Aggregate freight, price, volume and freight per kg by seller and customer region."""
    lane_cols = ("seller_region", "customer_region")
    has_freight_and_weight = F.expr("freight_value IS NOT NULL AND weight_g > 0")
    freight, weight_g = (
        F.sum(F.when(has_freight_and_weight, F.col(name)))
        for name in ("freight_value", "weight_g")
    )
    return (
        mart.items(
            *lane_cols, "order_id", "price", "freight_value", "weight_g", "volume_cm3"
        )
        .groupBy(*lane_cols)
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            F.sum("volume_cm3").alias("total_volume_cm3"),
            safe_divide(freight * 1000, weight_g).alias("freight_per_kg"),
        )
    )

"""Late delivery risk prediction using only features available at order time.

Late deliveries are rare, so sellers and routes are target-encoded on pace instead: actual delivery
time relative to the promised time. A logistic regression converts the features to a probability.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models.linear import fit, with_group_effects
from ordermart.operators.joins import lookup_join, union_all
from ordermart.operators.merge import filter_new_rows
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize, materialize_all

PACE_GROUPINGS = {
    "seller_pace": ["seller_id"],
    "route_pace": ["seller_state", "customer_state"],
    "destination_pace": ["customer_state"],
    "season_pace": ["purchase_month"],
}
FEATURES = [*PACE_GROUPINGS, "promise", "log_sellers"]

# Durations are scaled to (-1, 1), with this many days mapping to 0.5. The scale is strictly
# increasing but bounded, so a mistyped year cannot outweigh a seller's other deliveries.
TYPICAL_SPAN_DAYS = 15


def late_delivery_risk(mart: Mart, cutoff: date) -> DataFrame:
    """Train on orders placed and delivered before `cutoff`; score those placed on or after it."""
    encoded = with_group_effects(
        _build_shipments(mart, cutoff), PACE_GROUPINGS, "pace", prior_weight=5
    )
    orders = materialize(
        encoded.groupBy("order_id", "is_late", "is_training", "is_new", "promise").agg(
            *(F.avg(feature).alias(feature) for feature in PACE_GROUPINGS),
            F.ln(F.count("*")).alias("log_sellers"),
        ),
        "order-features",
    )
    train_df = orders.filter("is_training").withColumn(
        "label", F.col("is_late").cast("double")
    )
    risk = F.coalesce(fit(train_df, FEATURES, "label", "binomial"), F.lit(0.0))
    return orders.filter("is_new").select(
        "order_id", risk.alias("late_probability"), "is_late"
    )


def _build_shipments(mart: Mart, cutoff: date) -> DataFrame:
    """Build one row per order and seller, or per order without items. Training rows have `pace`."""
    delivered = "order_delivered_customer_date"
    estimated = "order_estimated_delivery_date"
    orders = mart.orders(
        "order_id",
        "customer_state",
        "purchase_date",
        "delivery_delay_days",
        delivered,
        estimated,
    ).selectExpr(
        "order_id",
        "customer_state",
        "month(purchase_date) AS purchase_month",
        "delivery_delay_days > 0 AS is_late",
        f"purchase_date >= DATE '{cutoff}' AS is_new",
        f"date({delivered}) < DATE '{cutoff}' AND is_late IS NOT NULL AS outcome_known",
        "outcome_known AND NOT is_new AS is_training",
        f"{_scaled_days_until(estimated)} AS promise",
        f"if(is_training, {_scaled_days_until(delivered)} - promise, NULL) AS pace",
    )
    orders, sellers = materialize_all(
        orders=orders.filter("is_training OR is_new"),
        sellers=mart.items("order_id", "seller_id", "seller_state").distinct(),
    )
    without_items = filter_new_rows(
        orders, sellers.select("order_id").distinct(), ["order_id"]
    )
    return materialize(
        union_all([lookup_join(sellers, orders, "order_id"), without_items]),
        "shipments",
    )


def _scaled_days_until(timestamp_col: str) -> str:
    days = f"datediff(date({timestamp_col}), purchase_date)"
    return f"coalesce({days} / (abs({days}) + {TYPICAL_SPAN_DAYS}), 0.5)"

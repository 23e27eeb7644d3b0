"""Freight cost estimation for order items.

Carriers charge a rate per route on the greater of the actual and the volumetric weight. These
effects are multiplicative, so the model is linear in log space.
"""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.regions import CUSTOMER_REGIONS, OTHER_REGION, SELLER_REGIONS
from ordermart.models.linear import fit
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize

# Standard volumetric weight divisor: 6,000 cubic centimetres are billed as one kilogram.
CM3_PER_KG = 6_000

ROUTES = product([*SELLER_REGIONS, OTHER_REGION], [*CUSTOMER_REGIONS, OTHER_REGION])
FEATURES = {
    "weight": "log1p(kg)",
    "size": "log1p(volumetric_kg)",
    "billable": "log1p(greatest(kg, volumetric_kg))",
    "billable_squared": "pow(log1p(greatest(kg, volumetric_kg)), 2)",
    "worth": "log1p(price)",
    "no_weight": "kg IS NULL",
    "no_size": "volumetric_kg IS NULL",
    "no_worth": "price IS NULL",
    "same_state": "seller_state = customer_state",
} | {
    f"route_{index}": f"seller_region = '{origin}' AND customer_region = '{destination}'"
    for index, (origin, destination) in enumerate(ROUTES)
}


def freight_estimate(mart: Mart, cutoff: date) -> DataFrame:
    """Train on items purchased before `cutoff` and predict freight for those on or after it.

    All non-null charges are used for training. The label is asinh(charge), which behaves like a log
    for typical charges but also handles free shipping and refunds. Above the highest training
    charge, predictions are extrapolated linearly instead of exponentially.
    """
    geo_cols = ("seller_state", "seller_region", "customer_state", "customer_region")
    output_cols = ("order_id", "order_item_id", "freight_value")
    items = mart.items(
        *output_cols, *geo_cols, "purchase_date", "price", "weight_g", "volume_cm3"
    )
    feature_exprs = [
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()
    ]
    features_df = (
        materialize(items.filter("purchase_date IS NOT NULL"), "freight-items")
        .withColumn("kg", F.col("weight_g").cast("double") / 1000)
        .withColumn("volumetric_kg", F.col("volume_cm3").cast("double") / CM3_PER_KG)
        .selectExpr("*", *feature_exprs, "asinh(freight_value) AS label")
    )
    is_past = F.expr(f"purchase_date < DATE '{cutoff}'")
    train_df = features_df.filter(is_past).filter("freight_value IS NOT NULL")
    score = fit(train_df, list(FEATURES), "label", "gaussian")
    capped = F.least(score, F.lit(train_df.agg(F.max("label")).first()[0]))
    estimate = F.greatest(
        F.sinh(capped) + F.cosh(capped) * (score - capped), F.lit(0.0)
    )
    return features_df.filter(~is_past).select(
        *output_cols, estimate.alias("predicted_freight")
    )

"""Entry points that run each model against a data lake or a directory of raw tables.

Models with a `cutoff` train only on earlier data, so they can be backtested against later data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.analytics.buyers import compute_buyer_totals
from ordermart.feeds import PRODUCTS
from ordermart.models import (
    categories,
    forecast,
    freight,
    late_delivery,
    recommendations,
    segments,
)
from ordermart.plans.mart import open_mart
from ordermart.plans.queries import revenue_by_state

PURCHASE_CUTOFF = date(2023, 10, 1)
CATALOG_CUTOFF = date(2023, 1, 1)


def buyer_segments(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """Cluster buyers by recency, order count and spend."""
    return segments.segment_buyers(compute_buyer_totals(open_mart(spark, location)), k)


def late_delivery_risk(
    spark: SparkSession, location: str, cutoff: date = PURCHASE_CUTOFF
) -> DataFrame:
    """Predict the probability that each new order arrives after its promised date."""
    return late_delivery.late_delivery_risk(open_mart(spark, location), cutoff)


def freight_estimate(
    spark: SparkSession, location: str, cutoff: date = PURCHASE_CUTOFF
) -> DataFrame:
    """Return the predicted and actual freight cost of each new item."""
    return freight.freight_estimate(open_mart(spark, location), cutoff)


def product_category_suggestion(
    spark: SparkSession, location: str, cutoff: date = CATALOG_CUTOFF
) -> DataFrame:
    """Suggest a category for each new or uncategorized product based on its measurements."""
    return categories.suggest_categories(
        open_mart(spark, location).staged(PRODUCTS), cutoff
    )


def product_recommendations(
    spark: SparkSession, location: str, cutoff: date = PURCHASE_CUTOFF, n: int = 5
) -> DataFrame:
    """Recommend the top `n` products that each buyer has not yet purchased."""
    return recommendations.recommend_products(open_mart(spark, location), cutoff, n)


def state_revenue_forecast(
    spark: SparkSession, location: str, cutoff: date = PURCHASE_CUTOFF, months: int = 3
) -> DataFrame:
    """Forecast monthly revenue per customer state, starting with the month of `cutoff`."""
    return forecast.forecast_revenue(revenue_by_state(spark, location), cutoff, months)

"""Revenue by period, geography, payment type, category and seller. Includes all order statuses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.analytics.daily_series import fill_missing_days, region_day_window
from ordermart.functions.measures import MONEY_TOTAL_TYPE, zero_if_null, safe_divide
from ordermart.operators.ranking import with_running_totals
from ordermart.plans.mart import Mart
from ordermart.plans.reports import with_purchase_month


def compute_payment_mix(mart: Mart) -> DataFrame:
    """Aggregate monthly payments, orders, installments and revenue share by payment type."""
    payments = mart.payments(
        "order_id", "payment_type", "installments", "payment_value", "purchase_date"
    )
    month_revenue = F.sum("total_revenue").over(Window.partitionBy("year", "month"))
    return (
        with_purchase_month(payments)
        .groupBy("year", "month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("payment_value").alias("total_revenue"),
            F.avg("installments").alias("avg_installments"),
        )
        .withColumn("revenue_share", safe_divide(F.col("total_revenue"), month_revenue))
    )


def rollup(mart: Mart) -> DataFrame:
    """Roll up orders, buyers and payment, line and price revenue by region, state and city."""
    geo_renames = {f"customer_{level}": level for level in ("region", "state", "city")}
    revenue_aliases = {
        "total_payment": "payment_revenue",
        "total_item_value": "line_revenue",
        "total_price": "price_revenue",
    }
    level = "array('city', 'state', 'region', 'total')[bit_count(grouping_id())]"
    return (
        mart.order_totals(*geo_renames, *revenue_aliases, "customer_unique_id")
        .withColumnsRenamed(geo_renames)
        .rollup(*geo_renames.values())
        .agg(
            F.expr(level).alias("group_level"),
            F.count("*").alias("total_orders"),
            F.expr("count(DISTINCT nullif(customer_unique_id, '')) AS buyers"),
            *(
                F.sum(column).cast(MONEY_TOTAL_TYPE).alias(alias)
                for column, alias in revenue_aliases.items()
            ),
        )
        .select(
            "group_level",
            *geo_renames.values(),
            "total_orders",
            "buyers",
            *revenue_aliases.values(),
        )
    )


def compute_daily_trend(mart: Mart) -> DataFrame:
    """Sum payments by region and purchase date, gap-filled, with rolling 7-day and YTD totals."""
    daily_revenue = (
        mart.payments("order_id", "payment_value", "customer_region", "purchase_date")
        .filter("purchase_date IS NOT NULL")
        .withColumnsRenamed({"purchase_date": "full_date", "customer_region": "region"})
        .groupBy("full_date", "region")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("payment_value").alias("revenue"),
        )
    )
    rolling_7d_window = region_day_window().rangeBetween(-6, 0)
    ytd_window = Window.partitionBy("region", F.year("full_date")).orderBy("full_date")
    return fill_missing_days(daily_revenue, mart.calendar()).select(
        *daily_revenue.columns,
        zero_if_null(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
        zero_if_null(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def compute_category_growth(mart: Mart) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year growth."""
    items = mart.items("category_name_en", "total_value", "purchase_date")
    month_window = Window.partitionBy("category").orderBy(F.expr("year * 12 + month"))

    def lagged_revenue(months: int) -> Column:
        return zero_if_null(
            F.sum("revenue").over(month_window.rangeBetween(-months, -months))
        )

    def growth_rate(baseline_col: str) -> Column:
        return safe_divide(F.col("revenue") - F.col(baseline_col), F.col(baseline_col))

    return (
        with_purchase_month(items)
        .filter("category_name_en IS NOT NULL")
        .groupBy(F.col("category_name_en").alias("category"), "year", "month")
        .agg(zero_if_null(F.sum("total_value")).alias("revenue"))
        .withColumn("prior_month_revenue", lagged_revenue(1))
        .withColumn("prior_year_revenue", lagged_revenue(12))
        .withColumn("month_growth", growth_rate("prior_month_revenue"))
        .withColumn("year_growth", growth_rate("prior_year_revenue"))
    )


def get_top_products(mart: Mart, n: int) -> DataFrame:
    """Return the top `n` products by revenue in each category.

    Spark keeps only each task's top `n` rows per category before the shuffle, so a skewed category
    is not sorted in a single task.
    """
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        mart.items("category_name_en", "product_id", "seller_id", "total_value")
        .filter("category_name_en IS NOT NULL")
        .groupBy(F.col("category_name_en").alias("category"), "product_id")
        .agg(
            zero_if_null(F.sum("total_value")).alias("revenue"),
            F.count("*").alias("items_sold"),
            F.count_distinct("seller_id").alias("seller_count"),
        )
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= n)
        .select(
            "category", "row_no", "product_id", "revenue", "items_sold", "seller_count"
        )
    )


def compute_seller_concentration(mart: Mart) -> DataFrame:
    """Rank sellers by revenue excluding freight, with cumulative revenue and cumulative share."""
    sellers = (
        mart.items("seller_id", "price")
        .filter("price IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("total_revenue"))
    )
    totals = {"row_no": F.lit(1), "cumulative": F.col("total_revenue")}
    sort_order = [F.desc("total_revenue"), F.asc("seller_id")]
    return with_running_totals(sellers, sort_order, totals).select(
        "seller_id",
        "row_no",
        "total_revenue",
        F.col("cumulative").cast(MONEY_TOTAL_TYPE).alias("cumulative_revenue"),
        safe_divide(F.col("cumulative"), F.col("cumulative_end")).alias(
            "cumulative_share"
        ),
    )

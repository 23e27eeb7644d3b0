"""Monthly revenue forecasts per state.

Most states have too few orders to fit their own trend, so the forecast is top-down: a linear trend
with seasonal factors is fitted to the whole market and allocated to states by recent revenue share.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.measures import zero_if_null
from ordermart.operators.ranking import scalar_aggregate
from ordermart.sources.scratch import materialize

# Half-life, in months, of the exponential decay used to compute each state's revenue share.
SHARE_HALF_LIFE = 12

# Pseudo-observations with mean revenue and no seasonality, added to each calendar month. This
# smoothing keeps an outlier month or a near-zero trend from dominating a seasonal factor.
SEASON_PRIOR_MONTHS = 0.5


def forecast_revenue(
    revenue_by_state: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Forecast monthly revenue from `first_month` using earlier data, alongside the actuals."""
    origin = first_month.year * 12 + first_month.month - 1
    monthly = materialize(
        revenue_by_state.filter("state IS NOT NULL").select(
            "state",
            F.expr(f"year * 12 + month - 1 - {origin} AS step"),
            zero_if_null("total_revenue").alias("revenue"),
        ),
        "monthly-revenue",
    )
    history = monthly.filter("step < 0").withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    return (
        _compute_state_shares(history)
        .withColumn("step", F.expr(f"explode(sequence(0, {months - 1}))"))
        .join(_forecast_market(history, months), "step")
        .join(monthly, ["state", "step"], "left")
        .select(
            "state",
            F.expr(f"int((step + {origin}) div 12) AS year"),
            F.expr(f"(step + {origin}) % 12 + 1 AS month"),
            F.expr("greatest(share * market, 0D) AS forecast_revenue"),
            zero_if_null("revenue").alias("actual_revenue"),
        )
    )


def _compute_state_shares(history: DataFrame) -> DataFrame:
    weighted_revenue = F.expr(
        f"greatest(revenue, 0) * pow(2, step / {SHARE_HALF_LIFE})"
    )
    state_weights = history.groupBy("state").agg(
        F.sum(weighted_revenue).alias("weight")
    )
    share = F.try_divide("weight", scalar_aggregate(history, F.sum(weighted_revenue)))
    return state_weights.select("state", share.alias("share"))


def _forecast_market(history: DataFrame, months: int) -> DataFrame:
    """Forecast total market revenue per future step. The windows hold only one row per month."""
    steps = history.agg(F.min("step").alias("start")).selectExpr(
        f"explode(sequence(start, {months - 1})) AS step"
    )
    month_window = "OVER (PARTITION BY pmod(step, 12))"
    trend = "regr_intercept(revenue, step) OVER () + regr_slope(revenue, step) OVER () * step"
    prior = f"{SEASON_PRIOR_MONTHS} * avg(abs(revenue)) OVER ()"
    observed, expected = (
        f"coalesce(sum(if(step < 0, greatest({column}, 0), NULL)) {month_window}, 0) + {prior}"
        for column in ("revenue", "trend")
    )
    return (
        steps.join(
            history.groupBy("step").agg(F.sum("revenue").alias("revenue")),
            "step",
            "left",
        )
        .selectExpr("step", "if(step < 0, coalesce(revenue, 0), NULL) AS revenue")
        .selectExpr("*", f"coalesce({trend}, avg(revenue) OVER ()) AS trend")
        .selectExpr(
            "step", f"greatest(trend, 0) * try_divide({observed}, {expected}) AS market"
        )
        .filter("step >= 0")
    )

"""Incrementally update the monthly revenue report from the payment stream."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import ID, PAYMENTS, Feed
from ordermart.functions.dates import month_name
from ordermart.functions.measures import MONEY_TOTAL_TYPE, mean_from_sum
from ordermart.operators.joins import lookup_join
from ordermart.plans.mart import Mart
from ordermart.plans.reports import with_purchase_month
from ordermart.plans.staging import typed_rows
from ordermart.schemas import REPORT_SCHEMAS
from ordermart.sources.keyed import KeyedTable, collect_buckets
from ordermart.sources.lake import Tables
from ordermart.sources.layer import Change
from ordermart.streaming.base import FirstVersionStream
from ordermart.streaming.versions import arrivals

# Payments keyed by order ID only, so each order is counted when its first payment arrives.
PAID_ORDERS = Feed("paid_orders", ("order_id",), {"order_id": ID})

GROUP_COLUMNS = ("state", "year", "month")


class RevenueStream(FirstVersionStream):
    """Aggregates new payments by customer state and purchase month, counting each order once.

    Orders are a snapshot of `mart` taken when the job is created.
    """

    feeds = (PAYMENTS,)
    output = "revenue_by_state"

    def __init__(self, spark: SparkSession, folder: str, mart: Mart):
        schema = f"{REPORT_SCHEMAS[self.output]}, valued_payments bigint"
        super().__init__(spark, folder, {self.output: schema})
        orders = with_purchase_month(
            mart.orders("order_id", "customer_state", "purchase_date")
        )
        order_lookup = orders.selectExpr(
            "order_id", "customer_state AS state", "year", "month"
        )
        self._orders = KeyedTable(order_lookup, "order_id")

    def changes(self, raw: Tables) -> DataFrame:
        payments = typed_rows(raw[PAYMENTS], PAYMENTS)
        return arrivals({PAYMENTS: payments, PAID_ORDERS: payments})

    @contextmanager
    def reduce(self, batch: DataFrame) -> Iterator[DataFrame]:
        with super().reduce(batch) as first_versions:
            yield first_versions.selectExpr(
                "id AS order_id",
                f"int(feed = '{PAID_ORDERS.name}') AS total_orders",
                f"{PAYMENTS.name}.payment_value AS total_revenue",
                "int(total_revenue IS NOT NULL) AS valued_payments",
            )

    def apply(self, batch: DataFrame, change: Change) -> None:
        orders = self._orders.near(*collect_buckets(batch, "order_id"))
        increments = lookup_join(batch, orders, "order_id").drop("order_id")
        totals = (
            increments.unionByName(change.read(self.output).select(*increments.columns))
            .groupBy(*GROUP_COLUMNS)
            .agg(
                month_name(F.col("month")).alias("month_name"),
                F.sum("total_orders").alias("total_orders"),
                F.sum("total_revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
                F.sum("valued_payments").alias("valued_payments"),
            )
        )
        avg_payment = mean_from_sum(F.col("total_revenue"), F.col("valued_payments"))
        change.replace(self.output, totals.withColumn("avg_order_value", avg_payment))

    def read(self) -> DataFrame:
        return super().read().drop("valued_payments")

"""Incrementally update order documents from the order, item and payment streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.feeds import ITEMS, ORDERS, PAYMENTS
from ordermart.jobs.export import index_documents
from ordermart.operators.joins import union_all
from ordermart.plans.mart import Mart
from ordermart.schemas import DOCUMENT_SCHEMA, DOCUMENTS_TABLE
from ordermart.sources.bulk_endpoint import Endpoint
from ordermart.sources.layer import Change
from ordermart.sources.scratch import materialize
from ordermart.streaming.base import FirstVersionStream
from ordermart.streaming.parents import KnownParents
from ordermart.streaming.versions import rows_of

ORDER_FIELDS = (
    "order_status",
    "customer_state",
    "customer_city",
    "purchase_date",
    "arrived",
)
TOTAL_COLUMNS = ("total_payment", "total_item_value")


class DocumentStream(FirstVersionStream):
    """Upserts the documents affected by each micro-batch and reindexes them if `endpoint` is set.

    Amounts that arrive before their order are stored in a row that is hidden until the order
    arrives. Dimensions are a snapshot of `mart` taken when the job is created.
    """

    feeds = (ORDERS, ITEMS, PAYMENTS)
    output = DOCUMENTS_TABLE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mart: Mart,
        endpoint: Endpoint | None = None,
    ):
        schemas = {DOCUMENTS_TABLE: f"{DOCUMENT_SCHEMA}, arrived boolean"}
        super().__init__(spark, folder, schemas, {DOCUMENTS_TABLE: "order_id"})
        self._endpoint = endpoint
        self._parents = KnownParents(mart, "customer_state", "customer_city")
        self._days = materialize(
            mart.calendar().selectExpr("full_date AS purchase_date"), "days"
        )

    def apply(self, batch: DataFrame, change: Change) -> None:
        orders, items, order_buckets = self._parents.match(batch)
        date_condition = F.expr("purchase_date = date(order_purchase_timestamp)")
        orders = orders.join(self._days, date_condition, "left")
        order_ids = batch.selectExpr("id AS order_id").distinct()
        partial_docs = [
            change.read(DOCUMENTS_TABLE, order_buckets).join(
                order_ids, "order_id", "left_semi"
            ),
            orders.withColumn("arrived", F.lit(True)).select("order_id", *ORDER_FIELDS),
            items.selectExpr("order_id", "total_value AS total_item_value"),
            rows_of(batch, PAYMENTS).selectExpr(
                "order_id", "payment_value AS total_payment"
            ),
        ]
        updated_docs = (
            union_all(partial_docs)
            .groupBy("order_id")
            .agg(
                *(F.max(c).alias(c) for c in ORDER_FIELDS),
                *(F.sum(c).alias(c) for c in TOTAL_COLUMNS),
            )
        )
        upserted_docs = change.upsert(DOCUMENTS_TABLE, updated_docs, ["order_id"])
        if self._endpoint:
            index_documents(_visible_documents(upserted_docs), self._endpoint)

    def read(self) -> DataFrame:
        return _visible_documents(super().read())


def _visible_documents(docs: DataFrame) -> DataFrame:
    return docs.filter("arrived").drop("arrived")

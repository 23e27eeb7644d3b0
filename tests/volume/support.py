"""Helpers for generating incompressible synthetic IDs and measuring Spark shuffle bytes."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import StarTable
from ordermart.sources.lake import Lake
from tests.support import settings


def synthetic_id(seed: object, length: int = 32) -> str:
    return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)


def populate_table(
    lake: Lake, table: StarTable, rows: DataFrame, **column_exprs: str
) -> None:
    """Overwrite a warehouse table from SQL expressions over `rows`; omitted columns are null."""
    columns = (
        f"{column_exprs.get(name, 'NULL')} AS {name}"
        for name in [*table.columns, "run_no"]
    )
    with lake.warehouse.change() as transaction:
        transaction.replace(table.name, rows.selectExpr(*columns))


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action` with automatic broadcast joins disabled."""

    def get_total_shuffle_bytes() -> int:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    return get_total_shuffle_bytes() - bytes_before

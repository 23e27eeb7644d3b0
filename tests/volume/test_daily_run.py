import pytest

from ordermart.feeds import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)
from ordermart.jobs.staging import extend_staging, rebuild_staging
from ordermart.plans.documents import order_documents
from tests.support import raw, rows


def make_synthetic_shop(spark, ids):
    """Build synthetic raw tables, using each ID for an order, customer, product and seller."""
    records_by_feed = dict.fromkeys((CUSTOMERS, PRODUCTS, SELLERS), list(zip(ids))) | {
        ORDERS: [(id_, id_) for id_ in ids],
        ITEMS: [(id_, "1", id_, id_) for id_ in ids],
        PAYMENTS: [(id_, "1") for id_ in ids],
        TRANSLATIONS: [],
    }
    return {
        feed: raw(spark, feed, records) for feed, records in records_by_feed.items()
    }


@pytest.mark.parametrize("update_staging", [rebuild_staging, extend_staging])
def test_staged_rows_are_written_without_a_sort(spark, lake, update_staging):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    update_staging(
        {PAYMENTS: raw(spark, PAYMENTS, [("o1", "1"), ("o1", "second")])}, lake
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    *_, write_plan = (plan for plan in plans if " AS kept#" in plan)
    assert not [
        line for line in write_plan.splitlines() if "kept#" in line and " ASC " in line
    ]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
    for table in (PAYMENTS.staged_table, PAYMENTS.quarantine_table):
        assert lake.staging.read(table).count() == 1

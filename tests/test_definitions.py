"""Compare every deterministic query with its reference SQL definition, run in DuckDB."""

from functools import partial

import pytest

from ordermart.definitions import definition, statements
from ordermart.registry import QUERIES, options
from ordermart.session import run_concurrently
from tests.support import assert_matches_sql, without_surrogate_keys

# The SQL definitions of these tables omit the surrogate keys.
KEYED_TABLE_STATEMENTS = {
    "dim_customers": "customer_rows",
    "dim_sellers": "seller_rows",
    "dim_products": "product_rows",
    "fact_orders": "order_rows",
    "fact_order_items": "item_rows",
    "fact_payments": "payment_rows",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if KEYED_TABLE_STATEMENTS.get(name, name) in statements()
]

RAW_ONLY_QUERIES = {
    "check_domains",
    "check_unique_keys",
    "lost_records",
    "order_status_history",
    "stale_dimension_values",
    "stale_order_facts",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, generated, messy, empty, messy_lake, name):
    """Check the query on generated, dirty and empty raw tables and, if applicable, a stored warehouse."""
    query = QUERIES[name]
    raw_folders = {folder: folder for folder in (generated, messy, empty)}
    if name not in RAW_ONLY_QUERIES and not query.__module__.startswith(
        "ordermart.jobs"
    ):
        raw_folders[messy_lake.root] = messy

    def check_query(location):
        # The checks run concurrently, so each needs its own catalog schemas.
        schema_options = {"prefix": f"shop{list(raw_folders).index(location)}_"}
        result_df = query(
            spark, location, **(schema_options if "prefix" in options(query) else {})
        )
        result_df = without_surrogate_keys(result_df)
        assert_matches_sql(
            result_df,
            definition(KEYED_TABLE_STATEMENTS.get(name, name)),
            raw_folders[location],
        )

    run_concurrently(
        spark, [partial(check_query, location) for location in raw_folders]
    )

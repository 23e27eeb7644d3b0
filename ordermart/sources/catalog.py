"""Publish a lake as views in Spark's catalog, for SQL clients that do not use this package."""

from collections.abc import Iterable

from ordermart.feeds import FEEDS
from ordermart.schemas import DOCUMENTS_TABLE, REPORT_SCHEMAS, STAR_TABLES
from ordermart.sources.lake import Lake
from ordermart.sources.layer import Layer


def publish_views(
    lake: Lake, prefix: str = "", layers: Iterable[Layer] | None = None
) -> None:
    """Create a view in `raw`, `staging` or `warehouse` for each table in `layers` (default: all).

    Feed views are named after the feed, as in `staging.orders`. Report views are sorted and have a
    `vw_` prefix, as in `warehouse.vw_top_categories`. Views are pinned to the current snapshot
    until they are republished, so SQL clients never see an in-progress run.
    """
    views_by_layer = {
        lake.raw: ("raw", {feed.name: feed.raw_table for feed in FEEDS}),
        lake.staging: ("staging", {feed.name: feed.staged_table for feed in FEEDS}),
        lake.warehouse: (
            "warehouse",
            {table.name: table.name for table in STAR_TABLES},
        ),
        lake.reports: (
            "warehouse",
            {f"vw_{report}": report for report in REPORT_SCHEMAS},
        ),
        lake.documents: ("warehouse", {DOCUMENTS_TABLE: DOCUMENTS_TABLE}),
    }
    for layer in layers or lake.layers:
        schema, views = views_by_layer[layer]
        snapshot = layer.snapshot()
        namespace = _quote_identifier(prefix + schema)
        lake.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        for view, table in views.items():
            select_sql = snapshot.select_statement(table)
            lake.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {select_sql}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

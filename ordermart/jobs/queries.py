"""Jobs that process the raw tables at `location`, then read back and return their output.

Without an `output` directory, each job is a dry run that writes to a scratch lake under the
session's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import feeds
from ordermart.jobs import export
from ordermart.jobs.daily import run_daily
from ordermart.jobs.staging import rebuild_staging, reconcile_row_counts
from ordermart.jobs.task_log import RetryPolicy
from ordermart.operators.joins import union_all
from ordermart.plans import documents
from ordermart.plans.mart import open_mart
from ordermart.schemas import DOCUMENT_TYPES, DOCUMENTS_TABLE
from ordermart.sources import files
from ordermart.sources.bulk_endpoint import summarize_bulk_results
from ordermart.sources.bulk_files import read_bulk_files, write_bulk_files
from ordermart.sources.catalog import publish_views
from ordermart.sources.folder_index import FolderIndex
from ordermart.sources.lake import Lake, RawTables, create_scratch_lake
from ordermart.sources.scratch import materialize, new_scratch_path


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    """Cast and stage the first valid version of each order; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.ORDERS)


def stage_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Cast and stage the first valid version of each item; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.ITEMS)


def stage_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Cast and stage the first valid version of each payment; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.PAYMENTS)


def stage_customers(spark: SparkSession, location: str) -> DataFrame:
    """Stage the first valid version of each customer; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.CUSTOMERS)


def stage_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Stage the first valid version of each seller; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.SELLERS)


def stage_products(spark: SparkSession, location: str) -> DataFrame:
    """Cast and stage the first valid version of each product; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.PRODUCTS)


def stage_category_translation(spark: SparkSession, location: str) -> DataFrame:
    """Stage the first valid English name of each category; quarantine invalid rows."""
    return _stage_feed(spark, location, feeds.TRANSLATIONS)


def raw_to_staging(
    spark: SparkSession, location: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild all staging tables and reconcile their row counts with the raw tables."""
    raw_tables = RawTables(spark, location)
    lake = _lake(spark, output)
    rebuild_staging(raw_tables, lake, strict)
    return reconcile_row_counts(raw_tables, lake)


def export_bulk_ndjson(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all order documents to bulk NDJSON files and read them back as string columns."""
    output_dir = output or new_scratch_path(spark, "bulk")
    documents_df = documents.order_documents(open_mart(spark, location))
    write_bulk_files(documents_df, output_dir, export.INDEX, export.DOCUMENT_ID)
    return read_bulk_files(spark, [output_dir], dict.fromkeys(DOCUMENT_TYPES, "string"))


def push_to_search_index(
    spark: SparkSession, location: str, required_field: str = "purchase_date"
) -> DataFrame:
    """Send all documents to a dry-run index twice to count rejections and check idempotency."""
    documents_df = materialize(
        documents.order_documents(open_mart(spark, location)), DOCUMENTS_TABLE
    )
    index = FolderIndex(new_scratch_path(spark, "index"), (required_field,))
    files.make_folder(spark, index.folder)
    summaries = []
    for run_no in (1, 2):
        totals = summarize_bulk_results(export.index_documents(documents_df, index))
        size = index.documents(spark).agg(F.count("*")).scalar()
        summaries.append(
            totals.select(F.lit(run_no).alias("run_no"), "*", size.alias("index_size"))
        )
    return union_all(summaries)


def count_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the documents into one store twice and check that each order appears exactly once."""
    mart = open_mart(spark, location)
    lake = _lake(spark, output)
    documents_df = materialize(documents.order_documents(mart), DOCUMENTS_TABLE)
    for _ in range(2):
        export.upsert_documents(documents_df, lake)
    return documents.document_coverage(
        lake.documents.read(DOCUMENTS_TABLE), mart.orders("order_id")
    )


def _lake(spark: SparkSession, output: str | None) -> Lake:
    return Lake(spark, output) if output else create_scratch_lake(spark)


def _stage_feed(spark: SparkSession, location: str, feed: feeds.Feed) -> DataFrame:
    staged = rebuild_staging(
        {feed: RawTables(spark, location)[feed]}, create_scratch_lake(spark)
    )
    return staged[feed].select(*feed.columns)

"""Ingest CSV files from the landing directory into the append-only raw tables."""

import logging
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import union_all
from ordermart.schemas import FILE_LOG_TABLE
from ordermart.session import run_concurrently
from ordermart.sources import landing
from ordermart.sources.lake import Lake, Tables
from ordermart.sources.landing import (
    BROKEN,
    DEFAULT_ALIASES,
    LOADED,
    UNROUTED,
    Delivery,
)
from ordermart.sources.literals import literal_rows

log = logging.getLogger(__name__)


def ingest_files(
    landing_dir: str,
    lake: Lake,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
    files_per_load: int = landing.MAX_FILES_PER_BATCH,
) -> None:
    """Ingest new files from `landing_dir` in batches of `files_per_load`.

    The rows and the file log are committed together, so each file is loaded atomically and exactly
    once, even though it stays in the directory. Malformed and unrouted files are logged, and are
    retried once they have been resent or given an alias.
    """
    for batch in find_pending_file_batches(landing_dir, lake, aliases, files_per_load):
        load_delivery(batch, lake, files_per_load)


def find_pending_file_batches(
    landing_dir: str, lake: Lake, aliases: Mapping[str, str], files_per_load: int
) -> Iterator[Delivery]:
    """Return file batches, skipping loaded paths and files unchanged since an earlier attempt."""
    routes = landing.route_files(
        landing.list_landing_files(lake.spark, landing_dir), aliases
    )
    is_processed = f"""found.path = logged.path AND (logged.status = '{LOADED}' OR
        (found.size, found.modified, found.feed) = (logged.size, logged.modified, logged.feed))"""
    file_log = lake.raw.read(FILE_LOG_TABLE).alias("logged")
    pending = routes.alias("found").join(file_log, F.expr(is_processed), "left_anti")
    return landing.iter_file_batches(landing_dir, pending, files_per_load)


def load_delivery(
    batch: Delivery, lake: Lake, files_per_load: int = landing.MAX_FILES_PER_BATCH
) -> None:
    """Append a batch's records in one pass, with one load timestamp per `files_per_load` files.

    An empty batch only creates the tables.
    """
    if not batch.routes and lake.raw.version():
        return
    now = datetime.now(UTC).replace(tzinfo=None)
    load_times = [
        (file.path, now + timedelta(microseconds=i // files_per_load))
        for i, file in enumerate(batch.routes)
    ]
    timestamps = literal_rows(
        lake.spark, "source_path string, loaded_at timestamp_ntz", load_times
    )
    timestamps = F.broadcast(timestamps)
    with lake.raw.change() as change:
        tables = {
            FILE_LOG_TABLE: batch.file_report().join(
                timestamps.toDF("path", "loaded_at"), "path"
            )
        }
        for feed in batch.feeds:
            tables[feed.raw_table] = batch.rows(feed).join(timestamps, "source_path")
        append_tasks = [partial(change.append, *table) for table in tables.items()]
        file_log, *_ = run_concurrently(lake.spark, append_tasks)
    for file in file_log.filter(F.col("status").isin(BROKEN, UNROUTED)).collect():
        log.warning("not loaded, %s: %s", file.status, file.path)


def get_raw_record_lineage(raw_tables: Tables) -> DataFrame:
    """Return the raw rows of all feeds with their source file and record number."""
    return union_all(
        df.selectExpr(
            "source_path AS path",
            "record_no",
            f"'{feed.name}' AS feed",
            f"array({', '.join(feed.columns)}) AS field_values",
        )
        for feed, df in raw_tables.items()
    )

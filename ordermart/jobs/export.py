"""Export order documents to the lake's document store, bulk files and a search index."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermart.operators.merge import filter_new_rows
from ordermart.plans.documents import order_documents
from ordermart.plans.mart import ChangedOrdersMart, StoredMart
from ordermart.schemas import DOCUMENT_TYPES, DOCUMENTS_TABLE
from ordermart.sources.bulk_endpoint import (
    Endpoint,
    RequestLimits,
    summarize_bulk_results,
    send_bulk_requests,
)
from ordermart.sources.bulk_files import (
    to_bulk_pairs,
    read_bulk_files,
    write_bulk_files,
)
from ordermart.sources.lake import Lake
from ordermart.sources.layer import Change

log = logging.getLogger(__name__)

INDEX = "orders"
DOCUMENT_ID = "order_id"
BULK_FILES = "bulk_files"


def upsert_documents(documents: DataFrame, lake: Lake) -> DataFrame:
    """Upsert documents by ID, replacing matched documents in full. Nothing is deleted.

    Returns the updated store, with each document's `outcome`: added, replaced or kept.
    """
    with lake.documents.change() as change:
        existing = change.read(DOCUMENTS_TABLE)
        upserted = change.upsert(DOCUMENTS_TABLE, documents, [DOCUMENT_ID])
    outcome = "if(was_sent, if(was_stored, 'replaced', 'added'), 'kept') AS outcome"
    return (
        change.read(DOCUMENTS_TABLE)
        .join(
            existing.selectExpr(DOCUMENT_ID, "true AS was_stored"), DOCUMENT_ID, "left"
        )
        .join(upserted.selectExpr(DOCUMENT_ID, "true AS was_sent"), DOCUMENT_ID, "left")
        .selectExpr(*DOCUMENT_TYPES, outcome)
    )


def export_documents(
    lake: Lake,
    changed_only: bool = False,
    endpoint: Endpoint | None = None,
    index: str = INDEX,
) -> None:
    """Upsert the order documents, write them as bulk files, and index them if `endpoint` is set.

    With `changed_only`, only orders with new rows since the last export are included. The export
    commits only after all three steps succeed, so no change is skipped after a failure.
    """
    with lake.documents.change() as change:
        exported_run_no = change.notes.get("run_no") if changed_only else None
        mart = (
            ChangedOrdersMart(lake, exported_run_no)
            if exported_run_no
            else StoredMart(lake)
        )
        upsert = Change.upsert if exported_run_no else _upsert_by_rewrite
        upserted = upsert(change, DOCUMENTS_TABLE, order_documents(mart), [DOCUMENT_ID])
        change.clear(BULK_FILES)
        write_bulk_files(upserted, change.add_folder(BULK_FILES), index, DOCUMENT_ID)
        if endpoint:
            index_documents(upserted, endpoint, index)
        change.notes["run_no"] = mart.last_run_no


def exported_documents(
    lake: Lake, types: Mapping[str, str] = DOCUMENT_TYPES
) -> DataFrame:
    """Read the latest export's bulk files, with `doc_id` and `index_name` as leading columns."""
    return read_bulk_files(
        lake.spark, lake.documents.snapshot().paths(BULK_FILES), types
    )


def index_documents(
    documents: DataFrame,
    endpoint: Endpoint,
    index: str = INDEX,
    limits: RequestLimits = RequestLimits(),
) -> DataFrame:
    """Index the documents through a bulk endpoint and return one result row per request."""
    results = send_bulk_requests(
        to_bulk_pairs(documents, index, DOCUMENT_ID), endpoint, limits
    )
    totals = summarize_bulk_results(results).first()
    level = logging.WARNING if totals.errors else logging.INFO
    log.log(
        level,
        "sent %d documents, %d were refused",
        totals.items_sent,
        totals.items_failed,
    )
    return results


def _upsert_by_rewrite(
    change: Change, table: str, rows: DataFrame, key: list[str]
) -> DataFrame:
    """Upsert by copy-on-write: rewrite the few unmatched rows to avoid merge-on-read."""
    has_data = bool(change.paths(table))
    existing = change.read(table)
    upserted = change.replace(table, rows)
    if has_data:
        change.append(table, filter_new_rows(existing, upserted, key))
    return upserted

"""The daily pipeline: staging, warehouse, reports and export, in that order."""

import logging
from datetime import UTC, datetime

from ordermart.jobs.export import export_documents
from ordermart.jobs.reports import refresh_reports
from ordermart.jobs.staging import extend_staging, rebuild_staging
from ordermart.jobs.task_log import RetryPolicy, TaskLog
from ordermart.jobs.warehouse import load_warehouse
from ordermart.session import run_concurrently
from ordermart.sources.bulk_endpoint import Endpoint
from ordermart.sources.lake import Lake, Tables

log = logging.getLogger(__name__)


def run_daily(
    raw_tables: Tables,
    lake: Lake,
    strict: bool = False,
    run_id: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
    endpoint: Endpoint | None = None,
    new_loads_only: bool = False,
) -> None:
    """Update the lake from the raw tables and register its outputs as views.

    Each task is atomic and idempotent. Passing the `run_id` of a failed run resumes it from the
    failed task. With an `endpoint`, the export also indexes the documents.

    With `new_loads_only`, the run is incremental: only raw rows added since the last run are
    validated and staged, and only the affected documents are exported. The resulting tables are
    the same regardless of how loads are ordered or split.
    """
    run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    log.info("starting run %s", run_id)
    update_staging = extend_staging if new_loads_only else rebuild_staging
    tasks = {
        "staging": lambda: update_staging(raw_tables, lake, strict),
        "warehouse": lambda: load_warehouse(lake.staged_tables(), lake),
        "reports": lambda: refresh_reports(lake),
        "export": lambda: export_documents(lake, new_loads_only, endpoint),
    }
    try:
        TaskLog(lake, run_id).run(tasks, retry)
    finally:
        output_layers = (lake.staging, lake.warehouse, lake.reports, lake.documents)
        run_concurrently(lake.spark, [layer.register_views for layer in output_layers])

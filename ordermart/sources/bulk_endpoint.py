"""Send action/document pairs from the executors to a search engine in size-limited bulk requests.

Documents are indexed by id, so task retries are idempotent.
"""

import json
import sys
import threading
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources.scratch import materialize

# Pickle this module by value so that Python workers can run it without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request body and returns the parsed response, or raises if the request failed.
Endpoint = Callable[[bytes], Mapping[str, Any]]

BULK_RESULT_SCHEMA = (
    "items_sent bigint, items_failed bigint, "
    "refused array<struct<doc_id: string, status: int, error: string>>"
)


@dataclass(frozen=True)
class RequestLimits:
    """Per-request limits. A single pair larger than `max_bytes` is sent in its own request."""

    max_documents: int = 1_000
    max_bytes: int = 5 * 2**20
    timeout_seconds: float = 60


@dataclass(frozen=True)
class HttpEndpoint:
    """An HTTP client for the `_bulk` API at the base URL `url`."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, body: bytes) -> Mapping[str, Any]:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(f"{self.url.rstrip('/')}/_bulk", body, headers)
        with urllib.request.urlopen(request) as response:
            return json.load(response)


def send_bulk_requests(
    pairs: DataFrame, endpoint: Endpoint, limits: RequestLimits = RequestLimits()
) -> DataFrame:
    """Send all pairs eagerly and return one materialized result row per request.

    Rejected documents are only listed in the result; a failed or timed-out request fails the job.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(BULK_RESULT_SCHEMA))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pairs = (
            pair for batch in batches for pair in batch["value"].to_pylist()
        )
        for request in _batch_pairs(partition_pairs, limits):
            response = _call_with_timeout(
                endpoint, b"".join(request), limits.timeout_seconds
            )
            yield pa.RecordBatch.from_pylist(
                [_parse_bulk_response(response, len(request))], arrow_schema
            )

    return materialize(pairs.mapInArrow(send_partition, BULK_RESULT_SCHEMA), "receipts")


def summarize_bulk_results(results: DataFrame) -> DataFrame:
    """Aggregate request results into one row: `items_sent`, `items_failed` and an `errors` flag."""
    return results.selectExpr(
        "coalesce(sum(items_sent), 0) AS items_sent",
        "coalesce(sum(items_failed), 0) AS items_failed",
        "count_if(items_failed > 0) > 0 AS errors",
    )


def _batch_pairs(pairs: Iterable[str], limits: RequestLimits) -> Iterator[list[bytes]]:
    batch: list[bytes] = []
    batch_bytes = 0
    for pair in pairs:
        payload = f"{pair}\n".encode()
        is_full = (
            len(batch) >= limits.max_documents
            or batch_bytes + len(payload) > limits.max_bytes
        )
        if batch and is_full:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(payload)
        batch_bytes += len(payload)
    if batch:
        yield batch


def _call_with_timeout(
    endpoint: Endpoint, body: bytes, timeout_seconds: float
) -> Mapping[str, Any]:
    """Call the endpoint in a daemon thread, so that even a slowly streamed response times out."""
    future: Future = Future()

    def call_endpoint() -> None:
        try:
            future.set_result(endpoint(body))
        except Exception as error:
            future.set_exception(error)

    thread = threading.Thread(target=call_endpoint, daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    if not future.done():
        raise TimeoutError(
            f"the bulk endpoint did not answer within {timeout_seconds} seconds"
        )
    return future.result()


def _parse_bulk_response(
    response: Mapping[str, Any], sent_count: int
) -> dict[str, Any]:
    results = [item["index"] for item in response["items"]]
    if len(results) != sent_count:
        raise ValueError(
            f"the bulk endpoint answered for {len(results)} of {sent_count} documents"
        )
    failures = [
        (result["_id"], result["status"], json.dumps(result.get("error")))
        for result in results
        if result["status"] >= 300
    ]
    return {
        "items_sent": sent_count,
        "items_failed": len(failures),
        "refused": failures,
    }

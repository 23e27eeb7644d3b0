"""Tests for bulk files and the bulk endpoint. Documents and URLs are synthetic."""

import io
import json
import time
import uuid
from datetime import date
from decimal import Decimal

import pytest

from ordermart.feeds import ITEMS, ORDERS, PAYMENTS
from ordermart.jobs import export
from ordermart.jobs.daily import run_daily
from ordermart.plans.documents import document_coverage, filter_affected_documents
from ordermart.plans.staging import stage
from ordermart.schemas import DOCUMENT_SCHEMA, DOCUMENT_TYPES, DOCUMENTS_TABLE
from ordermart.sources.bulk_endpoint import (
    HttpEndpoint,
    RequestLimits,
    summarize_bulk_results,
)
from ordermart.sources.bulk_files import read_bulk_files, write_bulk_files
from ordermart.sources.folder_index import FolderIndex
from ordermart.sources.lake import RawTables
from ordermart.sources.literals import literal_rows
from tests.support import NO_RETRY, raw, rows, settings

CITIES = [
    '"q" \\ b',
    "two\r\nlines\u2028",
    "",
    None,
    "🚚\x00",
    '{"index":{"_id":"x"}}',
    "x" * 900,
]


@pytest.fixture
def documents(spark):
    values = [
        (
            f'o"{n}',
            "new",
            "SP",
            city,
            date(1, 1, n) if n else None,
            Decimal("10.50"),
            Decimal(0),
        )
        for n, city in enumerate(CITIES)
    ]
    return literal_rows(spark, DOCUMENT_SCHEMA, values)


@pytest.fixture
def endpoint(tmp_path):
    """Return a fake endpoint that saves each request to a file and rejects documents with no purchase date."""

    def handle_request(body):
        (tmp_path / f"{uuid.uuid4()}.request").write_bytes(body)
        request_documents = map(json.loads, body.split(b"\n")[1::2])
        results = [
            {
                "_id": document["order_id"],
                "status": 201 if document["purchase_date"] else 400,
            }
            for document in request_documents
        ]
        return {"items": [{"index": result} for result in results]}

    return handle_request


def read_requests(folder):
    return [file.read_bytes() for file in folder.glob("*.request")]


@pytest.mark.parametrize("block_bytes", ["7", "128m"])
def test_documents_round_trip_through_bulk_files(
    spark, tmp_path, documents, block_bytes
):
    folder = str(tmp_path / "bulk [1]")
    write_bulk_files(documents.coalesce(1), folder, "archive", "order_id")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        parsed = rows(read_bulk_files(spark, [folder], DOCUMENT_TYPES))
    assert parsed == rows(documents, "order_id", "'archive'", "*")


def test_upsert_replaces_whole_documents_and_deletes_nothing(spark, lake, documents):
    export.upsert_documents(documents, lake)
    updates_df = literal_rows(spark, DOCUMENT_SCHEMA, [('o"0', "paid"), ("z", "new")])
    outcome_counts = (
        export.upsert_documents(updates_df, lake).groupBy("outcome").count()
    )
    assert rows(outcome_counts) == [("added", 1), ("kept", 6), ("replaced", 1)]
    updated_row, inserted_row = rows(updates_df)
    assert rows(lake.documents.read(DOCUMENTS_TABLE)) == [
        updated_row,
        *rows(documents)[1:],
        inserted_row,
    ]


def test_documents_affected_by_any_raw_row_are_selected_once(spark, documents):
    new_rows = {
        ORDERS: [],
        ITEMS: [('o"1', "not a number")] * 2,
        PAYMENTS: [('o"2',), (None,)],
    }
    affected_df = filter_affected_documents(
        documents, {feed: raw(spark, feed, new_rows[feed]) for feed in new_rows}
    )
    assert rows(affected_df) == rows(documents)[1:3]


def test_coverage_counts_missing_and_orphaned_documents(spark):
    def make_ids_df(letters):
        return literal_rows(spark, "order_id string", [(letter,) for letter in letters])

    assert rows(document_coverage(make_ids_df("abx"), make_ids_df("abcd"))) == [
        (3, 4, 2, 1)
    ]


def test_requests_respect_limits_and_report_rejections(documents, endpoint, tmp_path):
    limits = RequestLimits(max_documents=2, max_bytes=800)
    bulk_results = export.index_documents(
        documents.coalesce(1), endpoint, limits=limits
    )
    assert rows(summarize_bulk_results(bulk_results)) == [(7, 1, True)]
    assert rows(bulk_results.selectExpr("inline(refused)"), "doc_id", "status") == [
        ('o"0', 400)
    ]
    sizes = sorted(
        (body.count(b"\n"), len(body) <= 800) for body in read_requests(tmp_path)
    )
    assert sizes == [(2, False), (4, True), (4, True), (4, True)]


def test_folder_index_keeps_latest_document_per_id(spark, documents, tmp_path):
    index = FolderIndex(f"file:{tmp_path}", required=("purchase_date",))
    (tmp_path / "cut-off.json").write_text('{"id": "lost", "docum')
    for status in ("new", "paid"):
        export.index_documents(documents.replace("new", status), index)
    statuses = rows(
        index.documents(spark), "get_json_object(document, '$.order_status')"
    )
    assert statuses == [("paid",)] * 6


def test_empty_input_sends_no_requests(documents, endpoint, tmp_path):
    bulk_results = export.index_documents(
        documents.repartition(2).filter("rand() < 0"), endpoint
    )
    assert rows(summarize_bulk_results(bulk_results)) == [(0, 0, False)]
    assert read_requests(tmp_path) == []


@pytest.mark.parametrize(
    ("failing_endpoint", "message"),
    [
        (lambda body: open("/nonexistent/socket"), "FileNotFoundError"),
        (lambda body: time.sleep(30), "did not answer within"),
        (lambda body: {"items": []}, "answered for 0 of 7"),
    ],
)
def test_failed_request_fails_job(documents, failing_endpoint, message):
    with pytest.raises(Exception, match=message):
        limits = RequestLimits(timeout_seconds=0.5)
        export.index_documents(documents.coalesce(1), failing_endpoint, limits=limits)


def test_daily_run_indexes_documents_when_given_endpoint(
    spark, lake, corner_lake, endpoint, tmp_path
):
    run_daily(
        RawTables(spark, corner_lake.root), lake, retry=NO_RETRY, endpoint=endpoint
    )
    assert b"".join(read_requests(tmp_path)).count(b"\n") == 10


def test_http_endpoint_posts_ndjson_to_bulk_api(monkeypatch):
    captured_requests = []

    def fake_urlopen(request):
        captured_requests.append(request)
        return io.BytesIO(b'{"items": []}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert HttpEndpoint("http://search.invalid/")(b"body") == {"items": []}
    (request,) = captured_requests
    assert (request.get_method(), request.full_url) == (
        "POST",
        "http://search.invalid/_bulk",
    )
    assert (request.data, request.get_header("Content-type")) == (
        b"body",
        "application/x-ndjson",
    )

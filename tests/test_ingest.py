"""Tests for landing folder ingestion. All file contents, including malformed ones, are synthetic."""

import csv
import io
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.feeds import SELLERS, TRANSLATIONS
from ordermart.jobs.ingest import ingest_files, load_delivery, get_raw_record_lineage
from ordermart.schemas import FILE_LOG_TABLE
from ordermart.sources.csv_records import WHITE_SPACE, csv_records
from ordermart.sources.lake import RawTables
from ordermart.sources.landing import (
    iter_file_batches,
    file_report,
    header_drift,
    list_landing_files,
    route_files,
)
from ordermart.sources.layer import Change
from ordermart.sources.literals import literal_rows
from ordermart.streaming.ingest import FolderWatcher
from tests.support import rows, settings

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to the landing folder and returns the folder's path."""

    def write_files(contents: dict[str, str]) -> str:
        folder = tmp_path / "drop [a]+%20"
        folder.mkdir(exist_ok=True)
        for path, text in contents.items():
            (folder / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / path).write_bytes(text.encode())
        return str(folder)

    return write_files


def first_file_batch(spark, folder):
    return next(
        iter_file_batches(folder, route_files(list_landing_files(spark, folder)))
    )


def seller_ids(lake):
    return [
        seller_id
        for (seller_id,) in rows(lake.raw.read(SELLERS.raw_table), "seller_id")
    ]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a.b/orders.2018.csv", ("orders", "orders", None)),
        ("shop_sellers_dataset:2.csv", ("shop_sellers_dataset", "sellers", None)),
        (".hidden/order_items.csv", ("order_items", "order_items", None)),
        ("orders/.orders.csv", ("", None, "skipped")),
        ("orders.CSV", ("orders", "orders", "skipped")),
        ("Orders.csv", ("Orders", None, "unrouted")),
        ("_orders.csv", ("_orders", None, "unrouted")),
    ],
)
def test_routing(spark, path, expected):
    assert rows(route_files(literal_rows(spark, "path string", [(path,)]))) == [
        (path, *expected)
    ]


@pytest.mark.parametrize("block_bytes", ["97", "128m"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_round_trip_for_any_partition_size(
    spark, drop, line_end, block_bytes
):
    rng = random.Random(5)
    tokens = [
        "a",
        "é",
        "🚚",
        " ",
        ",",
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        "#",
        "\u00a0",
        "long " * 50,
    ]

    def random_field():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    records = [
        [str(n), *(random_field() for _ in range(rng.randrange(5)))] for n in range(80)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(buffer, lineterminator=line_end).writerow(record)
        buffer.write(rng.choice(["", "", line_end, f" {line_end}"]))
    folder = drop({"x.csv": f"\ufeff{buffer.getvalue().rstrip(WHITE_SPACE)}"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        with csv_records(spark, folder, ["x.csv"]) as parsed_df:
            actual = rows(parsed_df, "record_no", "fields")
    stripped = [[value.strip(WHITE_SPACE) for value in record] for record in records]
    assert actual == list(enumerate(stripped))


def test_parses_very_long_quoted_field(spark, drop):
    folder = drop({"sellers.csv": HEADER + 's,1,"' + 'a""' * 100_000 + '",SP\n'})
    assert rows(first_file_batch(spark, folder).rows(SELLERS), "seller_city") == [
        ('a"' * 100_000,)
    ]


@pytest.mark.parametrize("block_bytes", ["300", "128m"])
def test_file_is_malformed_only_if_quotes_are_unbalanced(spark, drop, block_bytes):
    records = "s,1,city,SP\n" * 200
    contents = [f'"{records}"', records, f'"{records}"\n' * 3, f'"{records}']
    folder = drop(
        {f"sellers.{n}.csv": HEADER + text for n, text in enumerate(contents)}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        report = rows(file_report(spark, folder), "status", "record_count")
    assert report == [("broken", 0), ("loaded", 1), ("loaded", 3), ("loaded", 200)]


def test_oversized_record_fails_job(spark, drop, monkeypatch):
    monkeypatch.setattr("ordermart.sources.csv_records.LONGEST_VALUE", 2_000)
    record = '"' + "line\n" * 300 + '"\n'
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert (
            file_report(spark, drop({"sellers.1.csv": record * 4})).first().status
            == "loaded"
        )
        with pytest.raises(Exception, match="too long for Spark in .*sellers.2.csv"):
            file_report(
                spark, drop({"sellers.2.csv": record.replace("line", "longer line")})
            )


def test_fields_are_mapped_by_header_name(spark, drop):
    text = '\n"seller_state" , note, seller_id,seller_id\n " SP " ,x,s1,other,surplus\nRJ\n,,\n'
    batch = first_file_batch(spark, drop({"sellers.csv": text}))
    assert rows(batch.rows(SELLERS), "record_no", *SELLERS.columns) == [
        (1, "s1", None, None, "SP"),
        (2, None, None, None, "RJ"),
        (3, None, None, None, None),
    ]
    assert rows(batch.header_drift().drop("path", "feed")) == [
        ("note", "unknown", 2, 1),
        ("seller_city", "missing", None, 0),
        ("seller_id", "bound", 3, 1),
        ("seller_state", "bound", 1, 2),
        ("seller_zip_code_prefix", "missing", None, 0),
    ]


def test_header_drift_reports_blank_file_and_skips_malformed_file(spark, drop):
    drift = header_drift(
        spark, drop({"sellers.csv": "\n", "orders.csv": 'order_id\n"'})
    )
    assert rows(drift, "path", "binding") == [("sellers.csv", "missing")] * 4


def test_every_file_is_loaded_or_reported(lake, drop, caplog):
    folder = drop(
        {
            "_in/a b+%41[1]/sellers.csv": HEADER + "s1\ns1\n",
            "sellers.cut.csv": HEADER + 's2\ns3,1,"cut off',
            "sellers.empty.csv": "",
            "sellers.header.csv": HEADER,
            "vendors.csv": HEADER + "s4\n",
            ".sellers.csv": HEADER + "s5\n",
        }
    )
    ingest_files(folder, lake)
    assert seller_ids(lake) == ["s1", "s1"]
    assert rows(lake.raw.read(FILE_LOG_TABLE), "path", "status", "record_count") == [
        (".sellers.csv", "skipped", 0),
        ("_in/a b+%41[1]/sellers.csv", "loaded", 2),
        ("sellers.cut.csv", "broken", 0),
        ("sellers.empty.csv", "loaded", 0),
        ("sellers.header.csv", "loaded", 0),
        ("vendors.csv", "unrouted", 0),
    ]
    assert "broken: sellers.cut.csv" in caplog.text

    drop({"sellers.cut.csv": HEADER + "s2\n"})
    ingest_files(folder, lake, aliases={"vendors": "sellers"})
    assert seller_ids(lake) == ["s1", "s1", "s2", "s4"]


@pytest.mark.parametrize("watch", [False, True])
def test_ingests_file_with_colon_in_name(spark, lake, tmp_path, watch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "category_translation:1.csv").write_text(
        "product_category_name\nlivros\n"
    )
    if watch:
        FolderWatcher(
            str(tmp_path / "in"), lake, poll_seconds=None
        ).query.awaitTermination()
    else:
        ingest_files(str(tmp_path / "in"), lake)
    assert rows(get_raw_record_lineage(RawTables(spark, lake.root))) == [
        ("category_translation:1.csv", 1, TRANSLATIONS.name, ["livros", None])
    ]


def test_empty_folder_still_creates_raw_tables(spark, lake, drop):
    ingest_files(drop({}), lake)
    assert get_raw_record_lineage(RawTables(spark, lake.root)).isEmpty()


def test_failed_load_commits_nothing_and_can_be_retried(lake, drop, monkeypatch):
    folder = drop({"sellers.csv": HEADER + "s1\n"})
    original_append = Change.append

    def fail_on_file_log(change, table, df):
        if table == FILE_LOG_TABLE:
            raise OSError("disk full")
        return original_append(change, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Change, "append", fail_on_file_log)
        ingest_files(folder, lake)
    assert seller_ids(lake) == []
    ingest_files(folder, lake)
    assert seller_ids(lake) == ["s1"]


def test_large_folder_is_paginated_and_loaded_in_batches(lake, drop, monkeypatch):
    monkeypatch.setattr("ordermart.sources.files.PAGE_FILES", 2)
    folder = drop({f"{n // 3}/sellers.{n}.csv": f"{HEADER}s{n}\n" for n in range(5)})
    for _ in range(2):
        ingest_files(folder, lake, files_per_load=3)
    assert seller_ids(lake) == [f"s{n}" for n in range(5)]
    assert lake.raw.version() == 2


def test_watcher_loads_files_exactly_once_after_crash(lake, drop, monkeypatch):
    def write_and_ingest(contents):
        FolderWatcher(
            drop(contents), lake, None, files_per_poll=2
        ).query.awaitTermination()

    def load_and_crash(*args):
        load_delivery(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr("ordermart.streaming.ingest.load_delivery", load_and_crash)
        write_and_ingest({f"a b/sellers.{n}.csv": HEADER + "s1\n" for n in range(3)})
    write_and_ingest(
        {
            "_late/sellers.csv": HEADER + "s2\n",
            "sellers.csv": '"',
            "vendors.csv": HEADER,
        }
    )
    write_and_ingest({})
    assert seller_ids(lake) == ["s1", "s1", "s1", "s2"]
    assert rows(lake.raw.read(FILE_LOG_TABLE).groupBy("status").count()) == [
        ("broken", 1),
        ("loaded", 4),
        ("unrouted", 1),
    ]


def test_running_watcher_detects_hidden_folders_and_corrected_files(
    lake, drop, tmp_path
):
    folder = drop(
        {"sellers.1.csv": HEADER + "s1\n", "sellers.2.csv": HEADER + 's2\n"cut'}
    )

    def write_atomically(path, text):
        (tmp_path / "draft").write_text(HEADER + text)
        os.renames(tmp_path / "draft", f"{folder}/{path}")

    with FolderWatcher(folder, lake, poll_seconds=0.05, files_per_poll=1) as watcher:
        watcher.catch_up()
        assert seller_ids(lake) == ["s1"]
        write_atomically("_late/sellers.3.csv", "s3\n")
        write_atomically("sellers.2.csv", "s2\n")
        write_atomically("sellers.1.csv", "changed\n")
        watcher.catch_up()
    assert seller_ids(lake) == ["s1", "s2", "s3"]
    assert (
        rows(lake.raw.read(FILE_LOG_TABLE).groupBy("loaded_at").count(), "count")
        == [(1,)] * 4
    )


def test_overdue_polls_are_batched_with_distinct_load_timestamps(lake, drop):
    folder = drop({f"sellers.{n}.csv": f"{HEADER}s{n}\n" for n in range(9)})
    with FolderWatcher(folder, lake, poll_seconds=0.01, files_per_poll=2) as watcher:
        watcher.catch_up()
    assert seller_ids(lake) == [f"s{n}" for n in range(9)]
    for table in (FILE_LOG_TABLE, SELLERS.raw_table):
        counts_by_load = lake.raw.read(table).groupBy("loaded_at").count()
        assert rows(counts_by_load, "count") == [(1,), *[(2,)] * 4]
    assert lake.raw.version() <= 2


def test_on_time_poll_respects_files_per_poll(lake, drop):
    folder = drop({f"sellers.{n}.csv": f"{HEADER}s{n}\n" for n in range(5)})
    with FolderWatcher(folder, lake, poll_seconds=10**7, files_per_poll=2) as watcher:
        while (
            not watcher.query.awaitTermination(0.1) and not watcher.query.lastProgress
        ):
            continue
    assert seller_ids(lake) == ["s0", "s1"]

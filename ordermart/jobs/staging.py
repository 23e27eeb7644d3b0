"""Full and incremental loads of the staging layer from the raw tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ordermart.feeds import Feed
from ordermart.jobs.task_log import PermanentError
from ordermart.operators.joins import union_all
from ordermart.operators.merge import filter_new_rows
from ordermart.operators.sieve import sieve
from ordermart.plans.staging import (
    has_key,
    quarantined_rows,
    stage,
    stage_or_quarantine,
)
from ordermart.session import run_concurrently, unsorted_writes
from ordermart.sources.lake import Lake, Tables
from ordermart.sources.layer import Change
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize

log = logging.getLogger(__name__)

# One pass over a feed writes two directories: accepted rows and rejected rows.
FOLDERS_PER_FEED = 2


class InvalidRowsError(PermanentError, ValueError):
    """Raised when strict validation fails. `invalid_rows` holds the count per failing feed."""

    def __init__(self, failures: list[Row]):
        self.invalid_rows: Mapping[str, int] = {
            row.feed: row.invalid_rows for row in failures
        }
        super().__init__(
            "; ".join(
                f"{row.feed} has {row.invalid_rows} invalid rows, such as "
                f"{row.example.column_name} = {row.example.bad_value!r} ({row.example.reason})"
                for row in failures
            )
        )


def rebuild_staging(raw: Tables, lake: Lake, strict: bool = False) -> Tables:
    """Atomically replace the staging and quarantine tables of the given feeds.

    Returns the stored staging tables. With `strict`, any invalid row raises `InvalidRowsError`
    before anything is written.
    """
    if strict:
        require_valid(raw)
    with lake.staging.change() as change, unsorted_writes(lake.spark, FOLDERS_PER_FEED):
        run_concurrently(
            lake.spark, [partial(_rebuild_feed, change, *item) for item in raw.items()]
        )
    return {feed: change.read(feed.staged_table) for feed in raw}


def extend_staging(raw: Tables, lake: Lake, strict: bool = False) -> None:
    """Stage new raw rows incrementally, producing the same tables as a full rebuild.

    Processed row counts are tracked per source file and load timestamp, so loads may arrive in
    parts or out of order. A feed is fully rebuilt if it has no tracked counts, or if previously
    processed raw rows have moved or their counts have changed.
    """
    with lake.staging.change() as change, unsorted_writes(lake.spark, FOLDERS_PER_FEED):
        loaders = run_concurrently(
            lake.spark,
            [partial(_IncrementalFeed, change, *item) for item in raw.items()],
        )
        if strict:
            require_valid({loader.feed: loader.new_rows for loader in loaders})
        run_concurrently(lake.spark, [loader.stage for loader in loaders])


def try_strict_rebuild(raw: Tables, lake: Lake) -> DataFrame:
    """Try a strict rebuild and report each feed's staging state without raising on invalid rows."""
    invalid_counts: Mapping[str, int] = {}
    try:
        rebuild_staging(raw, lake, strict=True)
    except InvalidRowsError as error:
        log.warning("staging was not rebuilt: %s", error)
        invalid_counts = error.invalid_rows
    return union_all(
        rows.selectExpr(
            f"'{feed.name}' AS feed",
            f"bigint({invalid_counts.get(feed.name, 0)}) AS invalid_rows",
            f"{not invalid_counts} AS published",
            "count(*) AS staged_rows",
        )
        for feed, rows in lake.staged_tables().items()
    )


def require_valid(raw: Tables) -> None:
    """Validate all feeds in one pass and raise `InvalidRowsError` if any row is invalid."""
    invalid_rows = union_all(
        quarantined_rows(rows, feed).selectExpr(f"'{feed.name}' AS feed", "violations")
        for feed, rows in raw.items()
    )
    failures_by_feed = invalid_rows.groupBy("feed").agg(
        F.count("*").alias("invalid_rows"), F.min("violations")[0].alias("example")
    )
    if failures := sorted(failures_by_feed.collect()):
        raise InvalidRowsError(failures)


def reconcile_row_counts(raw: Tables, lake: Lake) -> DataFrame:
    """Break down each feed's raw row count into keyless, quarantined, duplicate and staged rows."""
    staging = lake.staging.snapshot()
    status_dfs = [
        literal_rows(lake.spark, "feed string", [(feed.name,) for feed in raw])
    ]
    for feed, rows in raw.items():
        feed_name = F.lit(feed.name).alias("feed")
        status_dfs += [
            rows.select(feed_name, has_key(feed).alias("keyed")),
            staging.read(feed.quarantine_table).select(
                feed_name, F.expr("1 AS invalid")
            ),
            staging.read(feed.staged_table).select(feed_name, F.expr("1 AS staged")),
        ]
    count_exprs = (
        "count(keyed) AS raw_rows",
        "count_if(NOT keyed) AS keyless_rows",
        "count(invalid) AS invalid_rows",
        "count_if(keyed) - count(invalid) - count(staged) AS repeat_rows",
        "count(staged) AS staged_rows",
    )
    return union_all(status_dfs).groupBy("feed").agg(*map(F.expr, count_exprs))


def _rebuild_feed(change: Change, feed: Feed, rows: DataFrame) -> None:
    change.clear(feed.intake_table)
    change.clear(feed.staged_table)
    rejected = change.append_accepted(
        feed.staged_table, stage_or_quarantine(rows, feed)
    )
    change.replace(feed.quarantine_table, rejected)


class _IncrementalFeed:
    """Incremental loader that finds a feed's new raw rows by comparing with its intake table."""

    PORTION = ["origin", "loaded_at"]

    def __init__(self, change: Change, feed: Feed, rows: DataFrame):
        self.feed = feed
        self._change = change
        self._rows = rows
        rows_with_source = _with_source_file(rows)
        batches = rows_with_source.groupBy(self.PORTION).agg(
            F.count("*").alias("raw_rows"), F.min("written").alias("written")
        )
        batches = materialize(batches, "portions")
        processed = change.read(feed.intake_table)
        self._continues = bool(change.paths(feed.intake_table)) and (
            filter_new_rows(processed, batches, processed.columns).isEmpty()
        )
        self._portions, self.new_rows = batches, rows
        if self._continues:
            self._portions = filter_new_rows(batches, processed, self.PORTION)
            # Filter on modification time so Spark prunes older files without opening them.
            min_mtime = self._portions.agg(F.min("written")).first()[0]
            recent_rows = rows_with_source.filter(F.col("written") >= min_mtime)
            new_rows = recent_rows.join(self._portions, self.PORTION, "semi").select(
                *rows.columns
            )
            self.new_rows = materialize(new_rows, "new-rows")

    def stage(self) -> None:
        """Merge the new rows, or rebuild the feed if needed, and record the processed batches."""
        if not self._continues:
            _rebuild_feed(self._change, self.feed, self._rows)
        elif self._portions.isEmpty():
            return
        else:
            self._merge()
        self._change.append(self.feed.intake_table, self._portions)

    def _merge(self) -> None:
        """Insert new keys, and restage from full history where a late row may be the earliest."""
        change = self._change
        feed = self.feed
        key = list(self.feed.key)
        validated = materialize(stage_or_quarantine(self.new_rows, feed), "judged-rows")
        change.append(
            feed.quarantine_table,
            validated.dropna(subset="rejected").select("rejected.*"),
        )
        incoming = validated.filter("rejected IS NULL")
        existing = change.read(feed.staged_table)
        candidates, _ = sieve(
            existing, F.xxhash64(*key), incoming.select(F.xxhash64(*key))
        )
        joined = incoming.join(
            candidates.selectExpr(*key, "loaded_at AS staged_at"), key
        )
        matched = materialize(
            joined.selectExpr(*key, "loaded_at <= staged_at AS contested"), "seen"
        )
        change.append(feed.staged_table, filter_new_rows(incoming, matched, key))
        conflicts = matched.filter("contested")
        if not conflicts.isEmpty():
            ids = conflicts.select(feed.id_column)
            versions = materialize(
                self._rows.join(ids, feed.id_column, "semi"), "versions"
            )
            change.upsert(feed.staged_table, stage(versions, feed), key)


def _with_source_file(raw: DataFrame) -> DataFrame:
    """Add `origin` (CSV path, else Parquet path) and `written` (Parquet modification time)."""
    try:
        metadata = raw.metadataColumn("_metadata")
        path, mtime = metadata["file_path"], F.unix_micros(
            metadata["file_modification_time"]
        )
    except AnalysisException:
        path, mtime = F.lit(""), F.lit(0)
    return raw.withColumns(
        {"origin": F.coalesce("source_path", path), "written": mtime}
    )

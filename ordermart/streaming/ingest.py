"""Watch the landing folder and load new or corrected CSV files into the raw tables."""

import time
from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame

from ordermart.jobs.ingest import load_delivery, find_pending_file_batches
from ordermart.sources.lake import Lake
from ordermart.sources.landing import DEFAULT_ALIASES, MAX_FILES_PER_BATCH
from ordermart.sources.scratch import new_scratch_path
from ordermart.streaming.base import POLL_SECONDS, trigger

FILES_PER_POLL = 10


class FolderWatcher:
    """Runs a streaming `query` that loads up to `files_per_poll` files per poll.

    Files must be added atomically and are left in place. If `poll_seconds` is None, the query
    processes the available files and terminates. As a context manager, it stops the query on exit.

    Polls missed while another is running are coalesced: they share one listing, one file scan and
    one commit, but each keeps its own load timestamp. The ingestion rate therefore depends only on
    the two settings, and a backlog does not require a new listing every few files.

    Spark's file source is unsuitable because it never rereads a path and skips folders whose names
    start with a dot or an underscore. Instead, the stream acts only as a timer, and each
    micro-batch compares the folder with the lake's file log. The log is committed with the rows,
    so it tracks the job's progress and makes replays and restarts idempotent.
    """

    def __init__(
        self,
        folder: str,
        lake: Lake,
        poll_seconds: float | None = POLL_SECONDS,
        files_per_poll: int = FILES_PER_POLL,
        aliases: Mapping[str, str] = DEFAULT_ALIASES,
    ):
        self._folder = folder
        self._lake = lake
        self._aliases = aliases
        self._poll_seconds = poll_seconds
        self._files_per_poll = files_per_poll
        self._polled_at = time.monotonic()
        self._complete_as_of = float("-inf")
        ticks = (
            lake.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.foreachBatch(self._poll).trigger(
            **trigger(poll_seconds)
        )
        self.query = writer.start(
            checkpointLocation=new_scratch_path(lake.spark, "watcher")
        )

    def catch_up(self) -> None:
        """Block until all files currently in the folder are processed or the query terminates."""
        requested_at = time.monotonic()
        while (
            not self.query.awaitTermination(0.05)
            and self._complete_as_of < requested_at
        ):
            continue

    def __enter__(self) -> "FolderWatcher":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.query.stop()

    def _poll(self, _batch: DataFrame, _batch_id: int) -> None:
        listed_at = time.monotonic()
        max_files = self._files_per_poll * self._polls_due(listed_at - self._polled_at)
        self._polled_at = listed_at
        pending = find_pending_file_batches(
            self._folder, self._lake, self._aliases, max_files
        )
        for file_batch in islice(pending, None if self._poll_seconds is None else 1):
            load_delivery(file_batch, self._lake, self._files_per_poll)
            if len(file_batch.routes) < max_files:
                self._complete_as_of = listed_at

    def _polls_due(self, elapsed_seconds: float) -> int:
        """Return the number of polls due, capped to fit one file batch but always at least one."""
        max_polls = MAX_FILES_PER_BATCH // self._files_per_poll
        due_polls = (
            int(elapsed_seconds / self._poll_seconds)
            if self._poll_seconds
            else max_polls
        )
        return max(min(due_polls, max_polls), 1)

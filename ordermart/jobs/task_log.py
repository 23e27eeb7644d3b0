"""A persistent log of task attempts, used to resume a failed run."""

import json
import logging
import re
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from ordermart.sources import files
from ordermart.sources.lake import Lake

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"


class PermanentError(Exception):
    """A non-retryable failure caused by the data."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed task and the delay between attempts."""

    retries: int = 2
    wait_seconds: float = 300


class TaskLog:
    """Logs each task attempt of a run as a JSON file under `runs/<run_id>` in the lake."""

    def __init__(self, lake: Lake, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id):
            raise ValueError(f"a run id must be a plain folder name, not {run_id!r}")
        self._spark = lake.spark
        self._folder = f"{lake.root}/runs/{run_id}"

    def attempts(self) -> list[dict[str, Any]]:
        """Return logged attempts, oldest first, with `task`, `outcome`, `ended_at` and `error`."""
        if not files.exists(self._spark, self._folder):
            return []
        names = sorted(
            n for n in files.walk(self._spark, self._folder) if n.endswith(".json")
        )
        return [
            json.loads(files.read_text(self._spark, f"{self._folder}/{n}"))
            for n in names
        ]

    def run(self, tasks: Mapping[str, Callable[[], Any]], retry: RetryPolicy) -> None:
        """Run incomplete tasks in order, aborting on a permanent error or exhausted retries."""
        completed = {
            entry["task"] for entry in self.attempts() if entry["outcome"] == SUCCEEDED
        }
        for name, task in tasks.items():
            if name not in completed:
                self._run_with_retries(name, task, retry)

    def _run_with_retries(
        self, name: str, task: Callable[[], Any], retry: RetryPolicy
    ) -> None:
        for retries_left in range(retry.retries, -1, -1):
            try:
                task()
            except Exception as error:
                self._record(name, FAILED, repr(error))
                if not retries_left or isinstance(error, PermanentError):
                    raise
                time.sleep(retry.wait_seconds)
            else:
                self._record(name, SUCCEEDED)
                return

    def _record(self, task: str, outcome: str, error: str | None = None) -> None:
        log.log(
            logging.WARNING if error else logging.INFO,
            "%s %s %s",
            task,
            outcome,
            error or "",
        )
        ended_at = datetime.now(UTC).isoformat()
        entry = {"task": task, "outcome": outcome, "ended_at": ended_at, "error": error}
        path = f"{self._folder}/{len(self.attempts()) + 1:04d}.json"
        files.create_text(self._spark, path, json.dumps(entry))

"""Create and configure a Spark session, and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins with a hot seller, product or order key rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state holds every key seen so far. With RocksDB it need not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A daily run generates several hundred classes. Those that stay cached also stay JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ordermart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; `settings` adds to or overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to `folders` partition directories concurrently.

    Otherwise Spark first sorts each task's rows by output partition, which can spill to disk.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_limit = spark.conf.get(conf_key)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(conf_key, max(int(previous_limit), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_limit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that a small table does not leave the cluster idle.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

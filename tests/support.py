"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ordermart.feeds import FEEDS, Feed
from ordermart.jobs.task_log import RetryPolicy
from ordermart.session import build_session
from ordermart.sources.literals import literal_rows

NO_RETRY = RetryPolicy(retries=0)

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def data_folder(scale: str) -> str:
    """Return the directory of generated marketplace tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def local_session(folder: os.PathLike) -> SparkSession:
    """Create a local SparkSession that writes only under `folder` and uses a time zone with DST."""
    spark = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={folder}",
            "spark.checkpoint.dir": f"{folder}/checkpoints",
            "spark.sql.warehouse.dir": f"{folder}/catalog",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def raw(spark: SparkSession, feed: Feed, *batches: Iterable[tuple]) -> DataFrame:
    """Build a raw DataFrame from one list of rows per load batch, padding rows with nulls."""
    num_columns = len(feed.columns)
    timestamped_rows = [
        (*row, *[None] * (num_columns - len(row)), datetime(2024, 1, day))
        for day, batch in enumerate(batches, 1)
        for row in batch
    ]
    return literal_rows(spark, feed.raw_schema, timestamped_rows)


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, nulls first, ignoring floating-point rounding noise."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, values), key=sort_key)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect and sort a DataFrame's rows, optionally selecting columns or SQL expressions."""
    return sort_rows((result.selectExpr(*columns) if columns else result).collect())


def without_surrogate_keys(result: DataFrame) -> DataFrame:
    """Drop the surrogate key columns, whose values are arbitrary."""
    entities = ("customer", "seller", "product", "order", "item", "payment")
    return result.drop(*(f"{entity}_key" for entity in entities))


def run_sql(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB statement over the raw tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = f"{folder}/{feed.raw_table}.parquet"
            connection.execute(f"CREATE VIEW {feed.raw_table} AS FROM '{path}'")
        return connection.execute(sql).fetchall()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Yield a list populated on exit with (description, row count) for each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_execution_ids() -> range:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return range(0 if executions.isEmpty() else executions.last().executionId() + 1)

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    prior_execution_count = len(get_execution_ids())
    yield scans
    for execution_id in get_execution_ids()[prior_execution_count:]:
        pairs = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(pair.split(" -> ", 1) for pair in pairs if pair)
        for node in seq_to_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                [rows_metric] = [
                    m
                    for m in seq_to_list(node.metrics())
                    if m.name() == "number of output rows"
                ]
                rows_read = metric_values.get(str(rows_metric.accumulatorId()), "0")
                scans.append((node.desc(), int(rows_read.replace(",", ""))))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match a DuckDB statement over the raw tables in `folder`."""
    sql_schema = run_sql(f"DESCRIBE {sql}", folder)
    expected = sort_rows(run_sql(sql, folder))
    expected_dtypes = [
        (name, DUCKDB_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result.dtypes == expected_dtypes
    actual = rows(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

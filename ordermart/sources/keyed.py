"""Hash-bucketed tables for key lookups that avoid a full scan.

Each key hashes to one of a fixed number of buckets, and rows are written sorted by bucket in small
row groups. A lookup filters on a bounded set of bucket ids, and Parquet skips every row group
whose dictionary contains none of them.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import run_concurrently
from ordermart.sources import files
from ordermart.sources.scratch import COMPRESSION, new_scratch_path

BUCKET_COLUMN = "_slot"
NUM_BUCKETS = 1 << 16
ROW_GROUP_BYTES = 1 << 20

# Above this many buckets, a filter prunes too little to justify its planning cost; use a full scan.
MAX_FILTER_BUCKETS = NUM_BUCKETS // 16


def collect_buckets(rows: DataFrame, *keys: str) -> list[list[int]]:
    """Collect the distinct bucket ids of each key column in `rows`."""
    return list(rows.agg(*(F.collect_set(_bucket_id(key)) for key in keys)).first())


def write_by_key(rows: DataFrame, key: str, folder: str) -> None:
    """Write rows with their bucket id, clustered for lookups by `key`."""
    bucketed_df = (
        rows.withColumn(BUCKET_COLUMN, _bucket_id(key))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )
    writer = bucketed_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(folder, compression=COMPRESSION)


def prune_buckets(df: DataFrame, buckets: Collection[int] | None) -> DataFrame:
    """Filter to `buckets` (all if None) and drop the bucket column. May return extra rows."""
    if buckets is not None and len(buckets) <= MAX_FILTER_BUCKETS:
        df = df.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
            if buckets
            else "false"
        )
    return df.drop(BUCKET_COLUMN)


class KeyedTable:
    """A table materialized once in the checkpoint folder for repeated key lookups."""

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        folder = new_scratch_path(spark, f"by-{key}")
        write_by_key(rows, key, folder)
        reader = spark.read.schema(f"{rows.schema.toDDL()}, {BUCKET_COLUMN} int")
        self._stored = reader.parquet(files.escape_glob(folder))

    def near(self, buckets: Collection[int]) -> DataFrame:
        """Return a superset of the rows in `buckets`."""
        return prune_buckets(self._stored, buckets)


def create_keyed_tables(*dfs: DataFrame) -> list[KeyedTable]:
    """Materialize DataFrames concurrently, each keyed by its first column."""
    writes = [partial(KeyedTable, df, df.columns[0]) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, writes)


def _bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("int")

"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import run_concurrently
from ordermart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WIDE_ROW_GROUP_BYTES = 8 << 20

# Snappy, Spark's default, only compresses repeated byte sequences, so it does not shrink ids.
COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subfolder of the checkpoint folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        checkpoint_dir = context.getCheckpointDir()
    return files.qualify_path(
        spark, f"{checkpoint_dir}/{context.applicationId}/{label}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None, wide: bool = False
) -> DataFrame:
    """Write `rows` and read them back, to truncate lineage and give Spark accurate size statistics.

    Spark reads thousands of rows from a row group per batch, so `wide` rows use small row groups.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, label)
    options = {"parquet.block.size": WIDE_ROW_GROUP_BYTES} if wide else {}
    rows.write.options(**options).parquet(
        folder, partitionBy=partition_by, compression=COMPRESSION
    )
    return spark.read.schema(rows.schema).parquet(files.escape_glob(folder))


def materialize_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, [partial(materialize, df, label) for label, df in dfs.items()]
    )

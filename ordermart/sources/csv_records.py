"""Parallel reader for RFC 4180 CSV files whose quoted fields may span multiple lines.

Spark's multi-line CSV reader uses one task per file, cannot number records, and does not detect a
file truncated inside a quoted field. This reader splits files into blocks as plain text instead.
Whether a line starts inside quotes depends only on the parity of the preceding quotes, so each
block numbers its records for both cases, and a running sum over the blocks selects the right one.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import union_all
from ordermart.sources import files

# Pickle by value: the counting UDF runs in Python workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = " \t\n\r\f\v"

# Matches everything up to the next unquoted comma.
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

# Per line, within its block: the parity of the preceding quotes and the running record counts.
RUNNING_COUNTS = {
    "toggled": "boolean",
    "begun_if_outside": "long",
    "begun_if_inside": "long",
}

# Maximum size of a single Spark value, in bytes.
LONGEST_VALUE = 2**31 - 16

# Hadoop's checksummed local file system cannot open a file with a colon in its name.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def csv_records(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the records of the files at `paths`, relative to `folder`, for use within the context.

    Columns are `path`, `record_no` (0 for the header), `fields` and `broken`. Blank lines are
    skipped. A file with unbalanced quotes yields a single row with `broken` set to true. A record
    over Spark's size limit, e.g. from two stray quotes, fails the job with an error naming the file.
    """
    lines = _read_numbered_lines(spark, folder, paths).persist()
    try:
        yield _records(
            lines, _compute_block_offsets(lines, files.qualify_path(spark, folder))
        )
    finally:
        lines.unpersist()


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, trimming whitespace outside and inside the quotes."""
    trim_chars = F.lit(WHITE_SPACE)

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.btrim(inner, trim_chars)).otherwise(field)

    fields = F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN)),
    ).otherwise(F.split(record, ","))
    return F.transform(
        F.transform(fields, lambda field: F.btrim(field, trim_chars)), unquote
    )


def _read_numbered_lines(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> DataFrame:
    """Read lines with running record counts per block, for both initial quote states."""
    reader = (
        spark.read.options(**RAW_LOCAL_FS_OPTIONS)
        if ":" in "".join(paths)
        else spark.read
    )
    lines = reader.text(
        [files.escape_glob(f"{folder}/{path}") for path in paths], lineSep="\n"
    )
    counts_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RUNNING_COUNTS.items()
    )
    counts_udf = F.arrow_udf(
        _compute_running_counts, counts_schema
    ).asNondeterministic()
    return (
        lines.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_id",
            "value AS text",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
            r"value RLIKE r'\S' AS filled",
        )
        .withColumn(
            "so_far", counts_udf(F.xxhash64("uri", "block"), "toggles", "filled")
        )
        .select("*", "so_far.*")
        .drop("so_far")
    )


def _compute_running_counts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute running counts per block. Tasks read lines in order, so no shuffle is needed."""
    current_block = None
    for batch in batches:
        blocks, toggles, non_blank = map(np.array, batch)
        toggled = np.zeros(len(blocks), bool)
        record_counts = np.zeros((2, len(blocks)), np.int64)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
        ):
            if blocks[start] != current_block:
                current_block = blocks[start]
                toggle_count = 0
                offsets = 0
            span = slice(start, end)
            toggled[span] = (toggle_count + toggles[span].cumsum() - toggles[span]) % 2
            record_starts = non_blank[span] & [~toggled[span], toggled[span]]
            record_counts[:, span] = offsets + record_starts.cumsum(axis=1)
            toggle_count = toggle_count + toggles[span].sum()
            offsets = record_counts[:, end - 1 : end]
        yield pa.StructArray.from_arrays(
            [toggled, *record_counts], list(RUNNING_COUNTS)
        )


def _compute_block_offsets(lines: DataFrame, folder_uri: str) -> DataFrame:
    """Return each block's file, initial quote state and record offset."""
    file_window = Window.partitionBy("uri")
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    has_unclosed_quote = F.sum("toggles").over(file_window) % 2 == 1
    continuation_bytes = F.sum(F.expr("if(starts_inside AND begun = 0, size, 0)"))
    too_long = (
        continuation_bytes.over(Window.partitionBy("uri", "begun_before"))
        > LONGEST_VALUE
    )
    size_error = F.raise_error(
        F.concat(F.lit("a record is too long for Spark in "), "uri")
    )
    return (
        lines.groupBy("uri", "block")
        .agg(
            F.sum("toggles").alias("toggles"),
            F.sum(F.octet_length("text")).alias("size"),
            F.max("begun_if_outside").alias("if_outside"),
            F.max("begun_if_inside").alias("if_inside"),
        )
        .withColumn(
            "starts_inside", F.zeroifnull(F.sum("toggles").over(preceding)) % 2 == 1
        )
        .withColumn("begun", F.expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn("begun_before", F.zeroifnull(F.sum("begun").over(preceding)))
        .select(
            "uri",
            "block",
            "starts_inside",
            "begun_before",
            F.substr(decoded_uri, F.lit(len(folder_uri.rstrip("/")) + 2)).alias("path"),
            F.when(~has_unclosed_quote & too_long, size_error)
            .otherwise(has_unclosed_quote)
            .alias("broken"),
        )
    )


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    numbered = lines.join(
        F.broadcast(blocks.filter("NOT broken")), ["uri", "block"]
    ).selectExpr(
        "*",
        "begun_before + if(starts_inside, begun_if_inside, begun_if_outside) - 1 AS record_no",
        "toggles = 1 OR toggled != starts_inside AS is_fragment",
    )
    single_line = numbered.filter("filled AND NOT is_fragment").select(
        "path", "record_no", "text"
    )
    fragments = F.sort_array(F.collect_list(F.struct("block", "line_id", "text")))
    multi_line = (
        numbered.filter("is_fragment")
        .groupBy("path", "record_no")
        .agg(F.array_join(fragments["text"], "\n").alias("text"))
    )
    records = single_line.unionByName(multi_line).select(
        "path",
        "record_no",
        split_fields(F.col("text")).alias("fields"),
        F.lit(False).alias("broken"),
    )
    return union_all(
        [records, blocks.filter("broken AND block = 0").select("path", "broken")]
    )

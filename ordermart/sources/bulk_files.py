"""Bulk-index files: newline-delimited JSON with an action line before every document."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import to_json_document
from ordermart.sources import files

# Prefix of every action line. No document can contain it, as document values are strings or null.
ACTION_PREFIX = '{"index":{'


def to_bulk_pairs(documents: DataFrame, index: str, id_column: str) -> DataFrame:
    """Serialize each action line and its document into one `value`, so a pair is never split."""
    metadata = F.struct(F.lit(index).alias("_index"), F.col(id_column).alias("_id"))
    action = F.to_json(F.struct(metadata.alias("index")))
    pair = F.concat_ws("\n", action, to_json_document(documents.columns))
    return documents.select(pair.alias("value"))


def write_bulk_files(
    documents: DataFrame, path: str, index: str, id_column: str
) -> None:
    """Write the documents to a new directory, one file per task."""
    to_bulk_pairs(documents, index, id_column).write.text(path)


def read_bulk_files(
    spark: SparkSession, paths: Sequence[str], field_types: Mapping[str, str]
) -> DataFrame:
    """Parse bulk files into `doc_id`, `index_name` and the given fields, cast to the given types.

    Records are delimited by the action prefix, not by newlines, so input splits keep pairs intact.
    """
    pairs = spark.read.text(
        [files.escape_glob(path) for path in paths], lineSep=ACTION_PREFIX
    )
    lines = pairs.filter("value != ''").select(F.split("value", "\n").alias("lines"))
    action = F.concat(F.lit(ACTION_PREFIX), F.col("lines")[0])
    parsed_df = lines.select(
        F.from_json(action, "index struct<_index: string, _id: string>").alias(
            "action"
        ),
        F.from_json(F.col("lines")[1], "map<string, string>").alias("document"),
    )
    return parsed_df.selectExpr(
        "action.index._id AS doc_id",
        "action.index._index AS index_name",
        *(
            f"cast(document['{name}'] AS {dtype}) AS {name}"
            for name, dtype in field_types.items()
        ),
    )

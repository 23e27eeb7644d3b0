"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage is a function of (spark, docs, sf_dir). Its output is checkpointed as Parquet under
`spark.checkpoint.dir` and read back by the next stage, so losing an executor recomputes at most
part of one stage. All stages but the last preserve the input columns, including any extra ones.
Empty input produces empty output, and there is no limit on text length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.exact_dedup import drop_exact_duplicates
from ordermart.llm.jaccard_join import drop_near_duplicates
from ordermart.llm.language_id import filter_by_language, train_language_model
from ordermart.llm.mixing import mix
from ordermart.llm.packing import pack_chunks
from ordermart.session import build_session
from ordermart.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a dominant language, using a classifier trained on their labels.

    Drops texts that are null or empty, or have no letters or no dominant language. A null `lang`
    only excludes a document from the training sample; if all labels are null, the result is empty.
    """
    return filter_by_language(
        docs, train_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties).

    Null text is treated as empty. Duplicate rows and rows without an id are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts without words are never clustered, so they are kept. Duplicate rows and rows without an
    id are dropped.
    """
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SIMILARITY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count.

    A document appears once per epoch with its original id, and one text per source is truncated to
    fit the word budget. Texts without words and rows without an id are dropped; duplicate input
    rows count once.
    """
    mixed = mix(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning token id segments with their sequence and offset.

    Duplicate rows and rows without an id are included. A null text yields only the end token.
    """
    return pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("location", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.location).write.parquet(args.output)


if __name__ == "__main__":
    main()

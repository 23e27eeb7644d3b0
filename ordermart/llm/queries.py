"""The corpus operators with their production settings, as functions of (spark, location).

`location` is a directory with the Parquet tables `documents` (doc_id, text, lang, source), `labels`
(doc_id, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url). Vocabulary files are
read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.exact_dedup import find_duplicate_groups, remove_whitespace
from ordermart.llm.jaccard_join import SimilarityConfig, find_similar_components
from ordermart.llm.language_id import predict_language, train_language_model
from ordermart.llm.licences import scan_licences
from ordermart.llm.mixing import cyclic_weights, plan_mix
from ordermart.llm.packing import pack_chunks, tokenize_and_chunk
from ordermart.llm.tables import assign_fold, deduplicate_by_id, select_texts
from ordermart.llm.token_counts import ByteTokenizer, count_tokens, line_sections
from ordermart.llm.token_ids import WordEncoder
from ordermart.llm.toxicity import predict_toxicity, train_toxicity_model
from ordermart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ordermart.llm.vector_search import build_index
from ordermart.sources import files

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(n=5, percent=75)
SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))
MAX_EPOCHS = 3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one Parquet table of a corpus."""
    return spark.read.parquet(files.escape_glob(f"{location}/{name}.parquet"))


def held_out() -> Column:
    """Flag documents in the 25% holdout set, which is excluded from classifier training."""
    return F.coalesce(assign_fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias(
        "held_out"
    )


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks no longer than a training sequence."""
    encoder = WordEncoder(_vocabulary_path(tokenizer_dir, "word_bpe_49k.json"))
    return tokenize_and_chunk(documents, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def top_k_search(spark: SparkSession, location: str) -> DataFrame:
    """For every twentieth vector, find the top 20 other vectors by integer inner product.

    Each component x is first quantized to floor(64 x).
    """

    def quantize(component: Column) -> Column:
        # Unlike `floor`, this preserves non-finite components, so their vectors are filtered out.
        scaled = 64 * component.cast("double")
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")

    vectors = read_table(spark, location, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    hits = build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)
    return hits.withColumn("score", F.col("score").try_cast("long"))


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a network trained without the holdout set."""
    documents = read_table(spark, location, "documents")
    prediction = predict_language(
        F.col("text"), train_language_model(documents.filter(~held_out()))
    )
    return documents.select("doc_id", held_out(), prediction.alias("found")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Plan how many words to sample per document, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, location, "documents")
    return plan_mix(documents, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)


def sequence_packing(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks = build_training_chunks(
        read_table(spark, location, "documents"), tokenizer_dir
    )
    chunks = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def jaccard_join(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return find_similar_components(
        read_table(spark, location, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Detect known licences in each document."""
    return scan_licences(read_table(spark, location, "documents"))


def toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without holdout labels."""
    documents = read_table(spark, location, "documents")
    labels = read_table(spark, location, "labels").filter(~held_out())
    prediction = predict_toxicity(
        F.col("text"), train_toxicity_model(documents, labels)
    )
    return documents.select("doc_id", held_out(), prediction.alias("found")).selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        f"int(found.score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "found.toxic_windows",
    )


def token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per line of each document; a multiline token counts toward its last line."""
    tokenizer = ByteTokenizer(_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return count_tokens(
        read_table(spark, location, "documents"),
        tokenizer,
        line_sections(F.col("text")),
    )


def exact_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and add a checksum of the normalized text."""
    texts = deduplicate_by_id(
        select_texts(read_table(spark, location, "documents")), "doc_id"
    )
    normalized = remove_whitespace(F.col("text"))
    checksums = texts.select("doc_id", F.sha2(normalized, 256).alias("text_sha256"))
    return find_duplicate_groups(texts, normalized).join(checksums, "doc_id")


def url_filter(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to the URL language models."""
    return classify_urls(read_table(spark, location, "pages"), URL_RULES)


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)

"""Licence detection by hashing canonicalized text, using only built-in Spark functions.

Texts that differ only in case, punctuation, layout, copyright lines or equivalent spellings share
a canonical form, whose SHA-256 digest is matched against those of known licences. Only entire
segments match, so a sentence that merely mentions a licence, or a licence with one changed word,
is not reported. The segments are the full text, to detect licence files, and each paragraph and
line, to detect notices embedded in other documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.licence_texts import iter_built_in_texts
from ordermart.llm.tables import join_side_table, select_texts
from ordermart.sources import files
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize

# Matches a line like "// Copyright (c) 2020 Name" and any "All rights reserved" line right after.
COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n]{0,16}?(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{])|(?:\(c\)|©) *+\d{4})"
    r"[^\n]*+(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+(?![^\n]))?"
)
PUNCTUATION = r"[^\p{L}\p{N}\n]+"

# Maps spelling variants in licence texts (with spaces removed) to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return the `licence` and `text` of common notices and short licences."""
    return literal_rows(spark, "licence string, text string", iter_built_in_texts())


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file in a directory as a `licence` (the file name without `.txt`) and `text`."""
    texts = spark.read.text(files.escape_glob(directory), wholetext=True)
    licence_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(licence_id.alias("licence"), F.col("value").alias("text"))


def scan_licences(
    documents: DataFrame, reference: DataFrame | None = None
) -> DataFrame:
    """Return each `doc_id` with its detected `licences` and any full-text match, `whole_licence`.

    `reference` has one `licence` and `text` per variant and defaults to `built_in_licences`. If
    variants share a canonical form, the identifier that sorts first is used. `licences` is sorted
    and may be empty. `digest` hashes the full canonical text, for counting unknown variants.

    Null text is treated as empty and matches nothing; long texts are never truncated. Rows with
    the same id, including a null id, are merged into one row with all their licences. Other
    columns are ignored, and empty input produces an empty result.
    """
    reference = (
        built_in_licences(documents.sparkSession) if reference is None else reference
    )
    digests = (
        reference.select(
            "licence", _canonicalize(_normalize_lines(F.col("text"))).alias("form")
        )
        .filter("licence IS NOT NULL AND form != ''")
        .groupBy(F.sha2("form", 256).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    text = F.col("letters")
    paragraphs = F.when(text.contains("\n\n"), F.split(text, "\n\n")).otherwise(
        F.array()
    )
    segment_array = F.concat(F.array(text), paragraphs, F.split(text, "\n"))
    segments = (
        select_texts(documents)
        .select("doc_id", _normalize_lines(F.col("text")).alias("letters"))
        .select("doc_id", F.posexplode_outer(segment_array).alias("place", "unit"))
        .select(
            "doc_id", "place", F.sha2(_canonicalize(F.col("unit")), 256).alias("digest")
        )
    )
    return (
        join_side_table(segments, materialize(digests, "licences"), "digest", "left")
        .filter("place = 0 OR licence IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set("licence")).alias("licences"),
            F.expr("min(licence) FILTER (WHERE place = 0) AS whole_licence"),
            F.expr("min(digest) FILTER (WHERE place = 0) AS digest"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and newlines."""
    lines = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    lines = F.replace(
        F.regexp_replace(lines, COPYRIGHT_LINE, "\n"), F.lit(" & "), F.lit("and")
    )
    return F.regexp_replace(F.replace(lines, F.lit(" ")), PUNCTUATION, "")


def _canonicalize(normalized: Column) -> Column:
    """Remove newlines from the output of `_normalize_lines` and standardize its spelling."""
    canonical = F.replace(normalized, F.lit("\n"))
    for variant, standard in SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(standard))
    return canonical

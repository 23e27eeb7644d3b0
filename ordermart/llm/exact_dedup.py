"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each level splits the groups on the next byte range, that level's
radix digit. A group is final once it has a single member or no bytes left to compare, so two
documents share a final group only if all their bytes match. No hash digests are used.

Most documents are unique after the first digit, so the rest of their text is never shuffled.
Groups are only aggregated and joined, never collected, so a text can have any number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import (
    join_side_table,
    deduplicate_by_id,
    only_ids,
    select_texts,
    without_ids,
)
from ordermart.operators.joins import lookup_join, union_all
from ordermart.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

# Bytes per digit. Widths grow to limit the number of levels and cover Spark's maximum string size.
DIGIT_WIDTHS = (1 << 7, 1 << 10, 1 << 13, 1 << 17, 1 << 21, 1 << 25, (1 << 31) - 1)


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace from `text`, treating null as an empty string."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return F.coalesce(text, F.lit(""))


def find_duplicate_groups(
    documents: DataFrame, dedup_key: Column | None = None
) -> DataFrame:
    """Return each `doc_id` with its group's `keep_id` and `group_size`, and a `kept` flag.

    Documents are duplicates if they match on `dedup_key`, an expression over `text` that defaults
    to the text with whitespace removed. Each group keeps the document with the most code points,
    breaking ties by smallest id.

    Null and empty texts are duplicates of each other. Texts are compared in full at any length.
    Rows with a null id are dropped, and rows sharing an id count as one document. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(select_texts(documents), "doc_id"), dedup_key
    )


def drop_exact_duplicates(
    documents: DataFrame, dedup_key: Column | None = None
) -> DataFrame:
    """Return one row, with all columns, for each document kept by `find_duplicate_groups`."""
    documents = deduplicate_by_id(documents, "doc_id")
    duplicate_ids = (
        _find_duplicate_groups(select_texts(documents), dedup_key)
        .filter("NOT kept")
        .select("doc_id")
    )
    return without_ids(documents, materialize(duplicate_ids, "copies"))


def _find_duplicate_groups(texts: DataFrame, dedup_key: Column | None) -> DataFrame:
    dedup_key = (
        remove_whitespace(F.col("text"))
        if dedup_key is None
        else F.coalesce(dedup_key, F.lit(""))
    )
    members = _radix_partition(texts, dedup_key.cast("binary"))
    groups = members.groupBy("group").agg(
        F.min(F.struct(-F.col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members, groups, "group").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _radix_partition(texts: DataFrame, dedup_key: Column) -> DataFrame:
    """Return each document's `code_points` and final `group`, labeled by its smallest member id."""
    digits = [
        F.substring("bytes", 1 + sum(DIGIT_WIDTHS[:level]), width).alias(
            f"digit_{level}"
        )
        for level, width in enumerate(DIGIT_WIDTHS)
    ]
    first_digits = texts.withColumn("bytes", dedup_key).select(
        "doc_id",
        F.zeroifnull(F.length("text")).alias("code_points"),
        F.lit(0).cast("long").alias("group"),
        digits[0],
    )
    levels = [_split_groups(materialize(first_digits, "first-digits"), 0)]
    # Store one column per digit so that column pruning limits each level to the bytes it needs.
    remaining_digits = materialize(
        only_ids(texts, levels[0].filter("NOT final").select("doc_id"))
        .withColumn("bytes", dedup_key)
        .select("doc_id", *digits[1:]),
        "digits",
    )
    while not (unresolved := levels[-1].filter("NOT final").drop("final")).isEmpty():
        level = len(levels)
        level_digits = remaining_digits.select("doc_id", f"digit_{level}")
        levels.append(
            _split_groups(join_side_table(level_digits, unresolved, "doc_id"), level)
        )
    return union_all(levels).filter("final").drop("final")


def _split_groups(members: DataFrame, level: int) -> DataFrame:
    """Split each group on this level's digit and flag the subgroups that are `final`."""
    group_keys = ["group", f"digit_{level}"]
    is_last_digit = F.length(group_keys[1]) < DIGIT_WIDTHS[level]
    subgroups = members.groupBy(group_keys).agg(
        F.min("doc_id").alias("part"),
        (is_last_digit | (F.count("*") == 1)).alias("final"),
    )
    regrouped = lookup_join(members, subgroups, group_keys).selectExpr(
        "doc_id", "code_points", "part AS group", "final"
    )
    return materialize(regrouped, "radix-level")

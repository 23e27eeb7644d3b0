"""DataFrame helpers shared by the corpus operators: ids, folds, sampling and side-table joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.dedup import deduplicate_by_key
from ordermart.operators.joins import lookup_join, union_all
from ordermart.sources.scratch import materialize

# Broadcast threshold in values (rows times columns). Assumes that individual values are small.
BROADCAST_VALUES = 2_000_000


def assign_fold(key: Column, num_folds: int) -> Column:
    """Assign a stable, zero-based fold: the CRC-32 of the key as a string, modulo `num_folds`."""
    return F.crc32(key.cast("string").cast("binary")) % num_folds


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop null ids and keep the first row per id, ordered by all columns as strings, nulls last.

    Only the ids are shuffled unless duplicates are found.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    if rows.groupBy(F.col(id_column).alias("id")).count().filter("count > 1").isEmpty():
        return rows
    aliases = [f"c{position}" for position in range(len(rows.columns))]
    sort_keys = [f"cast({alias} AS string) NULLS LAST" for alias in aliases]
    key = aliases[rows.columns.index(id_column)]
    return deduplicate_by_key(rows.toDF(*aliases), [key], sort_keys).toDF(*rows.columns)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with intermediate columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def join_side_table(
    rows: DataFrame, side_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized side table of small values that is unique on the join key.

    The side table is broadcast if it is within `BROADCAST_VALUES`. Otherwise, both sides are
    shuffled and hot keys are split.
    """
    if _is_broadcastable(side_df):
        return rows.join(
            F.broadcast(side_df), [on] if isinstance(on, str) else list(on), how
        )
    return lookup_join(rows, side_df, on, how)


def join_by_doc_id(
    documents: DataFrame, side_df: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Join a side table on `doc_id`: an inner join, or a left join if `keep_others` is set.

    If `side_df` is too large to broadcast but its id bitmap is not, only the matching documents
    are shuffled.
    """
    if _is_broadcastable(side_df) or not _is_broadcastable(
        bitmap := _build_bitmap(side_df.select("doc_id"))
    ):
        return join_side_table(
            documents, side_df, "doc_id", "left" if keep_others else "inner"
        )
    matched = lookup_join(
        _filter_by_bitmap(documents, bitmap, "left_semi"), side_df, "doc_id"
    )
    unmatched = (
        [_filter_by_bitmap(documents, bitmap, "left_anti")] if keep_others else []
    )
    return union_all([matched, *unmatched])


def only_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in the single-column `ids` table (left semi join)."""
    return _filter_by_ids(documents, ids, "left_semi")


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in the single-column `ids` table (left anti join)."""
    return _filter_by_ids(documents, ids, "left_anti")


def balanced_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most `size` rows by `doc_id` hash, with an equal quota for each `label`.

    Rows are prefiltered by hash to slightly more than their label's quota, so only about `size`
    rows are shuffled. The sample does not depend on the partitioning.
    """
    counts = (
        rows.groupBy("label").agg(F.count("*").alias("rows")).limit(size + 1).toArrow()
    )
    if len(counts) > size:
        raise ValueError(f"a sample of {size} rows cannot hold every label")
    quota = size // max(len(counts), 1)
    hash_fraction = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / (
        1 << 52
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, *rows.columns)
    )
    return (
        rows.join(F.broadcast(rows.sparkSession.createDataFrame(counts)), "label")
        .filter(hash_fraction * F.col("rows") < 1.2 * quota + 20)
        .withColumn("place", row_num)
        .filter(F.col("place") <= quota)
        .select(*rows.columns)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() * len(df.columns) <= BROADCAST_VALUES


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter by broadcasting the ids or their bitmap; shuffle only if both are too large."""
    ids = ids.toDF("listed_id")
    if _is_broadcastable(ids):
        ids = F.broadcast(ids)
    elif _is_broadcastable(bitmap := _build_bitmap(ids)):
        return _filter_by_bitmap(documents, bitmap, how)
    return documents.join(ids, documents["doc_id"] == ids["listed_id"], how)


def _build_bitmap(ids: DataFrame) -> DataFrame:
    """Build an exact, sparse bitmap with one row per non-empty `page` of 64 consecutive ids."""
    page, bit = _page_and_bit(ids[0])
    return materialize(
        ids.groupBy(page.alias("page")).agg(F.bit_or(bit).alias("bits")), "bitmap"
    )


def _filter_by_bitmap(documents: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    page, bit = _page_and_bit(documents["doc_id"])
    in_bitmap = (page == bitmap["page"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return documents.join(F.broadcast(bitmap), in_bitmap, how)


def _page_and_bit(doc_id: Column) -> tuple[Column, Column]:
    doc_id = doc_id.cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_id, 6), bit

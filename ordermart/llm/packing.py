"""Packing tokenized documents into training sequences with little padding.

A document is split into chunks only if it is longer than a sequence. The histogram of chunk lengths
feeds a cutting-stock solver, whose patterns provide one slot per chunk. Chunks are then ranked
within their length class, and the n-th chunk is assigned to the class's n-th slot. Only the
histogram, at most one row per possible length, is collected to the driver.

    chunks = tokenize_and_chunk(documents, TokenEncoder(path), capacity=4096, end_id=2)
    sequences = assemble_sequences(pack_chunks(chunks, capacity=4096), capacity=4096, pad_id=0)

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    to_binary_array,
    offsets,
    broadcast_model,
    concat_ranges,
    split_batches,
)
from ordermart.llm.cutting_stock import (
    PatternUsage,
    build_cutting_plan,
    select_length_classes,
)
from ordermart.llm.tables import join_side_table, select_texts
from ordermart.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder
from ordermart.operators.ranking import with_running_totals
from ordermart.sources.literals import literal_rows
from ordermart.sources.scratch import materialize

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_SCHEMA = "width long, first long, end long, per_sequence long, first_sequence long"


def tokenize_and_chunk(
    documents: DataFrame, encoder: TokenEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of up to `capacity` tokens.

    Each chunk has its `doc_id`, its `start` offset and `length`, the document's total token count
    in `doc_tokens`, and its token `ids`.

    Null or empty text produces one chunk containing only `end_id`. Every row is treated as a
    separate document, even with a null or duplicate id, so all epochs of a mix are packed. Other
    columns are ignored, and empty input produces an empty result.
    """
    get_encoder = broadcast_model(encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(bounds) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], end_id), offsets(lengths)
                    ),
                }
            )

    return select_texts(documents).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int, max_classes: int = 256) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    `chunks` needs `doc_id`, `start` and a `length` from 1 to `capacity`; other columns are kept.
    For the solver, lengths are rounded up into at most `max_classes` classes. Chunks in a class
    are ranked by hash, so sequences mix unrelated documents and the result is deterministic.
    """
    spark = chunks.sparkSession
    length = F.col("row.length")
    rows = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    staged = materialize(
        rows.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    histogram = (
        staged.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if any(value is None for value, _ in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    lengths, counts = np.array(sorted(histogram), np.int64).reshape(-1, 2).T
    widths = select_length_classes(lengths, counts, max_classes)
    classes = np.searchsorted(widths, lengths)
    plan = build_cutting_plan(
        widths, np.bincount(classes, counts).astype(np.int64), capacity
    )

    # Safe to broadcast: one row per length and a few per class, both bounded by the parameters.
    width_lookup = zip(lengths.tolist(), widths[classes].tolist())
    width_lookup = F.broadcast(
        literal_rows(spark, "length long, width long", width_lookup)
    )
    slots = F.broadcast(literal_rows(spark, SLOT_SCHEMA, _slot_ranges(widths, plan)))
    metadata = staged.select("piece", "row.doc_id", "row.start", length).join(
        width_lookup, "length"
    )
    sort_keys = [
        F.xxhash64("doc_id", "start"),
        *map(F.col, ("doc_id", "start", "length", "piece")),
    ]
    assigned = (
        with_running_totals(metadata, sort_keys, {"rank": F.lit(1)}, within=["width"])
        .join(slots, "width")
        .filter("first < rank AND rank <= end")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first - 1) DIV per_sequence"),
        )
    )
    offset = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY width DESC, rank) - length"
    )
    positions = materialize(
        assigned.selectExpr("piece", "sequence_id", f"{offset} AS offset"), "places"
    )
    return join_side_table(staged, positions, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def padded_length(num_tokens: Column, capacity: int) -> Column:
    """Return the length after padding: `num_tokens` if it is a power of two, else `capacity`."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per `sequence_id` with its `tokens` count, padded `ids` and chunk metadata.

    `pieces` holds each chunk's `offset`, `length`, `doc_id` and `start`, for the attention mask.
    """
    meta_cols = ["offset", "length", "doc_id", "start"]
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(
            F.collect_list(F.struct(F.struct(*meta_cols).alias("place"), "ids"))
        ).alias("all"),
    )
    ids = F.aggregate("all.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    num_bytes = (
        padded_length(F.col("tokens"), capacity) * TOKEN_ID_DTYPE.itemsize
    ).cast("int")
    padded = F.rpad(ids, num_bytes, F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()))
    return sequences.select(
        "sequence_id", "tokens", padded.alias("ids"), F.col("all.place").alias("pieces")
    )


def _slot_ranges(widths: np.ndarray, plan: list[PatternUsage]) -> Iterator[tuple]:
    """Yield the rank range for each length class in each pattern, as `SLOT_SCHEMA` rows."""
    allocated, first_sequence = [0] * len(widths), 0
    for repeats, pattern in plan:
        for class_idx in np.flatnonzero(pattern):
            first = allocated[class_idx]
            per_sequence = int(pattern[class_idx])
            allocated[class_idx] += repeats * per_sequence
            yield int(widths[class_idx]), first, allocated[
                class_idx
            ], per_sequence, first_sequence
        first_sequence += repeats

"""Token counts per field or section, attributed through character offsets.

Encoding each section separately produces different tokens than the model will see, and counts that
do not sum to the document total. Instead, each document is encoded once in full. Each token is
mapped to its character span, the spans are joined to the section intervals, and an attribution rule
assigns tokens that cross a boundary. This runs in a single pass without a shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    get_bytes_and_offsets,
    offsets,
    broadcast_model,
    concat_ranges,
    split_batches,
)

# Standard byte-level BPE pre-tokenization pattern, written to avoid deep backtracking.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s"
)

# Each rule picks a token's anchor character. The token counts toward sections containing it.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

SECTIONS_TYPE = "array<struct<name: string, start: long, length: long>>"
TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section_no int, section string, start long, end long,"
    " tokens long, crossing_tokens long, doc_tokens long"
)


class ByteTokenizer:
    """A byte-level BPE tokenizer loaded from a `tiktoken` rank file on the driver."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks_file = Path(path).read_bytes()
        self.pattern = pattern

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token. Special tokens are encoded as plain text."""
        return self._sizes[self._encoding.encode_to_numpy(text, disallowed_special=())]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self.ranks_file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # With no special tokens defined, tiktoken would check for one at every character.
        placeholder_tokens = {"<|endoftext|>": len(self._sizes)}
        return tiktoken.Encoding(
            "ranks",
            pat_str=self.pattern,
            mergeable_ranks=self._ranks,
            special_tokens=placeholder_tokens,
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes


def line_sections(text: Column) -> Column:
    """Return one section per line, including its newline. An empty text has one line."""
    return F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "\n"),
        lambda line: _next_section("line", F.length(line) + 1),
    )


def count_field_tokens(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "last",
) -> DataFrame:
    """Concatenate `fields` with `separator` and run `count_tokens` with one section per field.

    Null fields are treated as empty. Tokens attributed to a separator count only in `doc_tokens`.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(_section(name, start, F.length(value)))
        start = start + F.length(value) + len(separator)
    text = F.concat_ws(separator, *values)
    sections = F.array(*sections)
    records = documents.select("doc_id", text.alias("text"), sections.alias("sections"))
    return count_tokens(records, tokenizer, F.col("sections"), rule)


def count_tokens(
    documents: DataFrame, tokenizer: ByteTokenizer, sections: Column, rule: str = "last"
) -> DataFrame:
    """Return one row per section of each `text`, with the number of `tokens` attributed to it.

    `sections` is an array of (name, start, length) in zero-based code points. A section with a null
    start begins where the previous one ends. Sections may overlap or leave gaps, and are clipped
    to the text. `rule` attributes a token by its `first`, `middle` or `last` character; `last` is
    the default because a word's token includes its leading space. If the sections cover the text
    without gaps or overlaps, their counts sum to `doc_tokens`. `crossing_tokens` counts the tokens
    that cross a section's boundary.

    Null text is treated as empty, and a document without sections gets one empty, unnamed section.
    Texts are never truncated. Rows are counted independently, including duplicates and rows with a
    null id. Other columns are ignored, and empty input returns an empty result.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"the rule is one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    get_tokenizer = broadcast_model(tokenizer)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _attribute_tokens(batch, get_tokenizer(), rule)
            for batch in split_batches(batches)
        )

    default_sections = F.array(_next_section(None, F.lit(0))).cast(SECTIONS_TYPE)
    return (
        documents.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            sections.cast(SECTIONS_TYPE).alias("sections"),
        )
        .withColumn(
            "sections",
            F.when(F.size("sections") > 0, F.col("sections")).otherwise(
                default_sections
            ),
        )
        .mapInArrow(process_partition, TOKEN_COUNTS_SCHEMA)
    )


def _section(name: str | None, start: Column, length: Column) -> Column:
    return F.struct(
        F.lit(name).alias("name"), start.alias("start"), length.alias("length")
    )


def _next_section(name: str | None, length: Column) -> Column:
    return _section(name, F.lit(None), length)


def _attribute_tokens(
    batch: pa.RecordBatch, tokenizer: ByteTokenizer, rule: str
) -> pa.RecordBatch:
    """Interval-join tokens to sections. Character offsets are batch-wide, so spans are sorted."""
    data, byte_offsets = get_bytes_and_offsets(batch["text"])
    byte_to_char = offsets(data & 0xC0 != 0x80)
    token_sizes = [tokenizer.token_sizes(text) for text in batch["text"].to_pylist()]
    token_offsets = offsets(np.concatenate(token_sizes))
    first_char = byte_to_char[token_offsets[:-1] + 1] - 1
    last_char = byte_to_char[token_offsets[1:]] - 1

    counts = batch["sections"].value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    section_numbers = concat_ranges(np.ones_like(counts), counts)
    sections = batch["sections"].flatten()
    text_offsets = byte_to_char[byte_offsets]
    start, end = np.clip(
        _resolve_intervals(sections, section_numbers == 1),
        0,
        np.diff(text_offsets)[doc_indices],
    )
    low = start + text_offsets[doc_indices]
    high = end + text_offsets[doc_indices]

    anchors = ATTRIBUTION_RULES[rule](first_char, last_char)
    num_overlapping = (first_char.searchsorted(high) - last_char.searchsorted(low)) * (
        high > low
    )
    num_contained = (last_char.searchsorted(high) - first_char.searchsorted(low)).clip(
        0
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "section_no": section_numbers.astype(np.int32),
            "section": sections.field("name"),
            "start": start,
            "end": end,
            "tokens": anchors.searchsorted(high) - anchors.searchsorted(low),
            "crossing_tokens": num_overlapping - num_contained,
            "doc_tokens": np.array(list(map(len, token_sizes)))[doc_indices],
        }
    )


def _resolve_intervals(
    sections: pa.StructArray, is_first_section: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return section start and end offsets, accumulating lengths from the last explicit start."""
    _, explicit_starts, lengths = sections.flatten()
    lengths = lengths.fill_null(0).to_numpy().clip(0)
    is_anchor = is_first_section | np.array(explicit_starts.is_valid())
    anchor_indices = np.maximum.accumulate(np.arange(len(sections)) * is_anchor)
    prefix_sums = offsets(lengths)[:-1]
    starts = (
        explicit_starts.fill_null(0).to_numpy()[anchor_indices]
        + prefix_sums
        - prefix_sums[anchor_indices]
    )
    return starts, starts + lengths

"""Helpers for processing Arrow batches of text in bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_BATCH_BYTES = 2 << 20
WORD_CACHE_BYTES = 16 << 20


def broadcast_model(model: T) -> Callable[[], T]:
    """Broadcast a fixed-size model. Tasks on the same worker share one instance and its caches."""
    broadcast = SparkSession.active().sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(model)}
    )

    def load_model() -> T:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["pickled"])
        return cache["model"]

    return load_model


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with about `target_bytes` of `text`, split at row boundaries."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = offsets(lengths)[:-1] // target_bytes
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS; reused workers would otherwise retain it between tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each slice of `values` delimited by `bounds`."""
    offsets_buffer = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, data]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text i has the vocabulary indices `codes[bounds[i]:bounds[i+1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (space, tab, LF, VT, FF and CR). Nulls yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty],
        offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive per-word function in a table of at most `max_bytes` bytes.

    When the cache is full, the newest half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._compute, self._capacity = compute, max_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "value": compute([])}
        )

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        # Build the hash table on the requested words, which are far fewer than the cached words.
        matches = (
            pc.index_in(self._known["word"], distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        values = self._compute(misses.to_numpy(zero_copy_only=False).tolist())
        entries = pa.concat_tables(
            [self._known, pa.table({"word": misses, "value": values})]
        )
        self._known = entries
        while self._known.nbytes > self._capacity:
            self._known = self._known.take(np.arange(len(self._known) // 2))
        return entries["value"].take(cache_indices).combine_chunks()

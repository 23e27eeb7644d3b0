"""Sets of word n-grams (shingles), as 64-bit hashes.

Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text with fewer than n
words produces a single shingle of all its words. Null or blank text produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.llm.batches import offsets, concat_ranges, split_batches, split_words


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 64-bit integers."""
    multipliers = [xxhash.xxh64_intdigest(bytes([i]), seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, plus per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)
    counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than n words still forms a shingle.
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + (n - 1) * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, counts)] = vocab_hashes[words.codes]
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for position, multiplier in enumerate(hash_multipliers(n, seed=0)):
        ngrams += padded[position : position + len(ngrams)] * multiplier

    counts = np.maximum(counts - n + 1, counts > 0)
    ngrams = ngrams[concat_ranges(starts, counts)]
    bounds = offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ngrams[start:end].sort()
    distinct_mask = np.ones(len(ngrams), bool)
    distinct_mask[1:] = ngrams[1:] != ngrams[:-1]
    distinct_mask[bounds[:-1][counts > 0]] = True
    return ngrams[distinct_mask], offsets(distinct_mask)[bounds]


def extract_shingles(text: Column, n: int) -> Column:
    """Return the text's distinct shingles as an array column."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        arrays = [pa.array([], pa.list_(pa.int64()))]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            values, bounds = compute_shingle_sets(batch["text"], n)
            arrays.append(
                pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            )
        return pa.concat_arrays(arrays)

    return shingles(text)

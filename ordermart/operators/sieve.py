"""Prefiltering with a broadcast Bloom filter, so that only candidate rows need a shuffle."""

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources import files

# Maximum filter size in 64-bit words, independent of the key count so it can always be broadcast.
# With five million keys, the false positive rate is below 10%.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 2

# Below this size, shuffling the whole table is faster than an extra pass over its keys.
WORTHWHILE_BYTES = 4 << 20


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether the input files are large enough to justify an extra pass over the keys."""
    file_sizes = (
        files.size(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )
    return any(
        total_bytes >= WORTHWHILE_BYTES for total_bytes in accumulate(file_sizes)
    )


def sieve(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the 64-bit `key_hash`.

    Uses a Bloom filter built from the single-column `hashes_df`. The first result contains every
    true match, plus false positives that increase with the number of hashes.
    """
    word_index, bitmask = _word_and_bits(hashes_df[0])
    bloom_df = F.broadcast(
        hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    word_index, bitmask = _word_and_bits(key_hash)
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def _word_and_bits(key_hash: Column) -> tuple[Column, Column]:
    one, bitmask = F.lit(1).cast("long"), F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), bitmask

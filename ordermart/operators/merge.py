"""New-row detection and surrogate key generation for incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sieve import sieve, should_prefilter
from ordermart.sources.scratch import materialize


def filter_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target, for an insert-only merge."""
    return source_df.join(target_df.select(*keys), list(keys), "left_anti")


def filter_new_wide_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `filter_new_rows`, but for wide, file-backed rows that are mostly already loaded.

    For large inputs only the keys are compared, which avoids shuffling the discarded rows.
    """
    if not should_prefilter(source_df):
        return filter_new_rows(source_df, target_df, keys)
    new_keys_df = materialize(
        filter_new_rows(source_df.select(*keys), target_df, keys), "unseen-keys"
    )
    candidates_df, _ = sieve(
        source_df, F.xxhash64(*keys), new_keys_df.select(F.xxhash64(*keys))
    )
    # Compare structs for null-safe equality: a key containing a null always counts as new.
    key_structs_df = new_keys_df.select(F.struct(*keys).alias("_key"))
    return candidates_df.join(
        key_structs_df, F.struct(*keys) == F.col("_key"), "left_semi"
    )


def with_surrogate_key(df: DataFrame, key_column: str, above: int = 0) -> DataFrame:
    """Add a unique integer surrogate key greater than `above`, without a shuffle or a sort.

    Each task assigns keys from its own range, so keys have gaps and a retried task cannot collide
    with another. Assignment is nondeterministic, so write the result before joining to it. The key
    space supports about 10^9 write tasks; after that keys overflow to null and fail the
    warehouse's key check.
    """
    return df.withColumn(
        key_column, F.try_add(F.monotonically_increasing_id(), F.lit(above + 1))
    )

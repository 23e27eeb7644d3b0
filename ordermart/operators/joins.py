"""Skew-tolerant join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that lets adaptive query execution split skewed keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup table that was just deduplicated or
    grouped by the join key is not reshuffled, which would leave all rows of a hot key in one task.
    Adding a `hash(key) = 0` flag to the join keys forces a fresh shuffle on both sides, and unlike
    the hash itself, the flag compresses to almost nothing. Spark still broadcasts the lookup table
    when it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_flag_expr = f"xxhash64({', '.join(join_keys)}) = 0 AS _key_hash"
    joined_df = df.selectExpr("*", hash_flag_expr).join(
        lookup_df.selectExpr("*", hash_flag_expr), [*join_keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

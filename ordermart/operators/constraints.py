"""Unique and foreign key checks that return violations. Both pre-aggregate before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_unique_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its `row_count`."""
    counts = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    return counts.filter(
        " OR ".join(["row_count > 1", *(f"{col} IS NULL" for col in key_cols)])
    )


def find_foreign_key_violations(
    child_df: DataFrame,
    parent_df: DataFrame,
    key_cols: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return non-null child keys missing from `parent_df`, with a `row_count` by `per` and key."""
    non_null_df = child_df.dropna(subset=list(key_cols))
    counts = non_null_df.groupBy(*per, *key_cols).agg(F.count("*").alias("row_count"))
    return counts.join(parent_df.select(*key_cols), list(key_cols), "left_anti")

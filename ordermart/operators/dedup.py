"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL sort expressions in `order_by`.

    Spark keeps only the top row per key in each input partition before the shuffle, so even a hot
    key shuffles one row per task. The result is deterministic if `order_by` is a total order.
    """
    window = f"PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _position")
    return ranked.filter("_position = 1").drop("_position")

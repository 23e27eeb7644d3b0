"""Validate, cast and deduplicate raw string rows for staging.

Every raw row has exactly one outcome: dropped for a missing key, quarantined for an invalid value,
dropped as a later version of its key, or staged. Validation runs before deduplication, so an
invalid first version does not mask its correction. Everything up to `typed_rows` works on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import Feed
from ordermart.operators.dedup import deduplicate_by_key
from ordermart.operators.sieve import sieve, should_prefilter
from ordermart.sources.scratch import materialize

# Columns that define the arrival order of a key's versions, in order of precedence.
ARRIVAL_COLUMNS = ("loaded_at", "source_path", "record_no")


def has_key(feed: Feed) -> Column:
    """Return a predicate for rows whose key is present.

    In a composite key, an empty order id counts as present, although it matches no order.
    """
    if feed.number_column:
        return F.expr(
            f"{feed.id_column} IS NOT NULL AND {feed.number_column} IS NOT NULL"
        )
    return F.expr(f"{feed.id_column} IS NOT NULL AND {feed.id_column} != ''")


def is_valid(feed: Feed) -> Column:
    """Return a predicate for rows whose values all pass validation. Assumes the key is present."""
    return F.expr(" AND ".join(_is_valid_sql(feed, column) for column in feed.columns))


def violations(feed: Feed) -> Column:
    """Return a keyed row's invalid values as an array of (column_name, bad_value, reason)."""
    checks = ", ".join(
        f"""CASE WHEN NOT {_is_valid_sql(feed, column)} THEN named_struct(
            'column_name', '{column}', 'bad_value', {column},
            'reason', if({column} = '', 'empty_key', '{dtype.reason}')) END"""
        for column, dtype in feed.kinds.items()
    )
    return F.expr(f"array_compact(array({checks}))")


def quarantined_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows with their raw values and a `violations` column."""
    return raw_df.filter(has_key(feed) & ~is_valid(feed)).withColumn(
        "violations", violations(feed)
    )


def typed_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast all valid rows to their staging types, keeping duplicates and any arrival columns."""
    cast_exprs = [
        f"{dtype.typed(column)} AS {column}" for column, dtype in feed.kinds.items()
    ]
    return (
        raw_df.filter(has_key(feed))
        .filter(is_valid(feed))
        .selectExpr(*cast_exprs, *_arrival_columns(raw_df))
    )


def version_order(df: DataFrame, feed: Feed) -> list[str]:
    """Return the sort columns for a key's versions: arrival, then attributes. Nulls sort last."""
    return [*_arrival_columns(df), *feed.attributes]


def first_versions(
    typed_df: DataFrame, feed: Feed, within: tuple[str, ...] = ()
) -> DataFrame:
    """Return the first version of each key. `within` adds columns to the deduplication key."""
    order_by = [f"{column} NULLS LAST" for column in version_order(typed_df, feed)]
    return deduplicate_by_key(typed_df, feed.key + within, order_by).drop(
        *ARRIVAL_COLUMNS[1:]
    )


def latest_versions(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's version from its latest load, breaking ties as staging does."""
    load_time, *tiebreakers = version_order(typed_df, feed)
    order_by = [
        f"{load_time} DESC",
        *(f"{column} NULLS LAST" for column in tiebreakers),
    ]
    return deduplicate_by_key(typed_df, feed.key, order_by).drop(*ARRIVAL_COLUMNS[1:])


def stage(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Build a feed's staging table: the first valid version of each key and its `loaded_at`."""
    return first_versions(typed_rows(raw_df, feed), feed)


def stage_or_quarantine(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Combine `stage` and `quarantined_rows`, with quarantined rows in the `rejected` struct.

    Each value is cast once, and violations are computed only for the few invalid rows. Their
    shuffle key depends on row position, so `raw_df` must be read from storage: a retried task has
    to see its rows in the same order.

    For a large feed, key hashes are counted first so that rows with a unique key skip the shuffle.
    """
    keyed_df = raw_df.filter(has_key(feed))
    if not should_prefilter(raw_df):
        return _deduplicate_valid_rows(_cast_and_validate(keyed_df, feed), feed)
    key_hash = F.xxhash64(
        *(F.expr(feed.kinds[column].typed(column)) for column in feed.key)
    )
    duplicate_hashes = (
        keyed_df.groupBy(key_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    candidates_df, unique_df = sieve(
        keyed_df, key_hash, materialize(duplicate_hashes, "repeated-keys")
    )
    validated_df = _cast_and_validate(unique_df, feed).drop(*ARRIVAL_COLUMNS[1:])
    return validated_df.unionByName(
        _deduplicate_valid_rows(_cast_and_validate(candidates_df, feed), feed)
    )


def _cast_and_validate(keyed_df: DataFrame, feed: Feed) -> DataFrame:
    cast_exprs = [
        f"{dtype.typed(column)} AS {column}" for column, dtype in feed.kinds.items()
    ]
    rejected_struct = F.struct(*keyed_df.columns, violations(feed).alias("violations"))
    return (
        keyed_df.select("*", F.struct(*map(F.expr, cast_exprs)).alias("typed"))
        .withColumn(
            "valid",
            F.expr(" AND ".join(_is_valid_sql(feed, c, "typed") for c in feed.columns)),
        )
        .select(
            "typed.*",
            *_arrival_columns(keyed_df),
            F.when(~F.col("valid"), rejected_struct).alias("rejected"),
        )
    )


def _deduplicate_valid_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    # Give each invalid row a unique id so that it is neither dropped nor chosen over a valid row.
    group_id_expr = "if(rejected IS NULL, -1, monotonically_increasing_id()) AS loner"
    return first_versions(
        validated_df.selectExpr("*", group_id_expr), feed, within=("loner",)
    ).drop("loner")


def _is_valid_sql(feed: Feed, column: str, typed_struct: str | None = None) -> str:
    predicate = feed.kinds[column].accepts(
        column, typed_struct and f"{typed_struct}.{column}"
    )
    if column == feed.number_column:
        return predicate
    return f"({column} IS NULL OR {column} = '' OR {predicate})"


def _arrival_columns(df: DataFrame) -> list[str]:
    return [column for column in ARRIVAL_COLUMNS if column in df.columns]

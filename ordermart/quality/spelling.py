"""Fuzzy matching for categories that lack a translation only because they are misspelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import PRODUCTS, TRANSLATIONS
from ordermart.operators.constraints import find_foreign_key_violations
from ordermart.operators.dedup import deduplicate_by_key
from ordermart.operators.joins import lookup_join
from ordermart.plans.mart import Mart

CATEGORY_COLUMN = TRANSLATIONS.id_column


def suggest_category_corrections(mart: Mart) -> DataFrame:
    """Match each unknown category to a translated category within edit distance 1, if any.

    Matching normalizes case and separators (spaces, hyphens and underscores), including leading and
    trailing ones. An edit is a single-character insertion, deletion or substitution. To avoid a
    cross join, names are joined on their single-wildcard patterns: two names share a pattern if
    and only if they are at most one edit apart. The closest match is chosen, with ties broken by
    name in ascending order.
    """
    products = mart.staged(PRODUCTS)
    translations = mart.staged(TRANSLATIONS)
    unmatched_df = find_foreign_key_violations(
        products.filter(f"{CATEGORY_COLUMN} != ''"), translations, [CATEGORY_COLUMN]
    )
    known_patterns = _wildcard_patterns(
        translations.filter(f"{CATEGORY_COLUMN}_english IS NOT NULL")
    ).selectExpr(
        "pattern",
        f"{CATEGORY_COLUMN} AS suggested_name",
        f"{CATEGORY_COLUMN}_english AS category_name_en",
    )
    pattern_lookup = deduplicate_by_key(known_patterns, ["pattern"], ["suggested_name"])
    matches = lookup_join(_wildcard_patterns(unmatched_df), pattern_lookup, "pattern")
    matches = matches.withColumn("typos", F.expr("int(pattern.wildcard >= 0)"))
    return deduplicate_by_key(
        matches, [CATEGORY_COLUMN], ["typos", "suggested_name"]
    ).selectExpr(
        f"{CATEGORY_COLUMN} AS category_name_pt",
        "suggested_name",
        "category_name_en",
        "typos",
        "row_count AS product_count",
    )


def _wildcard_patterns(categories: DataFrame) -> DataFrame:
    """Explode each normalized name into its exact and single-wildcard patterns.

    At each position, a wildcard is either inserted or substituted for the character.
    """
    patterns_expr = """concat(
        transform(sequence(-1, length(plain)), i -> struct(plain AS rest, i AS wildcard)),
        transform(sequence(0, length(plain)), i ->
            struct(concat(left(plain, i), substr(plain, i + 2)) AS rest, i AS wildcard)))"""
    normalized_expr = (
        f"trim(regexp_replace(lower({CATEGORY_COLUMN}), '[ _-]+', ' ')) AS plain"
    )
    return categories.selectExpr("*", normalized_expr).selectExpr(
        "*", f"explode({patterns_expr}) AS pattern"
    )

"""Product category prediction from product measurements.

The model is Gaussian naive Bayes on log-transformed features. It is fitted in a single aggregation
and, unlike Spark ML's implementation, skips missing measurements instead of requiring imputation.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.feeds import PRODUCTS
from ordermart.functions.kinds import ParsedType
from ordermart.sources.scratch import materialize

MEASUREMENTS = [
    name for name, kind in PRODUCTS.kinds.items() if isinstance(kind, ParsedType)
]

# Variance prior (a standard deviation of about 30%) and its weight in pseudo-observations, so that
# a single-product category is neither given zero variance nor ignored.
PRIOR_VARIANCE = 0.1
PRIOR_WEIGHT = 3

# Penalty for a measurement never observed in a category, equivalent to three standard deviations.
UNSEEN_PENALTY = 9

# Approximate number of categories scored per page, so no task needs the whole model at once.
PAGE_SIZE = 1_000


def suggest_categories(staged_products: DataFrame, cutoff: date) -> DataFrame:
    """Train on categorized products loaded before `cutoff` and predict a category for the rest."""
    products = materialize(
        staged_products.selectExpr(
            "product_id",
            "product_category_name AS actual_category",
            f"coalesce(actual_category, '') != '' AND date(loaded_at) < DATE '{cutoff}' AS teaches",
            *(f"log1p({name}) AS {name}" for name in MEASUREMENTS),
        ),
        "product-features",
    )
    profiles = materialize(
        _build_category_profiles(products.filter("teaches")), "category-profiles"
    )
    page_count = max(math.ceil(profiles.count() / PAGE_SIZE), 1)
    pages = profiles.groupBy(F.expr(f"pmod(hash(category), {page_count}) AS page")).agg(
        F.collect_list(F.struct("*")).alias("profiles")
    )
    # Salt the join and replicate each page per salt, so that no single task receives all products.
    salt_count = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.withColumn("salt", F.expr(f"explode(sequence(0, {salt_count - 1}))"))
    best_in_page = f"""array_max(transform(profiles, c ->
        named_struct('score', {_log_posterior()}, 'category', c.category)))"""
    return (
        products.filter("NOT teaches")
        .withColumn("page", F.expr(f"explode(sequence(0, {page_count - 1}))"))
        .withColumn("salt", F.pmod(F.hash("product_id"), F.lit(salt_count)))
        .join(pages, ["page", "salt"], "left")
        .selectExpr("product_id", "actual_category", f"{best_in_page} AS best")
        .groupBy("product_id", "actual_category")
        .agg(F.max("best")["category"].alias("suggested_category"))
    )


def _build_category_profiles(train_df: DataFrame) -> DataFrame:
    agg_exprs = ["ln(count(*)) AS log_prior"]
    for name in MEASUREMENTS:
        agg_exprs += [
            f"avg({name}) AS mean_{name}",
            f"""(var_pop({name}) * count({name}) + {PRIOR_VARIANCE} * {PRIOR_WEIGHT})
                / (count({name}) + {PRIOR_WEIGHT}) AS variance_{name}""",
        ]
    return train_df.groupBy(F.col("actual_category").alias("category")).agg(
        *map(F.expr, agg_exprs)
    )


def _log_posterior() -> str:
    """Return SQL for a product's log posterior under category profile `c`, up to a constant."""
    penalties = [f"""if({name} IS NULL, 0, coalesce(
            pow({name} - c.mean_{name}, 2) / c.variance_{name} + ln(c.variance_{name}),
            {UNSEEN_PENALTY}))""" for name in MEASUREMENTS]
    return f"c.log_prior - ({' + '.join(penalties)}) / 2"

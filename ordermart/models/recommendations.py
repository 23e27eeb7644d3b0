"""Product recommendations based on buyers' purchase sequences.

The model is a Markov chain over products, with transitions counted in both directions over each
buyer's full history. Every purchased product, regardless of age, contributes its neighbours in the
chain as candidates, with best sellers as the fallback. No step generates all pairs of a buyer's
products, so the cost stays linear even if one buyer or product accounts for a third of the history.

Candidates far outnumber purchases, so they use integer ids: `buyer` is an arbitrary surrogate key,
and `product` is the product's sales rank, which also serves as the tiebreaker for equal scores.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.analytics.buyers import BUYER_KEY, filter_known_buyers
from ordermart.operators.joins import lookup_join, union_all
from ordermart.operators.merge import with_surrogate_key
from ordermart.operators.ranking import with_running_totals
from ordermart.plans.mart import Mart
from ordermart.sources.scratch import materialize, materialize_all

# Pseudo-count added to each product's buyer count, so a single co-occurrence cannot score highly.
PRIOR_BUYERS = 20

# Reserved `source` id for the best-seller list; product ids start at 1.
BEST_SELLERS = 0

# Multiplier for a list's read depth when it has yielded too few products that are new to a buyer.
DEPTH_GROWTH_FACTOR = 8


def recommend_products(mart: Mart, cutoff: date, n: int = 5) -> DataFrame:
    """Return the top `n` unpurchased products per buyer, using only purchases before `cutoff`."""
    if n < 1:
        raise ValueError("n must be at least 1")
    history = _purchase_history(mart, cutoff)
    popularity = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    sales_order = [F.desc("buyers"), F.asc("product_id")]
    buyers, products = materialize_all(
        buyers=with_surrogate_key(history.filter("age = 1").select(BUYER_KEY), "buyer"),
        products=with_running_totals(popularity, sales_order, {"product": F.lit(1)}),
    )
    product_ids = products.select("product_id", "product")
    purchases = lookup_join(
        lookup_join(history, buyers, BUYER_KEY), product_ids, "product_id"
    )
    purchases = materialize(purchases.select("buyer", "product", "age"), "owned")
    top_n = _top_recommendations(purchases, _ranked_candidates(purchases, products), n)
    decoded = lookup_join(lookup_join(top_n, product_ids, "product"), buyers, "buyer")
    return decoded.select(BUYER_KEY, "row_no", "product_id")


def _purchase_history(mart: Mart, cutoff: date) -> DataFrame:
    """Return each buyer's distinct products with their recency rank `age` (1 is the latest)."""
    sort_cols = ("purchase_date", "order_id", "order_item_id")
    purchases = (
        filter_known_buyers(mart.items(BUYER_KEY, "product_id", *sort_cols))
        .filter(f"purchase_date < DATE '{cutoff}'")
        .groupBy(BUYER_KEY, "product_id")
        .agg(F.max(F.struct(*sort_cols)).alias("last_bought"))
    )
    ranked = with_running_totals(
        purchases, [F.desc("last_bought")], {"age": F.lit(1)}, within=[BUYER_KEY]
    )
    return materialize(ranked.select(BUYER_KEY, "product_id", "age"), "history")


def _ranked_candidates(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank candidates per `source` product, and the best sellers, by `place` up to `place_end`."""
    adjacent_ages = "explode(array(age - 1, age + 1)) AS age"
    sources = purchases.selectExpr("buyer", "product AS source", adjacent_ages)
    transitions = (
        sources.join(purchases, ["buyer", "age"]).groupBy("source", "product").count()
    )
    transitions = lookup_join(
        transitions, products.selectExpr("product AS source", "buyers"), "source"
    )
    scored = transitions.selectExpr(
        "source", "product", f"count / (buyers + {PRIOR_BUYERS}) AS score"
    )
    scored = scored.union(products.select(F.lit(BEST_SELLERS), "product", F.lit(0.0)))
    return with_running_totals(
        scored, _score_order(), {"place": F.lit(1)}, within=["source"]
    )


def _paginate(candidates: DataFrame, page_size: int) -> DataFrame:
    """Split candidate lists into pages of `entries`, each with the `rank` of its last entry."""
    return candidates.groupBy(
        "source", F.expr(f"(place - 1) DIV {page_size} AS page")
    ).agg(
        F.collect_list(F.struct("product", "score")).alias("entries"),
        F.max(_sort_key()).alias("rank"),
        F.expr(f"(max(place_end) - 1) DIV {page_size} AS last_page"),
    )


def _top_recommendations(
    purchases: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` unpurchased products across a buyer's candidate lists, ranked by `row_no`.

    A product's score is its maximum across lists, so a list is read further only while its last
    read entry outranks the buyer's `n`-th candidate (the threshold algorithm, Fagin et al., 2001).
    """
    pages = materialize(_paginate(candidates, 2 * n), "lists")
    source_expr = f"explode(if(age = 1, array(product, {BEST_SELLERS}), array(product))) AS source"
    cursors = purchases.selectExpr("buyer", source_expr)
    requests = cursors.withColumn("page", F.lit(0).cast("long"))
    page = 0
    previous = []
    while True:
        entries = lookup_join(requests, pages, ["source", "page"]).select(
            "buyer", F.inline("entries")
        )
        top_n = materialize(
            _top_unpurchased(union_all([entries, *previous]), purchases, n), "proposals"
        )
        unfinished = pages.filter(f"page = {page} AND last_page > page")
        thresholds = top_n.filter(F.col("row_no") == n).select(
            "buyer", _sort_key().alias("bar")
        )
        cursors = lookup_join(
            lookup_join(cursors, unfinished, "source"), thresholds, "buyer", "left"
        )
        pending = cursors.filter("bar IS NULL OR rank < bar").select(
            "buyer", "source", "last_page"
        )
        pending = materialize(pending, "readers")
        if pending.isEmpty():
            return top_n
        end_page = (page + 1) * DEPTH_GROWTH_FACTOR - 1
        next_pages = (
            f"explode(sequence({page + 1}, least(last_page, {end_page}))) AS page"
        )
        requests = pending.selectExpr("buyer", "source", next_pages)
        page = end_page
        cursors = pending.drop("last_page")
        previous = [top_n.drop("row_no")]


def _top_unpurchased(candidates: DataFrame, purchases: DataFrame, n: int) -> DataFrame:
    window = Window.partitionBy("buyer").orderBy(*_score_order())
    return (
        union_all(
            [candidates, purchases.selectExpr("buyer", "product", "true AS owned")]
        )
        .groupBy("buyer", "product")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter("owned IS NULL")
        .select(
            "buyer", "product", "score", F.row_number().over(window).alias("row_no")
        )
        .filter(F.col("row_no") <= n)
    )


def _score_order() -> list[Column]:
    return [F.desc("score"), F.asc("product")]


def _sort_key() -> Column:
    """Return a struct whose ascending order matches `_score_order`."""
    return F.struct((-F.col("score")).alias("negated_score"), "product")

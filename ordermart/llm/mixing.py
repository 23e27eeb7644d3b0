"""Weighted mixing of corpus sources with exact word budgets.

A source's budget is filled by full epochs over its documents plus one partial epoch. The partial
epoch sorts documents by hash and stops where their cumulative size reaches the budget, truncating
the last document if needed. Running totals are range-partitioned, so neither a skewed source nor
the list of sources is processed by a single task.

Each source's plan reduces to an epoch count and a cutoff in that sort order. A document's position
relative to the cutoff depends only on its id, so the texts are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import join_side_table, deduplicate_by_id
from ordermart.operators.ranking import scalar_aggregate, with_running_totals
from ordermart.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Adds a non-negative `weight` to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting by source name. Unlisted sources, including null, get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pairs = chain.from_iterable(
            (name, float(weight)) for name, weight in weights.items()
        )
        weight_map = F.create_map(*map(F.lit, pairs)).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        return sources.withColumn("weight", weight)

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that repeats `cycle` over the sources in code point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(cycle)), index).alias("weight")
        )

    return add_weights


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return (
        F.when(text.isNull(), 0)
        .otherwise(F.regexp_count(text, F.lit(WORD)))
        .cast("long")
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each `doc_id` with its `size`, `source_size`, `target`, words `taken` and `source`.

    The total budget, `share` times the corpus word count, is split across sources by weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. The words sampled from a source, including repeats, sum to its target rounded to a
    whole word. The result is deterministic.

    Null text has size 0 and is never sampled. A null source is treated like any other source. Rows
    with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and
    empty input produces an empty result.
    """
    projected = documents.select("doc_id", "text", "source")
    plan = _build_plan(
        deduplicate_by_id(projected, "doc_id"), weighting, share, max_epochs, seed
    )
    taken_expr = "epochs * size + partial AS taken"
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "origin.source"
    )


def mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by `plan_mix`, emitting a document once per epoch that includes it.

    In each source, the row that exhausts the budget has its text truncated after the last sampled
    word. All other values, including the id, are unchanged.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    plan = _build_plan(documents, weighting, share, max_epochs, seed)
    candidate = F.when(
        F.col("partial") > 0, F.struct(_random_sort_struct(seed), "partial", "size")
    )
    cutoffs = plan.groupBy("origin", "epochs").agg(F.max(candidate).alias("last"))
    non_blank = documents.filter(F.col("text").cast("string").rlike(WORD))
    keyed = non_blank.select(
        _source_join_key(), _random_sort_struct(seed), F.struct("*").alias("row")
    )
    replicated = (
        join_side_table(keyed, materialize(cutoffs, "cuts"), "origin")
        .withColumn("copies", F.expr("epochs + if(place <= last.place, 1, 0)"))
        .filter("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))
    )
    text = F.col("row.text").cast("string")
    exceeds_budget = F.expr(
        "epoch > epochs AND place = last.place AND last.partial < last.size"
    )
    truncated = F.when(
        exceeds_budget, _truncate_words(text, F.col("last.partial").cast("int"))
    )
    rows = replicated.select(
        F.col("row").withField("text", truncated.otherwise(text)).alias("row")
    )
    return rows.select("row.*")


def _build_plan(
    documents: DataFrame,
    weighting: Weighting,
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each document with its source's targets and its word count in the `partial` epoch."""
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative")
    size = word_count(F.col("text").cast("string")).alias("size")
    sizes = documents.select(F.col("doc_id").cast("long"), _source_join_key(), size)
    sizes = materialize(sizes, "sizes")
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(weighting(sources.select("*", "origin.source")), "sources")
    cumulative = with_running_totals(
        sizes, _random_sort_keys(seed), {"so_far": F.col("size")}, within=["origin"]
    )
    targets = materialize(
        _compute_source_targets(sources, share, max_epochs), "targets"
    )
    partial_words = F.expr("greatest(0, least(size, rest - (so_far - size)))")
    return join_side_table(cumulative, targets, "origin").withColumn(
        "partial", partial_words
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _random_sort_keys(seed: int) -> list[Column]:
    """Return pseudorandom sort keys: a seeded hash of `doc_id`, then `doc_id` as a tiebreaker."""
    doc_id = F.col("doc_id").cast("long")
    return [F.xxhash64(doc_id, F.lit(seed)), doc_id]


def _random_sort_struct(seed: int) -> Column:
    id_hash, doc_id = _random_sort_keys(seed)
    return F.struct(id_hash.alias("draw"), doc_id.alias("doc_id")).alias("place")


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a remainder of `rest` words.

    Every source gets the same rate of words per unit of weight, up to its cap. Sources saturate in
    ascending order of cap / weight. Assuming that exactly the first n are saturated gives a lower
    bound on the rate, and the bound is exact for some n, so the rate is the maximum over all n.
    """
    with_limits = sources.withColumn("limit", F.col("source_size") * float(max_epochs))
    cumulative = with_running_totals(
        with_limits.filter("weight > 0"),
        [F.expr("limit / weight"), F.col("origin")],
        {"limits": F.col("limit"), "weights": F.col("weight")},
    )
    words_left = scalar_aggregate(sources, F.sum("source_size")) * share - F.expr(
        "limits - limit"
    )
    weight_left = F.expr("weights_end - weights + weight")
    rate = (
        cumulative.select((words_left / weight_left).alias("rate"))
        .agg(F.max("rate"))
        .first()[0]
    )
    target = F.least("limit", F.col("weight") * (rate or 0.0))
    budget = F.least(F.round(target).cast("long"), F.floor("limit"))
    return with_limits.withColumns({"target": target, "budget": budget}).selectExpr(
        "origin",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )


def _truncate_words(text: Column, max_words: Column) -> Column:
    return F.array_join(F.slice(F.split(text, WORD_END), 1, max_words), "")

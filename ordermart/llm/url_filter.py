"""Rule-based URL filtering, falling back on the likelihood ratio of two character n-gram models.

URLs that match a rule serve as training data. One variable-order Markov model is trained on the
allowed URLs and one on the blocked URLs. Witten-Bell smoothing weights a long context by how often
it was observed and otherwise backs off to shorter ones. A URL's score is its per-character
log-likelihood ratio, which a logistic regression fitted on held-out examples converts to a
probability.

The models are stored as tables that grow with the corpus, with no pruning or sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.calibration import fit_logistic
from ordermart.llm.tables import join_side_table, assign_fold
from ordermart.operators.joins import lookup_join
from ordermart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
START, END = "\x02", "\x03"

# Uniform fallback probability for unseen characters.
BASE_PROBABILITY = 1 / 256
# One of these folds is held out from training and used to calibrate the score.
CALIBRATION_FOLDS = 5
SCORE_STEPS_PER_NAT = 200


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs with the prefix `path` on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host and path, which identify the rule in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the matching `rule` and its verdict (`ruled`).

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches,
    `rule` and `ruled` are null.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    path = F.regexp_extract(url, HOST_AND_PATH, 2)
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return (
        pages.select(
            "page_id", url.alias("url"), host.alias("host"), path.alias("path")
        )
        .withColumn("won", F.coalesce(*rule_matches, F.lit(None).cast("array<string>")))
        .selectExpr(
            "page_id", "url", "host", "path", "won[0] AS rule", "won[1] AS ruled"
        )
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_chance` per row.

    A matching rule determines the verdict. Otherwise the URL is blocked if `block_chance`, which
    assumes equal class priors, exceeds `threshold`. The models use `order` characters of context.
    The probability is 0.5 unless both classes have training and calibration examples.

    Null URLs are treated as empty. These and URLs without `://` have an empty host and path and are
    classified by the models. URLs are never truncated. Every row gets a result, including
    duplicates and rows with a null id, but URLs are deduplicated for training. Other columns are
    ignored, and empty input returns an empty result.
    """
    rule_results = materialize(apply_url_rules(pages, rules), "urls")
    urls = rule_results.select("url", "ruled").distinct()
    urls = materialize(
        urls.withColumn("url_id", F.monotonically_increasing_id()), "distinct-urls"
    )
    scores = materialize(
        _score_urls(urls, compute_log_ratios(urls, order), order), "url-scores"
    )
    intercept, slope = _calibrate(
        scores.filter(F.col("ruled").isNotNull() & _is_calibration_row())
    )
    block_probability = 1 / (1 + F.exp(-intercept - slope * F.col("log_ratio")))
    verdict = F.coalesce(
        "ruled", F.when(block_probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return lookup_join(rule_results, scores.drop("ruled"), "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        block_probability.alias("block_chance"),
    )


def compute_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Train both models and return one row per distinct URL n-gram (`gram`) with its `log_ratio`.

    `log_ratio` is log P(last character | context) for blocked URLs minus the same for allowed URLs,
    as labeled by `ruled`. Lower-order counts are aggregated from the highest-order counts, so the
    URLs are scanned only once.
    """
    verdicts = (ALLOW, BLOCK)
    training_label = F.when(~_is_calibration_row(), F.col("ruled")).alias("counted")
    ngram_counts = materialize(
        urls.select(training_label, _explode_ngrams(order))
        .groupBy("gram")
        .agg(*(F.count_if(F.col("counted") == name).alias(name) for name in verdicts)),
        "url-grams",
    )
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )
    suffix_counts = materialize(
        ngram_counts.filter(f"{ALLOW} + {BLOCK} > 0")
        .select(F.explode(suffixes).alias("ending"), *verdicts)
        .groupBy("ending")
        .agg(*(F.sum(name).alias(name) for name in verdicts)),
        "url-counts",
    )
    context = F.left("ending", F.length("ending") - 1).alias("context")
    context_stats = suffix_counts.groupBy(context).agg(
        *(F.sum(name).alias(f"{name}_total") for name in verdicts),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in verdicts),
    )
    steps = ngram_counts.select("gram", F.posexplode(suffixes).alias("depth", "ending"))
    steps = join_side_table(
        steps.select("*", context),
        materialize(context_stats, "url-contexts"),
        "context",
    )
    count_columns = [
        f"{name}{part}" for name in verdicts for part in ("", "_total", "_kinds")
    ]
    return (
        join_side_table(steps, suffix_counts, "ending", "left")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", *count_columns))).alias(
                "steps"
            )
        )
        .select(
            "gram",
            (
                F.ln(_interpolated_probability(BLOCK))
                - F.ln(_interpolated_probability(ALLOW))
            ).alias("log_ratio"),
        )
    )


def _is_calibration_row() -> Column:
    return assign_fold(F.col("url"), CALIBRATION_FOLDS) == 0


def _explode_ngrams(order: int) -> Column:
    """Explode `url`, padded with start and end markers, into n-grams of `order + 1` characters."""
    padded = F.concat(F.lit(START * order), "url", F.lit(END))
    ngram_pattern = F.lit(rf"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _interpolated_probability(verdict: str) -> Column:
    """Apply Witten-Bell interpolation over an n-gram's `steps`, from empty to longest context."""

    def interpolate(lower_order_prob: Column, step: Column) -> Column:
        total = step[f"{verdict}_total"]
        num_distinct = step[f"{verdict}_kinds"]
        smoothed_prob = (
            F.zeroifnull(step[verdict]) + num_distinct * lower_order_prob
        ) / (total + num_distinct)
        return F.when(total > 0, smoothed_prob).otherwise(lower_order_prob)

    return F.aggregate("steps", F.lit(BASE_PROBABILITY), interpolate)


def _score_urls(urls: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Add each URL's mean `log_ratio`. N-grams are keyed by `url_id` to avoid copying long URLs."""
    ngrams = urls.select("url_id", _explode_ngrams(order))
    scores = (
        join_side_table(ngrams, materialize(model, "url-model"), "gram", "left")
        .groupBy("url_id")
        .agg(F.round(F.avg(F.zeroifnull("log_ratio")), 9).alias("log_ratio"))
    )
    return urls.join(scores, "url_id").drop("url_id")


def _calibrate(examples: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope of the block log-odds on a histogram of the examples' scores.

    Scores are means of log counts, so the histogram stays small regardless of corpus size.
    """
    score_bin = F.round(F.col("log_ratio") * SCORE_STEPS_PER_NAT) / SCORE_STEPS_PER_NAT
    histogram = sorted(
        examples.groupBy(score_bin, (F.col("ruled") == BLOCK).cast("int"))
        .count()
        .collect()
    )
    if len({label for _, label, _ in histogram}) < 2:
        return 0.0, 0.0
    scores, labels, counts = map(np.array, zip(*histogram))
    balanced_weights = counts * (counts.sum() / 2) / np.bincount(labels, counts)[labels]
    intercept, slope = fit_logistic(scores, labels, balanced_weights)
    return float(intercept), float(slope)

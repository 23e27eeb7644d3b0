import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from ordermart.llm import queries
from ordermart.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules, classify_urls
from tests.llm.support import random_text, make_df, with_clashing_columns
from tests.support import rows

SCHEMA = "page_id long, url string"


def markov_model(urls, order):
    """Return a function computing a URL's mean character log-likelihood with Witten-Bell smoothing."""
    transition_counts = defaultdict(Counter)

    def iter_transitions(url):
        padded = "\x02" * order + url + "\x03"
        for end in range(order, len(padded)):
            yield [padded[end - length : end] for length in range(order + 1)], padded[
                end
            ]

    for url in urls:
        for contexts, character in iter_transitions(url):
            for context in contexts:
                transition_counts[context][character] += 1

    def mean_log_likelihood(url):
        total = 0
        for contexts, character in iter_transitions(url):
            probability = 1 / 256
            for counts in filter(None, map(transition_counts.get, contexts)):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / (len(url) + 1)

    return mean_log_likelihood


def test_longest_matching_rule_takes_precedence(spark):
    # These URLs are made up for the test.
    cases = [
        (
            "https://A.Example.ORG/en/15?x#y",
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/en/25", "example.org", "/en/25", "org/", ALLOW),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://example.org?/es/", "example.org", "", None, None),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", BLOCK),
        ("http://É.com/fr/\nx", "É.com", "/fr/\nx", "com/fr/", ALLOW),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = make_df(spark, SCHEMA, enumerate(url for url, *_ in cases))
    actual = rows(
        apply_url_rules(pages, queries.URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "ruled",
    )
    assert actual == [
        (page_id, *expected) for page_id, (_, *expected) in enumerate(cases)
    ]


def test_scores_match_reference_models_and_generalize_to_unmatched_hosts(
    spark, without_broadcasts
):
    rng = random.Random(12)

    def make_url(language, tld):
        return f"http://{random_text(rng, 1, language)}.{tld}/{random_text(rng, 4, language)}"

    allowed_urls = [make_url("aa", "test") for _ in range(80)]
    blocked_urls = [make_url("bb", "invalid") for _ in range(80)]
    unmatched_urls = [
        make_url(language, "example") for language in ("aa", "bb") for _ in range(20)
    ]
    urls = [
        *unmatched_urls,
        *allowed_urls,
        *blocked_urls,
        *[blocked_urls[0]] * 50,
        None,
        "",
        "🙂",
        "http://a/" + "ka" * 20_000,
    ]
    pages = with_clashing_columns(make_df(spark, SCHEMA, enumerate(urls)))
    actual = sorted(
        classify_urls(pages, [Rule(ALLOW, "test"), Rule(BLOCK, "invalid")], 3).collect()
    )

    allow_model, block_model = (
        markov_model({url for url in examples if zlib.crc32(url.encode()) % 5}, 3)
        for examples in (allowed_urls, blocked_urls)
    )
    expected = [block_model(url or "") - allow_model(url or "") for url in urls]
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-8)
    assert [row.verdict for row in actual[:40]] == [ALLOW] * 20 + [BLOCK] * 20


def test_query_applies_url_rules(spark, generated):
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    actual = queries.url_filter(spark, generated).collect()
    assert len(actual) == queries.read_table(spark, generated, "pages").count()
    assert all(row.verdict == verdicts[row.rule] for row in actual if row.rule)
    assert {row.verdict for row in actual if not row.rule} == {ALLOW, BLOCK}


def test_allows_all_urls_without_training_examples(spark):
    pages = make_df(spark, SCHEMA, [(1, "a://b"), (1, "a://b"), (None, None)])
    actual = rows(classify_urls(pages, []), "page_id", "verdict", "block_chance")
    assert actual == [(None, ALLOW, 0.5), (1, ALLOW, 0.5), (1, ALLOW, 0.5)]
    assert classify_urls(make_df(spark, SCHEMA, []), queries.URL_RULES).collect() == []

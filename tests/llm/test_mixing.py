import random
from collections import Counter

import pytest

from ordermart.llm import queries, tables
from ordermart.llm.mixing import cyclic_weights, mix, named_weights, plan_mix
from ordermart.sources.scratch import materialize
from tests.llm.support import (
    random_text,
    count_shuffles,
    sql_rows,
    make_df,
    with_clashing_columns,
    split_words,
)
from tests.support import rows, settings

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + index % 3 for index, name in enumerate(names)}
    targets = {}
    while True:
        uncapped = [name for name in names if name not in targets]
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[n] for n in uncapped
        )
        capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if rate * weights[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: rate * weights[name] for name in uncapped}
        targets |= capped


def check_plan(plan, data):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in data:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert sorted((r.doc_id, r.size) for r in plan) == [
        (i, len(split_words(t))) for i, t, _ in data
    ]
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 + 1e-6 for name in sizes)
    assert (
        max(Counter(r.source for r in plan if r.size and r.taken % r.size).values())
        == 1
    )


def skewed_corpus():
    rng = random.Random(6)
    sources = (
        ["hot"] * 150
        + ["Z", "a", "a", "é", "\uffff", "😀", "", None, None]
        + ["mid"] * 30
    )
    data = [(random_text(rng, rng.randint(1, 40)), source) for source in sources]
    data += [
        (None, "hot"),
        ("", "void"),
        (" a\x0bb\u00a0c\n", "a"),
        (random_text(rng, 9_000), "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(data)]


def test_query_meets_every_source_budget(spark, generated):
    data = sql_rows("SELECT doc_id, text, source FROM documents", generated)
    check_plan(queries.source_mix(spark, generated).collect(), data)


def test_excess_budget_is_redistributed_and_mix_matches_plan(spark, without_broadcasts):
    data = skewed_corpus()
    weighting = cyclic_weights((1, 2, 3))
    docs = with_clashing_columns(make_df(spark, SCHEMA, data))
    plan = plan_mix(docs, weighting).collect()
    check_plan(plan, data)
    mixed = mix(docs.repartition(5), weighting)
    sampled_words = Counter()
    assert mixed.columns == docs.columns
    for doc_id, text in rows(mixed, "doc_id", "text"):
        assert data[doc_id][1].startswith(text)
        sampled_words[doc_id] += len(split_words(text))
    assert sampled_words == Counter({row.doc_id: row.taken for row in plan})


def test_texts_are_not_shuffled_when_corpus_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_VALUES", 20)
    data = [(doc_id, "a b c\n", "x" if doc_id % 2 else None) for doc_id in range(100)]
    docs = materialize(
        make_df(spark, "doc_id int, text string, source string", data), "documents"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed = mix(docs, named_weights({"x": 2}, default=1))
        assert count_shuffles(mixed) == 0
        actual = Counter(rows(mixed, "source", "text"))
    assert actual == {
        ("x", "a b c\n"): 66,
        ("x", "a b"): 1,
        (None, "a b c\n"): 33,
        (None, "a"): 1,
    }


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    data = [(1, "a b c", "x")] * 2 + [(2, "d e", "y"), (None, "f", "x"), (3, "g", None)]
    mixed = mix(make_df(spark, SCHEMA, data), named_weights({"x": 1}), share=4 / 3)
    assert rows(mixed, "doc_id", "text") == [(1, "a b"), (1, "a b c"), (1, "a b c")]


def test_empty_table(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), cyclic_weights((1, 2))).collect() == []

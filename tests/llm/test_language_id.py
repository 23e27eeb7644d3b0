import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import language_id, queries
from ordermart.llm.language_id import (
    filter_by_language,
    predict_language,
    train_language_model,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    random_text,
    sql_rows,
    make_df,
    with_clashing_columns,
)
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    data = [(random_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(30)]
    data += [(None, "dd"), ("123", "dd"), ("unlabelled", None)]
    return make_df(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(data)])


@pytest.fixture(scope="module")
def network(labelled):
    return train_language_model(
        with_clashing_columns(labelled), sample_documents=60, steps=80
    )


def predict_languages(docs, network):
    predictions = docs.select(
        "doc_id", predict_language(F.col("text"), network).alias("found")
    )
    return [row[1:] for row in rows(predictions, "doc_id", "found.lang", "found.score")]


def test_held_out_accuracy(spark, generated):
    labels = dict(sql_rows("SELECT doc_id, lang FROM documents", generated))
    predictions = queries.language_id(spark, generated).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.96
    )


def test_texts_without_letters_are_undetermined(spark, network):
    docs = documents(spark, [None, "", " ", "12 + 3", "… € 🙂"])
    assert predict_languages(docs, network) == [("und", 0.0)] * 5


def test_long_text_is_scored_without_truncation(spark, network):
    rng = random.Random(3)
    text = f"{random_text(rng, 40_000, 'aa')} {random_text(rng, 90_000, 'bb')}"
    [(language, score)] = predict_languages(documents(spark, [text]), network)
    assert language == "bb" and 0.6 < score < 0.9


def test_training_is_independent_of_partitioning(labelled, network):
    retrained = train_language_model(
        labelled.repartition(7), sample_documents=60, steps=80
    )
    assert network.languages == ["aa", "bb", "cc"]
    assert np.array_equal(retrained.filters, network.filters)


def test_filter_preserves_matching_rows_and_columns(spark, network):
    rng = random.Random(4)
    matching = random_text(rng, 30, "cc")
    other = random_text(rng, 30, "aa")
    data = [
        (1, matching, None),
        (1, matching, None),
        (None, matching, "aa"),
        (2, other, "cc"),
    ]
    docs = with_clashing_columns(make_df(spark, SCHEMA, [*data, (3, None, "cc")]))
    filtered = filter_by_language(docs, network, ["cc"])
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id") == [(None,), (1,), (1,)]


def test_empty_training_set(spark):
    network = train_language_model(make_df(spark, SCHEMA, []))
    assert predict_languages(documents(spark, ["text"]), network) == [("und", 0.0)]
    assert filter_by_language(make_df(spark, SCHEMA, []), network).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id._init_network(["aa", "bb"], 2, rng)
    texts = [random_text(random.Random(seed), 15) for seed in range(4)]
    [(doc_indices, windows)] = language_id._iter_window_batches(pa.array(texts))
    labels = doc_indices % 2
    for name in language_id.compute_gradients(network, windows, labels):
        setattr(network, name, getattr(network, name).astype(float))

    def loss():
        return -np.log(
            network.window_probabilities(windows)[range(len(labels)), labels]
        ).mean()

    for name, gradient in language_id.compute_gradients(
        network, windows, labels
    ).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = loss()
        getattr(network, name)[...] += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )

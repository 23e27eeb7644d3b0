import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.toxicity import Compressor, predict_toxicity, train_toxicity_model
from tests.llm.support import (
    documents,
    random_text,
    sql_rows,
    make_df,
    with_clashing_columns,
)
from tests.support import data_folder, rows

LABEL_SCHEMA = "doc_id long, toxic int"
# These insults are made up for the test.
INSULTS = ["grob", "snarfle", "dünkelwicht", "жмурдяй"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(10), []
    for doc_id in range(400):
        toxic_words = rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []
        texts.append(
            " ".join([random_text(rng, 40), *toxic_words, random_text(rng, 40, "bb")])
        )
    texts += [f"{texts[0]} innocent"] * 40
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9_999, 1)]
    docs = with_clashing_columns(documents(spark, [*texts, None]))
    return train_toxicity_model(
        docs, with_clashing_columns(make_df(spark, LABEL_SCHEMA, labels))
    )


def assessed(docs, model):
    predictions_df = docs.select(
        "doc_id", predict_toxicity(F.col("text"), model).alias("found")
    )
    return [
        row[1:]
        for row in rows(
            predictions_df, "doc_id", "found.score >= 0.3", "found.toxic_windows"
        )
    ]


def test_held_out_precision_and_recall(spark):
    folder = data_folder("sf0.1")
    labels = dict(sql_rows("SELECT doc_id, toxic FROM labels", folder))
    predictions = queries.toxicity(spark, folder).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    pairs = [
        (row.predicted, labels.get(row.doc_id)) for row in predictions if row.held_out
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.9 * (true_positives + pairs.count((0, 1)))
    assert true_positives > 0.95 * (true_positives + pairs.count((1, 0)))


def test_flags_toxic_words_at_any_position_but_not_clean_text(spark, model):
    long_text = random_text(random.Random(11), 500_000)
    texts = [
        None,
        "",
        "123",
        "innocent grobian",
        long_text,
        f"{long_text} GROB, «Жмурдяй»!",
        "snarfle " * 9,
    ]
    expected = [(False, 0)] * 5 + [(True, 2), (True, 9)]
    assert assessed(documents(spark, texts), model) == expected


def test_detects_unseen_insult_variants_by_stem(spark):
    # The insult is made up for the test. Each variant occurs once, so none is learned individually.
    rng = random.Random(12)
    suffixes = iter(product("aeiou", "bdfglmnprs"))
    texts = [random_text(rng, 60) for _ in range(150)]
    for doc_id in range(0, len(texts), 10):
        texts[doc_id] += "".join(f" blorf{''.join(next(suffixes))}" for _ in range(3))
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(len(texts))],
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    unseen_texts = [
        f"{texts[1]} Blorfish blorfs blorfy",
        f"{texts[1]} bloom blot florb",
    ]
    assert assessed(documents(spark, unseen_texts), model) == [(True, 3), (False, 0)]


def test_score_is_monotonic_in_toxic_word_count(spark, model):
    texts = [
        random_text(random.Random(14), 300) + " grob" * count for count in range(6)
    ]
    scores_df = documents(spark, texts).select(
        "doc_id", predict_toxicity(F.col("text"), model)["score"]
    )
    scores = [score for _, score in rows(scores_df)]
    assert scores == sorted(scores) and scores[0] < 0.05 and scores[-1] > 0.95


def test_handles_duplicate_rows_and_empty_input(spark, model):
    docs = make_df(
        spark, "doc_id long, text string", [(None, "ka"), *[(1, "grob grob")] * 2]
    )
    assert assessed(docs, model) == [(False, 0), (True, 2), (True, 2)]
    assert assessed(documents(spark, []), model) == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_predictions_are_constant_without_both_classes(spark, labels):
    docs = documents(spark, ["grob", None, "ka"])
    assert (
        len(
            set(
                assessed(
                    docs,
                    train_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, labels)),
                )
            )
        )
        == 1
    )


def test_compressed_length_increases_with_distance_from_dictionary():
    compressor = Compressor(INSULTS)
    lengths = [
        compressor.length(window) for window in ("snarfle", "snarfles", "pyjamas")
    ]
    assert lengths[0] < lengths[1] < lengths[2]

import numpy as np
import pytest

from ordermart.llm import definitions, queries, vector_search
from ordermart.llm.vector_search import build_index
from tests.llm.support import sql_rows, make_df, with_clashing_columns
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_vectors, k, skip_own_id=True):
    result = []
    for query_id, query in query_vectors:
        candidates = [
            row for row in vectors if not (skip_own_id and row[0] == query_id)
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )[:k]
        result += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(result)


def test_query_matches_reference_sql(spark, generated):
    expected = sql_rows(definitions.TOP_INNER_PRODUCTS_SQL, generated)
    assert rows(queries.top_k_search(spark, generated)) == expected


@pytest.mark.parametrize("dimensions", [2, 12])
def test_full_recall_with_ties_and_skewed_vectors(spark, monkeypatch, dimensions):
    monkeypatch.setattr(vector_search, "LANE_ANNULI", 3)
    rng = np.random.default_rng(dimensions)
    points = rng.integers(-9, 10, (600, dimensions)) * rng.integers(0, 3, (600, 1))
    points[::3] = 17
    vectors = list(enumerate(points.astype(float).tolist(), -50))
    index = build_index(make_df(spark, SCHEMA, vectors), pivots=6, annulus_rows=8)
    result_df = index.search(make_df(spark, SCHEMA, vectors[::7]), k=5)
    assert rows(result_df) == brute_force(vectors, vectors[::7], 5)


def test_search_prunes_distant_annuli(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_hits = vector_search._hits

    def count_comparisons(states, ids, scores, *args):
        comparison_count.add(scores.size)
        return original_hits(states, ids, scores, *args)

    monkeypatch.setattr(vector_search, "_hits", count_comparisons)
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 2000)
    vectors = list(
        enumerate(np.rint(1e4 * np.c_[np.cos(angles), np.sin(angles)]).tolist())
    )
    index = build_index(make_df(spark, SCHEMA, vectors), pivots=16, annulus_rows=16)
    result_df = index.search(make_df(spark, SCHEMA, vectors[:40]), k=3)
    assert rows(result_df) == brute_force(vectors, vectors[:40], 3)
    assert 0 < comparison_count.value < 0.1 * 40 * len(vectors)


def test_handles_invalid_vectors_duplicate_rows_and_extra_columns(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0])]
    dirty_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [-np.inf]),
        (None, [9.0]),
        valid_rows[0],
    ]
    index = build_index(
        with_clashing_columns(make_df(spark, SCHEMA, valid_rows + dirty_rows))
    )
    query_vectors = [*valid_rows, (9, [1.0, 1.0, 50.0])]
    result_df = index.search(
        make_df(spark, SCHEMA, query_vectors + dirty_rows), k=20, skip_own_id=False
    )
    assert rows(result_df) == brute_force(
        valid_rows, query_vectors, 20, skip_own_id=False
    )


def test_empty_index(spark):
    index = build_index(make_df(spark, SCHEMA, []))
    assert index.search(make_df(spark, SCHEMA, [(1, [1.0])]), k=3).collect() == []

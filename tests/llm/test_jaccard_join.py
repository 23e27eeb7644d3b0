import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import definitions, jaccard_join, queries, tables
from ordermart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from ordermart.llm.shingles import compute_shingle_sets
from tests.llm.support import (
    documents,
    random_text,
    sql_rows,
    make_df,
    with_clashing_columns,
    split_words,
)
from tests.support import rows

SHORT_TEXTS = st.lists(
    st.none() | st.text("abAÉé \n\x0b\u00a0", max_size=24), min_size=1
)


def make_shingles(text, n):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force(texts, config):
    sets = [make_shingles(text, config.n) for text in texts]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * len(left & right) >= config.percent * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if value == high else value for value in component_ids]
    return [
        (i, len(s), component_ids[i], sets.index(s) if s else i)
        for i, s in enumerate(sets)
    ]


def apply_per_bucket(func, batches):
    rows = [row for batch in batches for row in batch.to_pylist()]
    groups = (
        [row for row in rows if row["bucket"] == b]
        for b in {row["bucket"] for row in rows}
    )
    return [func(pa.Table.from_pylist(group)) for group in groups]


def edge_case_corpus():
    """Build borderline near-duplicates, transitive chains, subsets, boilerplate and edge cases."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é"]
    for length in (12, 40, 120):
        base = random_text(rng, length).split()
        for _ in range(40):
            variant = list(base)
            for _ in range(rng.randint(0, 4)):
                variant[rng.randrange(length)] = random_text(rng, 1, "bb")
            texts.append(" ".join(variant))
    words = random_text(rng, 400).split()
    texts += [" ".join(words[start : start + 74]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300:end]) for end in (307, 308, 333, 344, 400)]
    boilerplate = random_text(rng, 60)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(40)
    ]
    long_text = random_text(rng, 30_000)
    texts += [
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2],
        *[boilerplate] * 30,
    ]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, generated):
    expected = sql_rows(definitions.NEAR_DUPLICATE_COMPONENTS_SQL, generated)
    assert rows(queries.jaccard_join(spark, generated)) == expected


def test_matches_brute_force(spark):
    texts = edge_case_corpus()
    assert rows(find_similar_components(documents(spark, texts))) == brute_force(
        texts, SimilarityConfig()
    )


def test_matches_brute_force_when_only_id_bitmaps_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_VALUES", 8)
    texts = edge_case_corpus()
    assert rows(find_similar_components(documents(spark, texts))) == brute_force(
        texts, SimilarityConfig()
    )


def test_matrix_finds_pairs_missed_by_initial_clustering(
    spark, monkeypatch, without_broadcasts
):
    original = jaccard_join._leader_pairs
    monkeypatch.setattr(
        jaccard_join, "_leader_pairs", lambda *a: original(*a).filter("high % 3 = 0")
    )
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", 64)
    monkeypatch.setattr(jaccard_join, "CROWDED_TOKEN", 3)
    texts = edge_case_corpus()
    config = SimilarityConfig(n=3, percent=80)
    actual = find_similar_components(documents(spark, texts), config)
    assert rows(actual) == brute_force(texts, config)


def test_near_duplicates_cluster_together_among_many_less_similar_texts(spark):
    """Use synthetic variants of one text, each with either two or seven words replaced."""
    rng, texts = random.Random(1), []
    for doc_id, num_edits in enumerate([2] * 150 + [7] * 3_000):
        edit_positions = rng.sample(range(150), num_edits)
        texts.append(
            " ".join(
                f"x{doc_id}" if n in edit_positions else f"w{n}" for n in range(150)
            )
        )
    members = jaccard_join._assign_initial_clusters(
        documents(spark, texts), SimilarityConfig()
    )
    assert members.filter("doc_id < 150").select("family").distinct().count() <= 5


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = edge_case_corpus()
    sets = [make_shingles(text, 5) for text in texts]
    expected_pairs = set()
    counts = [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 4 * len(left & right) >= 3 * len(left | right):
            counts[i], counts[j] = counts[i] + 1, counts[j] + 1
            pair_ids = sorted((sets.index(left), sets.index(right)))
            expected_pairs.add((*pair_ids, len(left & right) / len(left | right)))
    pairs, members = find_similar_pairs(documents(spark, texts))
    assert rows(pairs) == sorted(pair for pair in expected_pairs if pair[2] < 1)
    assert rows(members, "doc_id", "n_links") == list(enumerate(counts))


@given(SHORT_TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashing_preserves_shingle_intersection_sizes(texts, n):
    values, offsets = compute_shingle_sets(pa.array(texts, pa.string()), n)
    hashed = [
        set(values[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    unhashed = [make_shingles(text, n) for text in texts]
    assert len(values) == sum(map(len, unhashed))
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@given(SHORT_TEXTS, st.integers(1, 4), st.integers(1, 5))
@settings(deadline=None)
def test_transposed_matrix_counts_tokens_shared_across_clusters(
    texts, batch_size, num_buckets
):
    ids = list(range(len(texts)))
    columns = {
        "doc_id": ids,
        "family": [i % 3 for i in ids],
        "text": pa.array(texts, pa.string()),
    }
    batches = pa.table(columns).to_batches(batch_size)
    blocks = list(jaccard_join._build_matrix_blocks(1, num_buckets, batches))
    partial_counts = apply_per_bucket(
        lambda group: jaccard_join._count_shared_cells(group, num_buckets), blocks
    )
    totals = apply_per_bucket(jaccard_join._sum_shared_counts, partial_counts)
    actual = [
        (row["family"], row["shared"]) for part in totals for row in part.to_pylist()
    ]

    def union_shingles(doc_ids):
        return set().union(*(make_shingles(texts[i], 1) for i in doc_ids))

    expected = []
    for cluster, batch in {(i % 3, i // batch_size) for i in ids}:
        shingles = union_shingles(
            i for i in ids if (i % 3, i // batch_size) == (cluster, batch)
        )
        if shared := shingles & union_shingles(i for i in ids if i % 3 != cluster):
            expected.append((cluster, len(shared)))
    assert sorted(actual) == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    data = [(7, "a b"), (7, "a b"), (9, "A  B"), (None, "c"), (3, None), (4, None)]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", data))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [(3, None), (4, None), (7, "a b")]


def test_empty_table(spark):
    assert find_similar_components(documents(spark, [])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)

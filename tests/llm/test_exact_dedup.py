import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from ordermart.llm import definitions, queries, tables
from ordermart.llm.exact_dedup import (
    DIGIT_WIDTHS,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm.support import (
    documents,
    sql_rows,
    make_df,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_query_matches_reference_sql(spark, generated):
    expected = sql_rows(definitions.EXACT_DUPLICATE_GROUPS_SQL, generated)
    assert rows(queries.exact_dedup(spark, generated)) == expected


def test_groups_texts_that_end_or_differ_at_digit_boundaries(spark, without_broadcasts):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\u00a0",
        "\x00",
        "a b",
        "ab",
        "a  b",
        "a\tb ",
        "A b",
    ]
    for boundary in accumulate(DIGIT_WIDTHS[:4]):
        prefix = "x" * (boundary - 1)
        texts += [
            prefix + suffix
            for suffix in ("", " ", "x", "x\n", "xx", "y", "é", "è", " é", "\x00")
        ]
    texts += ["a hot text"] * 40
    random.Random(1).shuffle(texts)
    assert rows(find_duplicate_groups(documents(spark, texts))) == brute_force(texts)


def test_drops_duplicates_when_only_id_bitmaps_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_VALUES", 8)
    texts = [f"{'x' * 200} {i % 70}" if i % 3 else str(i) for i in range(200)]
    expected = [
        (doc_id,) for doc_id, *_, is_canonical in brute_force(texts) if is_canonical
    ]
    assert rows(drop_exact_duplicates(documents(spark, texts)), "doc_id") == expected


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    data = [(1, "a"), (1, "a"), (2, "A"), (3, "b"), (3, "c"), (None, "d")]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", data))
    deduplicated = drop_exact_duplicates(docs, F.lower("text"))
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text", "`a.b`") == [
        (1, "a", "extra"),
        (3, "b", "extra"),
    ]


def test_empty_table(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []

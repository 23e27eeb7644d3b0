import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import queries
from ordermart.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_TYPE,
    ByteTokenizer,
    count_field_tokens,
    count_tokens,
    line_sections,
)
from tests.llm.support import (
    documents,
    random_text,
    sql_rows,
    make_df,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def token_spans():
    """Return a function giving token character spans from a reference library with the same vocabulary."""
    reference = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    reference.encode_special_tokens, reference.post_processor = True, None
    return lambda text: reference.encode(text or "", add_special_tokens=False).offsets


def test_line_token_counts_sum_to_document_total(spark, generated, token_spans):
    texts = sql_rows("SELECT doc_id, text FROM documents", generated)
    expected = {doc_id: len(token_spans(text)) for doc_id, text in texts}
    totals = Counter()
    for line in queries.token_counts(spark, generated).collect():
        assert line.doc_tokens == expected[line.doc_id]
        totals[line.doc_id] += line.tokens
    assert dict(totals) == expected


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_overlapping_section_counts_match_reference(
    spark, tokenizer, token_spans, rule
):
    rng = random.Random(9)
    input_rows = []
    expected = []
    texts = [
        "",
        "a",
        "naïve 🙂🙂 日本語\n\n  it's <|endoftext|>",
        "\n" * 700 + "x" + " " * 515,
    ]
    for doc_id, text in enumerate(
        texts + [random_text(rng, 20, lang) for lang in ("aa", "bb", "cc")]
    ):
        sections = [
            ("s", rng.randint(-2, len(text)), rng.randint(0, 12)) for _ in range(25)
        ]
        input_rows.append(
            (
                doc_id,
                text,
                [dict(zip(("name", "start", "length"), s)) for s in sections],
            )
        )
        spans = token_spans(text)
        for section_no, (_, start, length) in enumerate(sections, 1):
            section_offsets = set(range(start, start + length))
            attributed_tokens = sum(
                ATTRIBUTION_RULES[rule](first, end - 1) in section_offsets
                for first, end in spans
            )
            boundary_tokens = sum(
                0 < len(section_offsets & set(range(a, b))) < b - a for a, b in spans
            )
            expected.append(
                (doc_id, section_no, attributed_tokens, boundary_tokens, len(spans))
            )
    docs = make_df(
        spark, f"doc_id long, text string, parts {SECTIONS_TYPE}", input_rows
    )
    counts = count_tokens(docs, tokenizer, F.col("parts"), rule)
    assert rows(counts.drop("section", "start", "end")) == expected


def test_attribution_rule_assigns_token_spanning_two_fields(spark, tokenizer):
    input_rows = [(1, "hel", "lo"), (2, None, "a")]
    records = make_df(spark, "doc_id long, head string, text string", input_rows)
    for rule, expected_counts in (("first", [1, 0]), ("last", [0, 1])):
        counts = count_field_tokens(
            records, tokenizer, ["head", "text"], separator="", rule=rule
        )
        assert [row[2] for row in rows(counts, "doc_id", "section", "tokens")] == [
            *expected_counts,
            0,
            1,
        ]


def test_handles_null_duplicate_long_and_empty_inputs(spark, tokenizer):
    input_rows = [
        (1, None),
        (2, "a\nb"),
        (2, "a\nb"),
        (None, ""),
        (3, " " * 1_200_000 + "a"),
    ]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", input_rows))
    counts = count_tokens(docs, tokenizer, line_sections(F.col("text")))
    assert rows(counts, "doc_id", "start", "end", "tokens") == [
        (None, 0, 0, 0),
        (1, 0, 0, 0),
        *[(2, 0, 2, 2)] * 2,
        *[(2, 2, 3, 1)] * 2,
        (3, 0, 1_200_001, 1_200_000),
    ]
    without_sections = count_tokens(documents(spark, ["a b"]), tokenizer, F.lit(None))
    assert rows(without_sections, "section", "tokens", "doc_tokens") == [(None, 0, 2)]
    assert (
        count_tokens(
            documents(spark, []), tokenizer, line_sections(F.col("text"))
        ).collect()
        == []
    )

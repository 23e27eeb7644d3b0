import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm import queries
from ordermart.llm.cutting_stock import (
    build_cutting_plan,
    select_length_classes,
    solve_relaxation,
)
from ordermart.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from ordermart.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder, WordEncoder
from tests.llm.support import (
    documents,
    random_text,
    sql_rows,
    make_df,
    vocabulary_file,
    with_clashing_columns,
)
from tests.support import rows

EDGE_CASE_TEXTS = [
    "it's",
    "'S",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "<|endoftext|>",
    " ",
    "\u00a0",
    "\x1c\n",
]
EDGE_CASE_TEXTS += [
    "Word",
    "J\u030c",
    "<|ENDOFTEXT|>",
    "</w>",
    "'",
    ".",
    "!?",
    "=\u0338",
    "ß",
    "É",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(vocabulary_file("word_bpe_49k.json"), memo_bytes=500)


def sequence_sizes(chunks, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sizes = Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert max(sizes.values()) <= capacity and sorted(sizes) == list(range(len(sizes)))
    return sizes


def test_query_packs_every_token_once_with_low_padding(spark, generated, tokenizer):
    chunks = queries.sequence_packing(spark, generated).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in sql_rows("SELECT doc_id, text FROM documents", generated):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for chunk in chunks_by_doc[doc_id]:
            checksum = zlib.crc32(
                np.array(ids[start : start + chunk.length], TOKEN_ID_DTYPE)
            )
            assert (chunk.start, chunk.doc_tokens, chunk.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += chunk.length
        assert start == len(ids)
    sizes = sequence_sizes(chunks, 4096)
    assert sizes.total() > 0.985 * 4096 * len(sizes)


def test_assembled_sequences_round_trip_every_row(spark, tokenizer, without_broadcasts):
    rng = random.Random(8)
    texts = [None, "", "a " * 63, "a " * 127, random_text(rng, 20_000), *["hot"] * 90]
    texts += [random_text(rng, rng.randint(1, 50)) for _ in range(150)]
    data = [*enumerate(texts), (None, "no id"), (5, "hot")]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", data))
    chunks = tokenize_and_chunk(
        docs, TokenEncoder(vocabulary_file("word_bpe_49k.json")), 64, end_id=2
    )
    packed = pack_chunks(chunks, 64, max_classes=20)
    sequence_sizes(packed.collect(), 64)
    assert rows(packed) == rows(pack_chunks(chunks.repartition(5), 64, max_classes=20))

    actual, expected = Counter(), Counter()
    for sequence in assemble_sequences(packed, 64, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == (sequence.tokens if sequence.tokens.bit_count() == 1 else 64)
        assert set(ids[sequence.tokens :]) <= {9}
        for offset, length, doc_id, start in sequence.pieces:
            actual.update((doc_id, start + i, ids[offset + i]) for i in range(length))
    for doc_id, text in data:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, *token) for token in enumerate(ids))
    assert actual == expected


def test_accepts_empty_table_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(queries.build_training_chunks(documents(spark, [])), 4096).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_chunks(
            make_df(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_encoder_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError):
        WordEncoder(vocabulary_file("byte_bpe_50k.json"))


@given(
    st.dictionaries(
        st.integers(1, 50), st.integers(1, 10**12) | st.integers(1, 9), min_size=1
    )
)
@settings(deadline=None)
def test_plan_has_one_slot_per_chunk(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = build_cutting_plan(lengths, demand, 50)
    assert all(repeats > 0 and pattern @ lengths <= 50 for repeats, pattern in plan)
    assert np.array_equal(sum(repeats * pattern for repeats, pattern in plan), demand)


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    _, pattern_counts = solve_relaxation(lengths, demand, 100, gap=0)
    assert pattern_counts.sum() == pytest.approx(452.25)


def test_cutting_plan_beats_first_fit_decreasing():
    # On this input, first-fit decreasing uses 11 sequences for every 9 in the optimal plan.
    plan = build_cutting_plan(
        np.array([23, 26, 27, 51]), np.array([1200, 600, 600, 600]), 100
    )
    assert sum(repeats for repeats, _ in plan) == 900


def test_length_classes_include_longest_and_most_frequent_lengths():
    lengths = np.array([1, 2, 3, 50, 51])
    counts = np.array([1000, 1, 1000, 1, 1])
    assert select_length_classes(lengths, counts, 3).tolist() == [1, 3, 51]

import random

import pytest

import corpus_pipeline
from ordermart.llm.__main__ import main
from ordermart.sources.scratch import materialize
from tests.llm.support import random_text, make_df, with_clashing_columns, split_words
from tests.support import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(13)
    clean = [
        (
            doc_id,
            random_text(rng, 150, lang),
            lang,
            "large" if doc_id % 4 else None,
            None,
        )
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 12)
    ]
    clean.append((40, random_text(rng, 6_000), None, "large", None))
    non_alpha = [
        (50, None, "aa", "large", 0),
        (51, "", None, None, 0),
        (52, "1 2", "bb", "x", 3),
    ]
    duplicates = [
        clean[0],
        (60, clean[1][1].replace(" ", "\n"), *clean[1][2:]),
        (None, *clean[3][1:]),
    ]
    near_duplicates = [(70, clean[2][1] + " ко", *clean[2][2:])]
    docs = with_clashing_columns(
        make_df(spark, SCHEMA, clean + non_alpha + duplicates + near_duplicates)
    )

    results = [docs]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    *filtered, mixed, packed = results[1:]
    assert all(result.dtypes == docs.dtypes for result in (*filtered, mixed))
    for result, remaining in zip(
        filtered, (duplicates + near_duplicates, near_duplicates, [])
    ):
        assert rows(result, "doc_id") == rows(
            make_df(spark, SCHEMA, clean + remaining), "doc_id"
        )

    word_counts = {"large": 0, None: 0}
    for text, source, n_chars in rows(mixed, "text", "source", "n_chars"):
        assert n_chars == len(text)
        word_counts[source] += len(split_words(text))
    assert word_counts == {None: 3 * 9 * 150, "large": 9 * 150 + 6_000}
    assert rows(packed.filter("start = 0"), "doc_id") == rows(mixed, "doc_id")
    assert packed.filter(
        "octet_length(ids) != 4 * length OR offset + length > 4096"
    ).isEmpty()


@pytest.mark.parametrize("given", [[], [(None, None, None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, given):
    make_df(spark, SCHEMA, given).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, tmp_path):
    data = [(1, "Released under the MIT License.", None, None, None)]
    make_df(spark, SCHEMA, data).write.parquet(str(tmp_path / "documents.parquet"))
    main(["license_scan", str(tmp_path), str(tmp_path / "found")])
    assert rows(spark.read.parquet(str(tmp_path / "found")), "whole_licence") == [
        ("MIT",)
    ]

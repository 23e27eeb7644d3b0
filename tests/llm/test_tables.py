import pytest

from ordermart.llm import tables
from ordermart.llm.tables import join_by_doc_id, only_ids, without_ids
from ordermart.sources.scratch import materialize
from tests.llm.support import count_shuffles, make_df
from tests.support import sort_rows, rows, settings

EXTREME_IDS = [-(2**63), 2**63 - 1]
ALL_IDS = [None, *EXTREME_IDS, *range(-130, 130), *range(1_000, 40_000, 1_000), 63]
FEW_IDS = [63, 64]
DENSE_IDS = [None, 63, *EXTREME_IDS, *range(-129, 129, 3)]
SPARSE_IDS = list(range(0, 40_000, 2_000)) * 2


@pytest.fixture
def docs(spark, monkeypatch):
    """Yield materialized documents, with broadcasts limited to twenty values."""
    monkeypatch.setattr(tables, "BROADCAST_VALUES", 20)
    input_df = make_df(
        spark, "doc_id long, page int, bits int", [(i, 1, 2) for i in ALL_IDS]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield materialize(input_df, "documents")


@pytest.mark.parametrize(
    "listed, moved", [(FEW_IDS, False), (DENSE_IDS, False), (SPARSE_IDS, True)]
)
def test_id_filters_avoid_shuffle_when_ids_fit_in_bitmap(spark, docs, listed, moved):
    ids_df = materialize(make_df(spark, "id long", zip(listed)), "ids")
    for filter_fn, keeps_matches in ((only_ids, True), (without_ids, False)):
        result_df = filter_fn(docs, ids_df)
        assert bool(count_shuffles(result_df)) == moved
        expected = [
            (i, 1, 2)
            for i in ALL_IDS
            if (i is not None and i in listed) == keeps_matches
        ]
        assert rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("listed", [FEW_IDS, DENSE_IDS, SPARSE_IDS])
def test_join_by_doc_id_matches_plain_join_at_any_size(spark, docs, listed):
    lookup_df = make_df(
        spark, "doc_id long, name string", [(i, str(i)) for i in set(listed)]
    )
    for keep_unmatched, how in ((False, "inner"), (True, "left")):
        assert rows(join_by_doc_id(docs, lookup_df, keep_unmatched)) == rows(
            docs.join(lookup_df, "doc_id", how)
        )
